"""Load, clean, model and audit political donation filings on Apache Spark."""

import logging

from giftledger.rules import CapRules, FederalRules
from giftledger.star import Star

__all__ = ["CapRules", "FederalRules", "Star"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
