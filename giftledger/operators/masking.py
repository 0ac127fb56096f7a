"""Mask personally identifiable information (PII) for unprivileged readers."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

# Donor columns that contain PII.
PII_COLUMNS = (
    "contributor_name",
    "contributor_last_name",
    "contributor_first_name",
    "contributor_middle_initial",
    "contributor_postal_code",
)
PLACEHOLDER = "[masked]"


def mask_columns(rows: DataFrame, columns: Collection[str] = PII_COLUMNS) -> DataFrame:
    """Replace non-null values in ``columns`` with a fixed placeholder, skipping absent columns.

    The donor key is kept so that masked tables still support joins and counts. It is an unsalted
    hash, so someone who already knows a name and postal code can confirm them. If that is a
    concern, add the key to ``columns``.
    """
    cols_to_mask = [name for name in rows.columns if name in columns]
    return rows.withColumns(
        {name: when(isnotnull(name), PLACEHOLDER) for name in cols_to_mask}
    )
