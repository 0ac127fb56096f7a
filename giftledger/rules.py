"""Provincial and federal compliance thresholds. The regimes are separate and never combined.

The defaults are configuration, not legal advice: check them against current legislation.
"""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class CapRules:
    """Provincial rules: a single annual cap on a donor's monetary gifts across all recipients.

    Attributes:
        cap: Maximum total per fiscal year. Any excess must be refunded.
        approaching_floor: Annual totals at or above this are monitored as approaching the cap.
        disclosure_threshold: Annual totals above this are disclosed.
        home_province: Donors from any other known province are flagged.
        structuring_gifts: Annual gift counts above this are flagged as possible structuring
            if the mean gift is below ``structuring_mean``.
        structuring_mean: Exclusive upper bound on the mean gift for the structuring flag.
        multi_recipient_count: Donors with at least this many recipients in a year are flagged.
        require_address: Whether to exclude donors with neither postal code nor city from
            household grouping.
    """

    cap: Decimal = Decimal("3425.00")
    approaching_floor: Decimal = Decimal("3000.00")
    disclosure_threshold: Decimal = Decimal("200.00")
    home_province: str = "ON"
    structuring_gifts: int = 10
    structuring_mean: Decimal = Decimal("50.00")
    multi_recipient_count: int = 3
    require_address: bool = False

    def __post_init__(self) -> None:
        if self.approaching_floor > self.cap:
            raise ValueError(
                f"approaching_floor ({self.approaching_floor}) is above the cap ({self.cap})"
            )


@dataclass(frozen=True)
class FederalRules:
    """Federal rules: an annual limit per donor and party, plus anomaly thresholds.

    Attributes:
        first_year: First fiscal year with a known limit. Earlier years skip the limit check.
        first_limit: The limit in ``first_year``.
        yearly_increase: Amount added to the limit in each subsequent year.
        local_entities: Recipient types that share a party's second limit.
        eligible_types: Donor types that are allowed to contribute.
        high_total: Annual totals across parties above this are reported.
        large_donor: Donors with an annual total above this must have a complete address.
        frequent_gifts: Donors with at least this many gifts to one party in a year are reported
            if the mean gift is below ``small_mean``.
        small_mean: Exclusive upper bound on the mean gift for frequent small donations.
        high_district_mean: Districts with a mean per donor above this are flagged as anomalies.
        single_donor_total: Single-donor districts with a total above this are flagged as anomalies.
    """

    first_year: int = 2025
    first_limit: Decimal = Decimal("1750.00")
    yearly_increase: Decimal = Decimal("25.00")
    local_entities: tuple[str, ...] = (
        "Registered associations",
        "Nomination contestants",
        "Candidates",
    )
    eligible_types: tuple[str, ...] = ("Individuals",)
    high_total: Decimal = Decimal("3500.00")
    large_donor: Decimal = Decimal("500.00")
    frequent_gifts: int = 10
    small_mean: Decimal = Decimal("100.00")
    high_district_mean: Decimal = Decimal("1500.00")
    single_donor_total: Decimal = Decimal("1000.00")
