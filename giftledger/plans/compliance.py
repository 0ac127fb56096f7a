"""Jobs that write the compliance flags and disclosure list tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from giftledger.operators import caps, checks
from giftledger.operators.checks import Check
from giftledger.plans.run import JobResult, JobRun
from giftledger.rules import CapRules
from giftledger.sources.catalog import COMPLIANCE_FLAGS, DISCLOSURE_LIST
from giftledger.sources.named import TableLocation
from giftledger.star import Star


def compliance_checks(
    flags_df: DataFrame, disclosures_df: DataFrame, rules: CapRules
) -> list[Check]:
    """Build the data quality checks for the compliance flags and disclosure list."""
    has_refund = coalesce(col("refund_amount") > 0, lit(False))
    is_over_cap = col("cap_status") == caps.OVER_CAP
    is_within_threshold = col(caps.TOTAL) <= rules.disclosure_threshold
    return [
        checks.check_not_empty("flags_have_rows", flags_df),
        checks.check_not_empty("disclosures_have_rows", disclosures_df),
        checks.check_no_violations(
            "refunds_positive", flags_df, is_over_cap & ~has_refund
        ),
        checks.check_no_violations(
            "threshold_kept", disclosures_df, is_within_threshold
        ),
        checks.check_not_null("status_known", flags_df, "cap_status"),
    ]


def apply_compliance_rules(
    run: JobRun, star: Star, gold: TableLocation, rules: CapRules = CapRules()
) -> JobResult:
    """Overwrite the flags and disclosure list in ``gold``, then run and log their quality checks.

    The rules are evaluated once; all other outputs are derived from the stored flags.
    """
    computed_flags_df = caps.compliance_flags(star.rolled_up(), rules)
    flags_df = COMPLIANCE_FLAGS.replace(run.stamp(computed_flags_df), gold)
    disclosures_df = DISCLOSURE_LIST.replace(
        run.stamp(caps.select_disclosures(flags_df)), gold
    )
    check_results = checks.evaluate(compliance_checks(flags_df, disclosures_df, rules))
    run.record("compliance", check_results)
    output_tables = {
        COMPLIANCE_FLAGS.name: flags_df,
        DISCLOSURE_LIST.name: disclosures_df,
    }
    return JobResult(
        output_tables, check_results, caps.refund_exposure(flags_df).first().asDict()
    )


def write_disclosure_list(
    run: JobRun, star: Star, gold: TableLocation, rules: CapRules = CapRules()
) -> JobResult:
    """Overwrite only the disclosure list in ``gold``."""
    disclosures_df = DISCLOSURE_LIST.replace(
        run.stamp(caps.disclosure_list(star, rules)), gold
    )
    return JobResult({DISCLOSURE_LIST.name: disclosures_df})
