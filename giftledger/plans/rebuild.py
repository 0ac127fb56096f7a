"""End-to-end pipeline from landing files to the gold and compliance tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from giftledger.functions.money import money_sum
from giftledger.operators.caps import OVER_CAP
from giftledger.operators.relational import null_safe_join
from giftledger.plans import compliance, gold, ingest, publishing, silver
from giftledger.plans.run import JobResult, JobRun
from giftledger.rules import CapRules
from giftledger.schemas import YEAR
from giftledger.sources import files
from giftledger.sources.catalog import BY_YEAR, COMPLIANCE_FLAGS, DISCLOSURE_LIST
from giftledger.sources.landing import SOURCE_ENCODING
from giftledger.sources.warehouse import Warehouse
from giftledger.star import Star

logger = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "donors", "gold", "compliance")
MASKING = "masking"


@dataclass(frozen=True)
class RebuildPipeline:
    """Full rebuild pipeline. Stages share only stored tables, so each can also run independently.

    Attributes:
        masked_target: Optional directory for masked donor tables, published after all other writes.
    """

    spark: SparkSession
    landing: str
    warehouse: Warehouse
    rules: CapRules = CapRules()
    fail_on_checks: bool = True
    encoding: str = SOURCE_ENCODING
    masked_target: str | None = None

    def run_stage(self, stage: str, run: JobRun | None = None) -> JobResult:
        """Run a single stage against the latest output of its upstream stages."""
        run = run or self._new_run()
        warehouse = self.warehouse
        match stage:
            case "bronze":
                return ingest.ingest_bronze(
                    run, self.landing, warehouse.bronze, self.encoding
                )
            case "silver":
                return silver.transform_silver(run, warehouse.bronze, warehouse.silver)
            case "donors":
                return silver.clean_contributors(run, warehouse.silver)
            case "gold":
                return gold.aggregate_gold(run, self._star(), warehouse.gold)
            case "compliance":
                return compliance.apply_compliance_rules(
                    run, self._star(), warehouse.gold, self.rules
                )
            case "masking" if self.masked_target:
                return publishing.publish_donors(self._star(), self.masked_target)
        raise ValueError(f"this rebuild has no stage {stage!r}")

    def run(self, resume: bool = True) -> dict[str, JobResult]:
        """Run the stages in order and return the results of those that ran.

        A failed stage stops the pipeline. With ``resume``, an incomplete rebuild continues from its
        first incomplete stage. Otherwise, or if the previous rebuild completed, a new one starts.
        """
        stages = (*STAGES, MASKING) if self.masked_target else STAGES
        progress_dir = self._progress_folder(resume)
        completed_stages = files.list_names(self.spark, progress_dir)
        run = self._new_run()
        results = {}
        for stage in stages:
            if stage not in completed_stages:
                logger.info("running stage %s", stage)
                results[stage] = self.run_stage(stage, run)
                files.touch(self.spark, f"{progress_dir}/{stage}")
        files.touch(self.spark, f"{progress_dir}/finished")
        return results

    def _new_run(self) -> JobRun:
        return JobRun(self.spark, self.warehouse.log, self.fail_on_checks)

    def _star(self) -> Star:
        return Star.read(self.spark, self.warehouse.silver)

    def _progress_folder(self, resume: bool) -> str:
        rebuilds_dir = self.warehouse.rebuilds
        latest_id = max(map(int, files.list_names(self.spark, rebuilds_dir)), default=0)
        if (
            latest_id
            and resume
            and not files.exists(self.spark, f"{rebuilds_dir}/{latest_id}/finished")
        ):
            return f"{rebuilds_dir}/{latest_id}"
        files.touch(self.spark, f"{rebuilds_dir}/{latest_id + 1}/started")
        return f"{rebuilds_dir}/{latest_id + 1}"


def yearly_summary(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return summary metrics per fiscal year from the stored gold and compliance tables."""
    summary_df = BY_YEAR.read(spark, warehouse.gold).select(
        YEAR,
        "contribution_count",
        "total_amount",
        "unique_contributors",
        "unique_recipients",
    )
    over_cap_df = (
        COMPLIANCE_FLAGS.read(spark, warehouse.gold)
        .filter(col("cap_status") == OVER_CAP)
        .groupBy(YEAR)
        .agg(
            count("*").alias("over_cap_donors"),
            money_sum("refund_amount").alias("refund_exposure"),
        )
    )
    disclosure_counts_df = (
        DISCLOSURE_LIST.read(spark, warehouse.gold)
        .groupBy(YEAR)
        .agg(count("*").alias("disclosed_donors"))
    )
    for metrics_df in (over_cap_df, disclosure_counts_df):
        summary_df = null_safe_join(summary_df, metrics_df, [YEAR], "left")
    return summary_df.fillna(
        0, ["over_cap_donors", "refund_exposure", "disclosed_donors"]
    )
