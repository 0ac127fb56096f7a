"""Table definitions: names, schemas and storage layouts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from giftledger.schemas import (
    AMOUNT,
    DISTRICT,
    DONOR_KEY,
    DONOR_FIELDS,
    EVENT_KEY,
    MONEY,
    PARTY,
    PERCENT,
    RECIPIENT_ID,
    RECIPIENT_ATTRIBUTES,
    RETURN_FIELDS,
    SOURCE_FIELDS,
    YEAR,
    string_columns_ddl,
)
from giftledger.sources import layout, tables
from giftledger.sources.named import TableLocation, Schema


def table_path(location: TableLocation, name: str) -> str:
    """Return the storage path of table ``name`` in a directory or catalog schema."""
    base_dir = location.folder if isinstance(location, Schema) else location
    return f"{base_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Table:
    """A table that can be stored in any directory or registered in any catalog schema."""

    name: str
    schema: str
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns."""
        return tables.column_names(self.schema)

    def path(self, location: TableLocation) -> str:
        """Return this table's storage path in ``location``."""
        return table_path(location, self.name)

    def read(self, spark: SparkSession, location: TableLocation) -> DataFrame:
        """Read the table's declared columns."""
        if isinstance(location, Schema):
            return location.read(self.name).select(*self.columns)
        return tables.read_table(spark, self.path(location), self.schema)

    def read_whole(self, spark: SparkSession, location: TableLocation) -> DataFrame:
        """Read all stored columns, including undeclared ones, for jobs that rewrite the table."""
        if isinstance(location, Schema):
            return location.read(self.name)
        return tables.read_table(spark, self.path(location))

    def read_or_empty(self, spark: SparkSession, location: TableLocation) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        return tables.read_or_empty(spark, self.path(location), self.schema)

    def replace(self, df: DataFrame, location: TableLocation) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        return self.register(tables.replace_table(df, self.path(location)), location)

    def register(
        self,
        stored_df: DataFrame,
        location: TableLocation,
        partition_column: str | None = None,
    ) -> DataFrame:
        """Register the rewritten table if ``location`` is a schema, and return ``stored_df``."""
        if isinstance(location, Schema):
            location.register(
                self.name, self.path(location), stored_df.schema, partition_column
            )
        return stored_df


@dataclass(frozen=True)
class YearlyTable(Table):
    """A table partitioned by fiscal year and clustered by ``cluster_by`` within each partition.

    Tables that grow with the donor count set ``spread_by`` to a column that distributes rows
    across tasks; see ``layout.rebalance_by_keys``. If the job's output is already evenly
    distributed, set ``is_spread`` instead to sort within partitions and write without a shuffle.
    """

    cluster_by: tuple[str, ...] = ()
    spread_by: str | None = None
    is_spread: bool = False

    def replace(self, df: DataFrame, location: TableLocation) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        stored_df = tables.replace_table(self._arrange(df), self.path(location), [YEAR])
        return self.register(stored_df, location, YEAR)

    def replace_years(self, df: DataFrame, location: TableLocation) -> DataFrame:
        """Overwrite only the year partitions present in ``df`` and return the full stored table."""
        tables.overwrite_partitions(self._arrange(df), self.path(location), YEAR)
        stored_df = tables.read_table(df.sparkSession, self.path(location), self.schema)
        return self.register(stored_df, location, YEAR).select(*df.columns)

    def _arrange(self, df: DataFrame) -> DataFrame:
        keys = [YEAR, *self.cluster_by]
        if self.is_spread:
            return df.sortWithinPartitions(*keys)
        return layout.rebalance_by_keys(df, keys, self.spread_by)


RAW_CONTRIBUTIONS = Table(
    "raw_contributions",
    f"{string_columns_ddl(SOURCE_FIELDS)}, _source_file string, _ingested_at timestamp",
)

CONTRIBUTIONS = Table(
    "contributions",
    f"""contribution_id bigint, recipient_id bigint, contributor_key string,
        electoral_event_key string, {string_columns_ddl(RETURN_FIELDS)}, contribution_received_date date,
        monetary_amount {AMOUNT}, non_monetary_amount {AMOUNT}, total_amount decimal(13,2),
        leadership_contestant string, _source_file string, _ingested_at timestamp,
        _transformed_at timestamp""",
    key="contribution_id",
)
CONTRIBUTORS = Table(
    "contributors", string_columns_ddl([DONOR_KEY, *DONOR_FIELDS]), key=DONOR_KEY
)
RECIPIENTS = Table(
    "recipients",
    f"recipient_id bigint, {string_columns_ddl(RECIPIENT_ATTRIBUTES)}",
    key=RECIPIENT_ID,
)
ELECTORAL_EVENTS = Table(
    "electoral_events",
    """electoral_event_key string, electoral_event string, fiscal_election_date date,
       fiscal_year int""",
    key=EVENT_KEY,
)
DIMENSIONS = (CONTRIBUTORS, RECIPIENTS, ELECTORAL_EVENTS)
STAR_TABLES = (CONTRIBUTIONS, *DIMENSIONS)

PARTY_HISTORY = Table(
    "recipient_party_history",
    """recipient_id bigint, version int, political_party string, valid_from timestamp,
       valid_to timestamp, row_count bigint""",
)

BY_PARTY = YearlyTable(
    "contributions_by_party",
    f"""political_party string, fiscal_year int, total_monetary {MONEY},
        total_non_monetary {MONEY}, total_amount {MONEY}, contribution_count bigint,
        unique_contributors bigint, avg_contribution {MONEY}, _aggregated_at timestamp""",
    cluster_by=(PARTY,),
)
BY_DISTRICT = YearlyTable(
    "contributions_by_district",
    f"""electoral_district string, fiscal_year int, political_party string,
        total_monetary {MONEY}, total_amount {MONEY}, contribution_count bigint,
        unique_contributors bigint, _aggregated_at timestamp""",
    cluster_by=(DISTRICT,),
)
BY_CONTRIBUTOR_TYPE = YearlyTable(
    "contributions_by_contributor_type",
    f"""fiscal_year int, contributor_type string, total_monetary {MONEY}, total_amount {MONEY},
        contribution_count bigint, unique_contributors bigint, pct_of_total_amount {PERCENT},
        _aggregated_at timestamp""",
    cluster_by=("contributor_type",),
)
BY_YEAR = YearlyTable(
    "contributions_by_year",
    f"""fiscal_year int, total_monetary {MONEY}, total_non_monetary {MONEY}, total_amount {MONEY},
        contribution_count bigint, unique_contributors bigint, unique_recipients bigint,
        avg_contribution {MONEY}, median_contribution {MONEY}, _aggregated_at timestamp""",
)
TOP_CONTRIBUTORS = YearlyTable(
    "top_contributors",
    f"""contributor_key string, contributor_name string, contributor_type string,
        contributor_province string, fiscal_year int, total_monetary {MONEY},
        total_amount {MONEY}, contribution_count bigint, parties_contributed_to string,
        rank_in_year int, _aggregated_at timestamp""",
    cluster_by=("rank_in_year",),
)

COMPLIANCE_FLAGS = YearlyTable(
    "compliance_flags",
    f"""contributor_key string, contributor_name string, contributor_type string,
        contributor_province string, contributor_postal_code string, contributor_city string,
        fiscal_year int, total_donated_amount {MONEY}, contribution_count bigint,
        avg_contribution_amount {MONEY}, distinct_recipients int, cap_status string,
        refund_amount {MONEY}, is_eo_reportable boolean, is_non_ontario boolean,
        is_province_unknown boolean, is_shared_address boolean, is_missing_name boolean,
        is_structuring_pattern boolean, is_multi_recipient boolean, _aggregated_at timestamp""",
    cluster_by=("cap_status",),
    is_spread=True,
)
DISCLOSURE_LIST = YearlyTable(
    "disclosure_list",
    f"""contributor_key string, contributor_last_name string, contributor_type string,
        contributor_city string, contributor_province string, contributor_postal_code string,
        fiscal_year int, total_donated_amount {MONEY}, is_eo_reportable boolean,
        cap_status string, _aggregated_at timestamp""",
    is_spread=True,
)
GOLD_TABLES = (
    BY_PARTY,
    BY_DISTRICT,
    BY_CONTRIBUTOR_TYPE,
    BY_YEAR,
    TOP_CONTRIBUTORS,
    COMPLIANCE_FLAGS,
    DISCLOSURE_LIST,
)

DONOR_CAP_STATUS = YearlyTable(
    "donor_cap_status",
    f"""contributor_key string, fiscal_year int, total_donated_amount {MONEY},
        contribution_count bigint, cap_status string, refund_amount {MONEY},
        loaded_through timestamp""",
    spread_by=DONOR_KEY,
)
CAP_STATUS_UPDATES = Table(
    "cap_status_updates",
    f"{DONOR_CAP_STATUS.schema}, old_total {MONEY}, old_status string",
)

LIVE_PARTY_TOTALS = Table(
    "live_contributions_by_party",
    f"""political_party string, fiscal_year int, total_monetary {MONEY},
        total_non_monetary {MONEY}, total_amount {MONEY}, contribution_count bigint,
        unique_contributors bigint, avg_contribution {MONEY}, _monetary_count bigint,
        _batch bigint""",
)
WEEKLY_RECEIPTS = Table(
    "weekly_receipts",
    f"""week_start date, political_party string, contribution_count bigint, total_amount {MONEY},
        late_count bigint""",
)
CAP_ALERTS = Table(
    "cap_alerts",
    f"""contributor_key string, fiscal_year int, alerted_at timestamp, total_at_alert {MONEY},
        gifts_at_alert bigint""",
)

DASHBOARD_MANIFEST = Table("dashboard_manifest", "dataset string, row_count bigint")
REPAIR_REPORT = Table(
    "repair_report",
    """table_name string, column_name string, changed_rows bigint, broken_rows bigint,
       distinct_values bigint""",
)
QUALITY_LOG = Table(
    "data_quality_log",
    string_columns_ddl(
        ["check_name", "status", "detail", "checked_at", "phase", "run_start"]
    ),
)

DONOR_MATCH_LABELS = Table(
    "donor_match_labels",
    "pair_id bigint, left_key string, right_key string, same_person boolean",
    key="pair_id",
)
AUDITED_GIFTS = Table(
    "audited_gifts",
    f"""gift_id bigint, recipient_id bigint, contributor_key string, electoral_event_key string,
        contribution_received_date date, monetary_amount {AMOUNT}, non_monetary_amount {AMOUNT},
        total_amount decimal(13,2)""",
    key="gift_id",
)
AUDIT_VERDICTS = Table(
    "audit_verdicts",
    "verdict_id bigint, contributor_key string, fiscal_year int, is_structuring boolean",
    key="verdict_id",
)
