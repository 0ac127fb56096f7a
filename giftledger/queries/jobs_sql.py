"""DuckDB reference SQL for the expected output of the job test runs."""

from giftledger.queries import compliance_sql, dashboard_sql, filings_sql, totals_sql
from giftledger.queries.common_sql import MONEY, TOTAL, repair_encoding, upper
from giftledger.queries.quality_sql import STRING_CELLS, STRING_COLUMNS

_AGGREGATES = {
    "by_party": totals_sql.BY_PARTY,
    "by_district": totals_sql.BY_DISTRICT,
    "by_contributor_type": totals_sql.BY_CONTRIBUTOR_TYPE,
    "by_year": totals_sql.BY_YEAR_WITH_EXACT_MEDIAN,
    "top_contributors": totals_sql.TOP_CONTRIBUTORS,
}

GOLD_CHECKS = f"""
    WITH {", ".join(f"{name} AS ({sql})" for name, sql in _AGGREGATES.items())},
    counts (check_name, observed) AS (
        {" UNION ALL ".join(f"SELECT 'Row count > 0: {t}', count(*) FROM {t}" for t in _AGGREGATES)}
        UNION ALL SELECT 'No NULL political_party in by_party', count(*) FROM by_party
        WHERE political_party IS NULL
        UNION ALL SELECT 'No NULL fiscal_year in by_year', count(*) FROM by_year
        WHERE fiscal_year IS NULL
        UNION ALL SELECT 'Amount consistency: by_party totals match by_year', count(*)
        FROM by_year y WHERE abs(y.total_amount
            - (SELECT sum(total_amount) FROM by_party WHERE fiscal_year = y.fiscal_year)) > 0.01
        UNION ALL SELECT 'No duplicate rank_in_year per fiscal_year', count(*) FROM (
            SELECT 1 FROM top_contributors GROUP BY fiscal_year, rank_in_year HAVING count(*) > 1))
    SELECT check_name, if((observed > 0) = (check_name LIKE 'Row%'), 'PASS', 'FAIL') AS status,
        observed
    FROM counts"""

_PRIMARY_KEYS = {
    "contributions": "contribution_id",
    "contributors": "contributor_key",
    "recipients": "recipient_id",
    "electoral_events": "electoral_event_key",
}
_PRIMARY_KEY_COUNTS = [
    f"""SELECT 'has_rows', '{table}', count(*) FROM {table}
        UNION ALL SELECT 'null_key', '{table}', count(*) - count({key}) FROM {table}
        UNION ALL SELECT 'repeated_key', '{table}', count({key})
        FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"""
    for table, key in _PRIMARY_KEYS.items()
]
_FOREIGN_KEY_COUNTS = [
    f"""SELECT 'unmatched_reference', '{key}', count(*)
        FROM contributions ANTI JOIN {table} USING ({key})"""
    for table, key in _PRIMARY_KEYS.items()
    if table != "contributions"
]

STAR_CHECKS = f"""
    WITH counts (check_name, target, observed) AS (
        {" UNION ALL ".join(_PRIMARY_KEY_COUNTS + _FOREIGN_KEY_COUNTS)})
    SELECT *, if((observed > 0) = (check_name = 'has_rows'), 'PASS', 'FAIL') AS status
    FROM counts"""

_DATASETS = {
    "contributions_by_party": totals_sql.BY_PARTY,
    "contributions_by_year": totals_sql.BY_YEAR_WITH_EXACT_MEDIAN,
    "contributions_by_contributor_type": totals_sql.BY_CONTRIBUTOR_TYPE,
    "top_contributors": totals_sql.TOP_CONTRIBUTORS,
    "report_overview_counters": dashboard_sql.OVERVIEW_COUNTERS,
    "report_top_districts": dashboard_sql.TOP_DISTRICTS,
    "report_party_share": dashboard_sql.PARTY_SHARE,
    "report_party_year_comparison": dashboard_sql.PARTY_YEAR_COMPARISON,
    "report_party_monetary_split": dashboard_sql.PARTY_MONETARY_SPLIT,
    "report_party_avg_vs_count": dashboard_sql.PARTY_MEANS_WITH_EXACT_MEDIAN,
    "report_district_anomalies": dashboard_sql.DISTRICT_ANOMALIES,
    "report_anomaly_distribution": dashboard_sql.ANOMALY_DISTRIBUTION,
    "report_gift_size_distribution": dashboard_sql.GIFT_SIZE_DISTRIBUTION,
    "report_top_donor_provinces": dashboard_sql.TOP_DONOR_PROVINCES,
    "report_multi_party_donors": dashboard_sql.MULTI_PARTY_DONORS,
    "report_province_by_party": dashboard_sql.PROVINCE_BY_PARTY,
    "report_top_provinces": dashboard_sql.TOP_PROVINCES,
    "report_party_province_matrix": dashboard_sql.PARTY_PROVINCE_MATRIX,
    "report_donor_frequency": dashboard_sql.DONOR_FREQUENCY,
    "report_repeat_donors": dashboard_sql.REPEAT_DONORS,
    "report_donor_scatter": dashboard_sql.DONOR_SCATTER,
    "over_limit_contributors": compliance_sql.OVER_LIMIT_CONTRIBUTORS,
    "over_limit_summary": compliance_sql.OVER_LIMIT_SUMMARY,
    "high_total_across_parties": compliance_sql.HIGH_TOTAL_ACROSS_PARTIES,
    "large_single_contributions": compliance_sql.LARGE_SINGLE_CONTRIBUTIONS,
    "missing_data_large_donors": compliance_sql.MISSING_DATA_LARGE_DONORS,
    "frequent_small_donations": compliance_sql.FREQUENT_SMALL_DONATIONS,
}

_CURRENT_GIFTS = """
    current_gifts AS (
        SELECT * FROM contributions WHERE electoral_event_key IN
            (SELECT electoral_event_key FROM electoral_events WHERE fiscal_year IN (2025, 2026)))"""

CURRENT_DATASETS = {
    name: f"WITH {_CURRENT_GIFTS} FROM (WITH contributions AS (FROM current_gifts) FROM ({sql}))"
    for name, sql in _DATASETS.items()
}

DATASET_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({sql})"
    for name, sql in CURRENT_DATASETS.items()
)

_MASKED_COLUMNS = ", ".join(
    f"if(contributor_{field} IS NULL, NULL, '[masked]') AS contributor_{field}"
    for field in ("name", "last_name", "first_name", "middle_initial", "postal_code")
)

MASKED_DONORS = f"SELECT * REPLACE ({_MASKED_COLUMNS}) FROM contributors"

# Null placeholders don't affect counts, but give every column a report row even in empty tables.
_NULL_CELLS = ", ".join(
    f"('{table}', '{column}', NULL)"
    for table, columns in STRING_COLUMNS.items()
    for column in columns
)

REPAIR_REPORT = f"""
    WITH cells AS (SELECT *, cell AS stored FROM ({STRING_CELLS} UNION ALL VALUES {_NULL_CELLS}))
    SELECT table_name, column_name, count(*) FILTER (cell <> stored) AS changed_rows,
        count(*) FILTER (regexp_matches(cell, 'Ã[©¨´ª§]')) AS broken_rows,
        count(DISTINCT cell) AS distinct_values
    FROM {repair_encoding("cells", ["cell"])} GROUP BY ALL"""

CITY_CHANGES = f"""
    SELECT contributor_key, city AS contributor_city, city IS DISTINCT FROM stored AS is_changed
    FROM (
        SELECT contributor_key, contributor_city AS stored, {upper("stored")} AS capitals,
            if(capitals LIKE 'MONTR%' AND capitals NOT IN ('MONTREAL', 'MONTREAL-NORD',
                    'MONTREAL-OUEST', 'MONTREAL OUEST', 'MONTREAL WEST', 'MONTREAL-LACHINE',
                    'MONTREAL. ARR ST LAURENT'),
                regexp_replace(capitals, 'MONTR.*?AL', 'MONTRÉAL', 'gs'), capitals) AS city
        FROM contributors)"""

GIFTS_PER_MONTH = f"""
    SELECT date_trunc('month', contribution_received_date)::DATE AS received_month,
        count(*) AS contribution_count, {TOTAL} AS total_amount,
        min(contribution_received_date) AS first_date, max(contribution_received_date) AS last_date
    FROM contributions GROUP BY ALL"""


def _merged(table: str, source_sql: str) -> str:
    key = _PRIMARY_KEYS[table]
    return f"""
        WITH changes AS (FROM ({source_sql}) EXCEPT FROM {table})
        SELECT *, if({key} IN (SELECT {key} FROM {table}), 'updated', 'inserted') AS merge_action
        FROM changes
        UNION ALL SELECT *, 'unchanged' FROM {table} ANTI JOIN changes USING ({key})"""


MERGED_CONTRIBUTORS = _merged("contributors", filings_sql.CONTRIBUTOR_DIMENSION)

MERGED_EVENTS = _merged("electoral_events", filings_sql.EVENT_DIMENSION)

MERGED_RECIPIENTS = f"""
    SELECT merged.*, recipients.political_party AS previous_party
    FROM ({_merged("recipients", filings_sql.RECIPIENT_DIMENSION)}) merged
    LEFT JOIN recipients USING (recipient_id)"""

_NULL_CHECK_ENTRIES = " UNION ALL ".join(
    f"""SELECT 'fact_nulls', '{column}', if(count(*) = count({column}), 'PASS', 'FAIL'),
        '2027-01-01 00:00:00', count(*) - count({column}) FROM contributions"""
    for column in ("recipient_id", "contribution_received_date", "monetary_amount")
)

CHECK_HISTORY = f"""
    WITH entries AS (
        SELECT phase, check_name, status, replace(checked_at, 'T', ' ') AS moment,
            NULL::BIGINT AS observed
        FROM data_quality_log UNION ALL {_NULL_CHECK_ENTRIES})
    SELECT phase, check_name, count(*) AS entries, count(*) FILTER (status = 'FAIL') AS failures,
        first(status ORDER BY moment DESC, observed IS NULL, status) AS last_status,
        first(observed ORDER BY moment DESC, observed IS NULL, status) AS last_observed
    FROM entries GROUP BY ALL"""

_LABELLED_PARTY = """CASE
    WHEN party LIKE '%Bloc%' AND party LIKE '%cois%' THEN 'Bloc Québécois'
    WHEN party LIKE '%Rhinoc%' AND party LIKE '%Party%' THEN 'Parti Rhinocéros Party'
    WHEN party LIKE '%Ralliement%' AND party LIKE '%alin%' THEN 'Ralliement Boréalin'
    WHEN party LIKE '%risson%' AND party LIKE '%Party%' THEN 'Parti Hérisson Party'
    WHEN party LIKE '%lan des Clairi%' THEN 'Élan des Clairières'
    WHEN party LIKE '%Union des C%' AND party LIKE '%teaux Givr%' THEN 'Union des Côteaux Givrés'
    ELSE party END"""

REPAIRED_PARTIES = f"""
    SELECT recipient_id, {_LABELLED_PARTY} AS political_party, party AS previous_party,
        political_party IS DISTINCT FROM party AS is_changed
    FROM (SELECT recipient_id, political_party AS party FROM recipients)"""

PARTY_PERIODS = f"""
    WITH votes AS (
        SELECT recipient_id, _ingested_at, {_LABELLED_PARTY} AS label, count(*) AS n
        FROM (SELECT *, political_party AS party FROM {filings_sql.clean_filings("raw_contributions")})
        WHERE recipient_id IS NOT NULL AND party <> '' GROUP BY ALL),
    loads AS (
        SELECT recipient_id, _ingested_at, first(label ORDER BY n DESC, label) AS label, sum(n) AS n
        FROM votes GROUP BY ALL),
    starts AS (
        FROM loads QUALIFY label IS DISTINCT FROM
            lag(label) OVER (PARTITION BY recipient_id ORDER BY _ingested_at)),
    periods AS (
        SELECT recipient_id, (row_number() OVER in_time)::INT AS version, label AS political_party,
            _ingested_at AS valid_from, lead(_ingested_at) OVER in_time AS valid_to
        FROM starts WINDOW in_time AS (PARTITION BY recipient_id ORDER BY _ingested_at))
    SELECT periods.*, sum(n)::BIGINT AS row_count FROM periods JOIN loads USING (recipient_id)
    WHERE _ingested_at >= valid_from AND (_ingested_at < valid_to OR valid_to IS NULL)
    GROUP BY ALL"""

_PARTY_TOTALS_AFTER_LOAD = f"""
    SELECT political_party, fiscal_year, {TOTAL} AS total_amount, count(*) AS contribution_count,
        count(DISTINCT contributor_key) AS unique_contributors
    FROM (FROM contributions UNION ALL BY NAME FROM ({filings_sql.FACT_WITHOUT_IDS}))
    LEFT JOIN ({MERGED_RECIPIENTS}) USING (recipient_id)
    LEFT JOIN ({MERGED_EVENTS}) USING (electoral_event_key)
    GROUP BY ALL"""

_RESTATED_METRICS = ", ".join(
    f"""coalesce({alias}.total_amount, 0)::{MONEY} AS {alias}_amount,
        coalesce({alias}.contribution_count, 0) AS {alias}_gifts,
        coalesce({alias}.unique_contributors, 0) AS {alias}_donors"""
    for alias in ("old", "new")
)

RESTATED_PARTY_TOTALS = f"""
    SELECT coalesce(old.political_party, new.political_party) AS political_party,
        coalesce(old.fiscal_year, new.fiscal_year) AS fiscal_year, {_RESTATED_METRICS}
    FROM ({totals_sql.BY_PARTY}) old FULL JOIN ({_PARTY_TOTALS_AFTER_LOAD}) new
        ON old.political_party IS NOT DISTINCT FROM new.political_party
        AND old.fiscal_year IS NOT DISTINCT FROM new.fiscal_year"""

LAYER_TOTALS = f"""
    WITH gifts AS MATERIALIZED (FROM {filings_sql.clean_filings(f"({filings_sql.DISTINCT_FILINGS})")}),
    donor_years AS (
        SELECT sum(monetary_amount) AS donated, sum(total_amount) AS given,
            row_number() OVER (PARTITION BY fiscal_year ORDER BY given DESC) AS place
        FROM gifts GROUP BY contributor_key, fiscal_year),
    figures (layer, table_name, record_count, amount) AS (
        SELECT 'bronze', 'raw_contributions', count(*), NULL FROM raw_contributions
        UNION ALL SELECT 'silver', 'contributions', count(*), sum(total_amount) FROM gifts
        UNION ALL SELECT 'silver', 'contributors', count(DISTINCT contributor_key), NULL FROM gifts
        UNION ALL SELECT 'silver', 'recipients', count(DISTINCT recipient_id), NULL FROM gifts
        UNION ALL SELECT 'silver', 'electoral_events', count(DISTINCT electoral_event_key), NULL
        FROM gifts
        UNION ALL SELECT 'gold',
            'contributions_by_' || unnest(['party', 'district', 'contributor_type', 'year']),
            count(*), sum(total_amount) FROM gifts
        UNION ALL SELECT 'gold', 'top_contributors', count(*), sum(given) FROM donor_years
        WHERE place <= 100
        UNION ALL SELECT 'gold', 'compliance_flags', count(*), sum(donated) FROM donor_years
        UNION ALL SELECT 'gold', 'disclosure_list', count(*), sum(donated) FROM donor_years
        WHERE donated > 200)
    SELECT layer, table_name, record_count, amount::DECIMAL(38,2) AS total_amount FROM figures"""
