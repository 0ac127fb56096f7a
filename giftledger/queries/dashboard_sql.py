"""DuckDB reference SQL for the dashboard queries."""

from giftledger.queries.common_sql import (
    DONORS,
    GIFTS,
    MEAN_GIFT,
    MEDIAN_GIFT,
    MONETARY,
    MONEY,
    NON_MONETARY,
    TOTAL,
    mean,
    percent,
)
from giftledger.queries.totals_sql import (
    CONTRIBUTOR_YEAR_TOTALS,
    SHARE_OF_YEAR,
    TOP_CONTRIBUTORS,
)

OVERVIEW_COUNTERS = f"""
    SELECT {TOTAL} AS total_amount, count(*) AS contribution_count,
        {DONORS} AS unique_contributors, {MEAN_GIFT} AS avg_contribution
    FROM {GIFTS} WHERE fiscal_year IN (2025, 2026)"""

TOP_DISTRICTS = f"""
    SELECT *,
        (row_number() OVER (ORDER BY total_amount DESC, electoral_district))::INT AS district_rank
    FROM (
        SELECT electoral_district, {TOTAL} AS total_amount, count(*) AS contribution_count
        FROM {GIFTS} WHERE electoral_district IS NOT NULL GROUP BY ALL)
    QUALIFY district_rank <= 20"""

PARTY_SHARE = f"""
    SELECT *, {SHARE_OF_YEAR} AS share_pct
    FROM (SELECT fiscal_year, political_party, {TOTAL} AS total_amount FROM {GIFTS} GROUP BY ALL)"""

PARTY_YEAR_COMPARISON = f"""
    SELECT political_party,
        (sum(total_amount) FILTER (fiscal_year = 2025))::{MONEY} AS total_2025,
        (sum(total_amount) FILTER (fiscal_year = 2026))::{MONEY} AS total_2026
    FROM {GIFTS} WHERE fiscal_year IN (2025, 2026) GROUP BY ALL"""

PARTY_MONETARY_SPLIT = f"""
    SELECT *, {percent("non_monetary", "total_amount")} AS non_monetary_pct FROM (
        SELECT fiscal_year, political_party, {MONETARY} AS monetary, {NON_MONETARY} AS non_monetary,
            {TOTAL} AS total_amount
        FROM {GIFTS} GROUP BY ALL)"""

PARTY_MEANS_WITH_EXACT_MEDIAN = f"""
    SELECT fiscal_year, political_party, {TOTAL} AS total_amount, {DONORS} AS unique_contributors,
        {MEAN_GIFT} AS avg_contribution, {MEDIAN_GIFT} AS median_contribution
    FROM {GIFTS} GROUP BY ALL"""

DISTRICT_ANOMALIES = f"""
    SELECT *, {mean("total_amount", "unique_contributors")} AS avg_per_contributor,
        CASE WHEN avg_per_contributor > 1500 THEN 'High Avg'
            WHEN unique_contributors = 1 AND total_amount > 1000 THEN 'Single Donor'
            ELSE 'Normal' END AS anomaly_flag
    FROM (
        SELECT electoral_district, fiscal_year, political_party, {TOTAL} AS total_amount,
            {DONORS} AS unique_contributors
        FROM {GIFTS} WHERE electoral_district IS NOT NULL GROUP BY ALL)"""

ANOMALY_DISTRIBUTION = f"""
    SELECT fiscal_year, floor(avg_per_contributor / 200)::BIGINT * 200 AS avg_bucket,
        count(*) AS district_count, count(*) FILTER (anomaly_flag <> 'Normal') AS anomaly_count
    FROM ({DISTRICT_ANOMALIES}) GROUP BY ALL"""

GIFT_SIZE_DISTRIBUTION = f"""
    SELECT fiscal_year, floor(total_amount / 200)::BIGINT * 200 AS bucket_start,
        bucket_start || ' to under ' || (bucket_start + 200) AS amount_range,
        count(*) AS contribution_count, {TOTAL} AS total_amount
    FROM {GIFTS} GROUP BY ALL"""

TOP_DONOR_PROVINCES = f"""
    SELECT fiscal_year, coalesce(contributor_province, 'Unknown') AS province,
        count(*) AS donor_count, {TOTAL} AS total_amount
    FROM ({TOP_CONTRIBUTORS}) GROUP BY ALL"""

MULTI_PARTY_DONORS = f"""
    SELECT t.contributor_key, t.contributor_name, t.fiscal_year, rank_in_year, t.total_amount,
        count(DISTINCT political_party)::INT AS parties_count, parties_contributed_to
    FROM ({TOP_CONTRIBUTORS}) t JOIN {GIFTS} g
        ON t.contributor_key = g.contributor_key
        AND t.fiscal_year IS NOT DISTINCT FROM g.fiscal_year
    GROUP BY ALL HAVING parties_count >= 2"""

PROVINCE_BY_PARTY = f"""
    SELECT fiscal_year, province, political_party, {TOTAL} AS total_amount,
        count(*) AS contribution_count
    FROM {GIFTS} GROUP BY ALL"""

TOP_PROVINCES = f"""
    SELECT *, (row_number() OVER (ORDER BY total_amount DESC, province))::INT AS province_rank
    FROM (
        SELECT province, {TOTAL} AS total_amount, {DONORS} AS unique_contributors,
            {MEAN_GIFT} AS avg_contribution
        FROM {GIFTS} GROUP BY ALL)
    QUALIFY province_rank <= 10"""

_PROVINCE_CODES = tuple("AB BC MB NB NL NS NT NU ON PE QC SK YT".split())
_PROVINCE_TOTALS = ", ".join(
    f"(sum(total_amount) FILTER (province = '{code}'))::{MONEY} AS total_{code.lower()}"
    for code in _PROVINCE_CODES
)

PARTY_PROVINCE_MATRIX = f"""
    SELECT fiscal_year, political_party, {_PROVINCE_TOTALS},
        (sum(total_amount) FILTER (province NOT IN {_PROVINCE_CODES}))::{MONEY} AS total_unknown
    FROM {GIFTS} GROUP BY ALL"""

DONOR_FREQUENCY = f"""
    SELECT fiscal_year,
        CASE WHEN contribution_count = 1 THEN 'Single'
            WHEN contribution_count <= 5 THEN 'Occasional'
            WHEN contribution_count <= 12 THEN 'Regular' ELSE 'Frequent' END
            AS contribution_count_bucket,
        count(*) AS contributor_count
    FROM ({CONTRIBUTOR_YEAR_TOTALS}) GROUP BY ALL"""

REPEAT_DONORS = f"""
    SELECT fiscal_year, if(contribution_count = 1, 'One-Time', 'Repeat') AS donor_type,
        count(*) AS donor_count, {TOTAL} AS total_amount
    FROM ({CONTRIBUTOR_YEAR_TOTALS}) GROUP BY ALL"""

DONOR_SCATTER = f"""
    SELECT *,
        (row_number() OVER (ORDER BY total_contributed DESC, contributor_key))::INT AS donor_rank
    FROM (
        SELECT contributor_key, contributor_name, province, count(*) AS num_contributions,
            {TOTAL} AS total_contributed
        FROM {GIFTS} GROUP BY ALL)
    WHERE total_contributed > 500 AND total_contributed <= 50000 AND num_contributions <= 50
    QUALIFY donor_rank <= 200"""

DISTRICT_TOTALS = f"""
    SELECT fiscal_year,
        coalesce(electoral_district, 'National / No District') AS electoral_district,
        {TOTAL} AS total_amount, count(*) AS contribution_count, {DONORS} AS unique_contributors
    FROM {GIFTS} GROUP BY ALL"""
