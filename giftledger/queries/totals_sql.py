"""DuckDB reference SQL for the aggregate and trend queries."""

from giftledger.queries.common_sql import (
    DONORS,
    GIFTS,
    MEAN_GIFT,
    MEDIAN_GIFT,
    MONETARY,
    MONEY,
    NON_MONETARY,
    PARTY_LIST,
    TOTAL,
    percent,
)

SHARE_OF_YEAR = f"""CASE WHEN fiscal_year IS NOT NULL
    THEN {percent("total_amount", "sum(total_amount) OVER (PARTITION BY fiscal_year)")} END"""

BY_PARTY = f"""
    SELECT political_party, fiscal_year, {MONETARY} AS total_monetary,
        {NON_MONETARY} AS total_non_monetary, {TOTAL} AS total_amount,
        count(*) AS contribution_count, {DONORS} AS unique_contributors,
        {MEAN_GIFT} AS avg_contribution
    FROM {GIFTS} GROUP BY ALL"""

BY_DISTRICT = f"""
    SELECT electoral_district, fiscal_year, political_party, {MONETARY} AS total_monetary,
        {TOTAL} AS total_amount, count(*) AS contribution_count, {DONORS} AS unique_contributors
    FROM {GIFTS} GROUP BY ALL"""

BY_CONTRIBUTOR_TYPE = f"""
    SELECT *, {SHARE_OF_YEAR} AS pct_of_total_amount FROM (
        SELECT fiscal_year, contributor_type, {MONETARY} AS total_monetary,
            {TOTAL} AS total_amount, count(*) AS contribution_count,
            {DONORS} AS unique_contributors
        FROM {GIFTS} GROUP BY ALL)"""

BY_YEAR_WITH_EXACT_MEDIAN = f"""
    SELECT fiscal_year, {MONETARY} AS total_monetary, {NON_MONETARY} AS total_non_monetary,
        {TOTAL} AS total_amount, count(*) AS contribution_count, {DONORS} AS unique_contributors,
        count(DISTINCT recipient_id) AS unique_recipients, {MEAN_GIFT} AS avg_contribution,
        {MEDIAN_GIFT} AS median_contribution
    FROM {GIFTS} GROUP BY ALL"""

CONTRIBUTOR_YEAR_TOTALS = f"""
    SELECT contributor_key, contributor_name, contributor_type, contributor_province, fiscal_year,
        {MONETARY} AS total_monetary, {TOTAL} AS total_amount, count(*) AS contribution_count,
        {PARTY_LIST} AS parties_contributed_to
    FROM {GIFTS} GROUP BY ALL"""

TOP_CONTRIBUTORS = f"""
    SELECT *,
        (row_number() OVER (PARTITION BY fiscal_year ORDER BY total_amount DESC, contributor_key))
            ::INT AS rank_in_year
    FROM ({CONTRIBUTOR_YEAR_TOTALS}) QUALIFY rank_in_year <= 100"""

_PARTY_DONORS = f"""
    SELECT political_party, fiscal_year, contributor_key, sum(total_amount) AS amount FROM {GIFTS}
    WHERE political_party IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL"""

DONOR_RETENTION = f"""
    WITH donors AS ({_PARTY_DONORS}),
    histories AS (
        SELECT political_party, contributor_key, list(fiscal_year) AS years FROM donors
        GROUP BY ALL),
    standings AS (
        SELECT political_party, fiscal_year, fiscal_year IN years AS now,
            fiscal_year - 1 IN years AS just_before, list_min(years) < fiscal_year AS earlier
        FROM (SELECT DISTINCT political_party, fiscal_year FROM donors)
        JOIN histories USING (political_party))
    SELECT political_party, fiscal_year, count(*) FILTER (now) AS donor_count,
        count(*) FILTER (now AND NOT earlier) AS new_donors,
        count(*) FILTER (now AND just_before) AS retained_donors,
        count(*) FILTER (now AND earlier AND NOT just_before) AS returning_donors,
        count(*) FILTER (just_before AND NOT now) AS lapsed_donors
    FROM standings GROUP BY ALL"""

PARTY_DONOR_OVERLAP = f"""
    WITH donors AS (
        SELECT *, count(*) OVER (PARTITION BY political_party, fiscal_year) AS base
        FROM ({_PARTY_DONORS}))
    SELECT fiscal_year, a.political_party AS party_a, b.political_party AS party_b,
        count(*) AS shared_donors, count(*) / (max(a.base + b.base) - count(*)) AS overlap_ratio,
        sum(a.amount + b.amount)::{MONEY} AS shared_amount
    FROM donors a JOIN donors b USING (fiscal_year, contributor_key)
    WHERE a.political_party < b.political_party GROUP BY ALL"""

LATE_REPORTED_GIFTS = f"""
    SELECT fiscal_year, (fiscal_year - year(contribution_received_date))::INT AS years_late,
        count(*) AS contribution_count, {TOTAL} AS total_amount,
        count(DISTINCT recipient_id) AS unique_recipients
    FROM {GIFTS} GROUP BY ALL"""

EXACT_DONORS_BY_YEAR_RANGE = f"""
    WITH gifts AS {GIFTS},
    years AS (SELECT DISTINCT political_party, fiscal_year FROM gifts)
    SELECT a.political_party, a.fiscal_year AS from_year, b.fiscal_year AS to_year,
        count(*) AS contribution_count, {DONORS} AS donors
    FROM years a
    JOIN years b ON a.political_party IS NOT DISTINCT FROM b.political_party
    JOIN gifts g ON a.political_party IS NOT DISTINCT FROM g.political_party
    WHERE g.fiscal_year BETWEEN a.fiscal_year AND b.fiscal_year GROUP BY ALL"""
