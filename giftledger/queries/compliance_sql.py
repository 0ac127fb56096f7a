"""DuckDB reference SQL for the compliance queries."""

from giftledger.queries.common_sql import (
    GIFTS,
    MEAN_GIFT,
    MONETARY,
    MONEY,
    PARTY_LIST,
    TOTAL,
    blank,
    cap_status,
    mean,
    refund,
)
from giftledger.queries.dashboard_sql import DISTRICT_ANOMALIES

DONOR_YEAR_TOTALS = f"""
    SELECT contributor_key, fiscal_year, {MONETARY} AS total_donated_amount,
        count(*) AS contribution_count, {MEAN_GIFT} AS avg_contribution_amount,
        count(DISTINCT recipient_id)::INT AS distinct_recipients
    FROM {GIFTS} GROUP BY ALL"""

IDENTITY_FLAGS = f"""
    SELECT *,
        coalesce(upper(trim(contributor_province, ' ')), '') NOT IN ('', 'ON') AS is_non_ontario,
        {blank("contributor_province")} AS is_province_unknown,
        count(DISTINCT contributor_name)
            OVER (PARTITION BY contributor_postal_code, contributor_city) > 1 AS is_shared_address,
        {blank("contributor_first_name")} AND {blank("contributor_last_name")} AS is_missing_name
    FROM contributors"""

COMPLIANCE_FLAGS = f"""
    SELECT contributor_key, contributor_name, contributor_type, contributor_province,
        contributor_postal_code, contributor_city, fiscal_year, total_donated_amount,
        contribution_count, avg_contribution_amount, distinct_recipients,
        {cap_status("total_donated_amount")} AS cap_status,
        {refund("total_donated_amount")} AS refund_amount,
        total_donated_amount > 200 AS is_eo_reportable,
        is_non_ontario, is_province_unknown, is_shared_address, is_missing_name,
        contribution_count > 10 AND avg_contribution_amount < 50 AS is_structuring_pattern,
        distinct_recipients >= 3 AS is_multi_recipient
    FROM ({DONOR_YEAR_TOTALS}) LEFT JOIN ({IDENTITY_FLAGS}) USING (contributor_key)"""

DISCLOSURE_LIST = f"""
    SELECT contributor_key, contributor_name AS contributor_last_name, contributor_type,
        contributor_city, contributor_province, contributor_postal_code, fiscal_year,
        total_donated_amount, is_eo_reportable, cap_status
    FROM ({COMPLIANCE_FLAGS}) WHERE total_donated_amount > 200"""

SHARED_ADDRESSES = """
    SELECT contributor_postal_code, contributor_city,
        count(DISTINCT contributor_name) AS names_at_address, count(*) AS donor_count
    FROM contributors GROUP BY ALL HAVING names_at_address >= 2"""

CAP_STATUS_SUMMARY = f"""
    SELECT cap_status, count(*) AS donor_count, sum(refund_amount)::{MONEY} AS total_refund_exposure
    FROM ({COMPLIANCE_FLAGS}) GROUP BY ALL"""

REFUND_EXPOSURE = f"""
    SELECT count(*) AS over_cap_count,
        coalesce(sum(total_donated_amount - 3425), 0)::{MONEY} AS total_refund_exposure
    FROM ({DONOR_YEAR_TOTALS}) WHERE total_donated_amount > 3425"""

FLAG_COUNTS = " UNION ALL ".join(
    f"""SELECT '{flag}' AS flag_name, count(*) AS checked, count(*) FILTER ({flag}) AS flagged
        FROM ({source_query})"""
    for source_query, flags in (
        (
            IDENTITY_FLAGS,
            "is_non_ontario is_province_unknown is_missing_name is_shared_address",
        ),
        (
            COMPLIANCE_FLAGS,
            "is_eo_reportable is_structuring_pattern is_multi_recipient",
        ),
    )
    for flag in flags.split()
)

FLAG_PRIORITY = f"""
    SELECT contributor_key, fiscal_year, total_donated_amount,
        CASE WHEN total_donated_amount > 3425 THEN 1 WHEN is_missing_name THEN 2
            WHEN total_donated_amount = 3425 THEN 3 WHEN total_donated_amount >= 3000 THEN 4
            WHEN is_non_ontario THEN 5 WHEN is_shared_address THEN 6
            WHEN total_donated_amount > 200 THEN 7 END AS priority,
        ['over_cap', 'missing_name', 'at_cap', 'approaching_cap', 'non_ontario', 'shared_address',
         'reportable'][priority] AS top_flag
    FROM ({COMPLIANCE_FLAGS})"""

CAP_TRACKING = f"""
    SELECT contributor_key, contributor_name, count(*)::INT AS years_count,
        min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
        (count(*) FILTER (total > 3425))::INT AS years_over_cap,
        sum(total)::{MONEY} AS total_donated_amount
    FROM (SELECT *, total_donated_amount AS total FROM ({COMPLIANCE_FLAGS}))
    WHERE fiscal_year IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2 AND min(coalesce(total, 0)) >= 3000"""

REFUNDS_BY_GIFT = f"""
    SELECT *,
        ({refund("running_total")} - {refund("running_total - coalesce(monetary_amount, 0)")})
            ::{MONEY} AS refund_share
    FROM (
        SELECT contribution_id, contributor_key, fiscal_year, recipient_id, monetary_amount,
            (sum(coalesce(monetary_amount, 0)) OVER (PARTITION BY contributor_key, fiscal_year
                ORDER BY contribution_received_date NULLS LAST, contribution_id))::{MONEY}
                AS running_total
        FROM {GIFTS})
    WHERE refund_share <> 0"""

_GIFTS_WITH_LIMITS = f"""(
    SELECT *, (1750 + 25 * (fiscal_year - 2025))::{MONEY} AS annual_limit
    FROM {GIFTS} WHERE fiscal_year >= 2025)"""

_EXCESS = f"(total_contributed - annual_limit)::{MONEY} AS amount_over_limit"

OVER_LIMIT_CONTRIBUTORS = f"""
    SELECT *, {_EXCESS} FROM (
        SELECT contributor_key, contributor_name, political_party, fiscal_year,
            {TOTAL} AS total_contributed, annual_limit
        FROM {_GIFTS_WITH_LIMITS} WHERE political_party IS NOT NULL GROUP BY ALL)
    WHERE total_contributed > annual_limit"""

OVER_LIMIT_SUMMARY = f"""
    SELECT count(*) AS breach_count, max(amount_over_limit) AS max_over_limit,
        coalesce(sum(amount_over_limit), 0)::{MONEY} AS total_over_limit
    FROM ({OVER_LIMIT_CONTRIBUTORS})"""

OVER_LIMIT_CROSS_ENTITY = f"""
    SELECT *, {_EXCESS} FROM (
        SELECT contributor_key, political_party, fiscal_year,
            count(DISTINCT recipient_id) AS recipient_count, {TOTAL} AS total_contributed,
            annual_limit
        FROM {_GIFTS_WITH_LIMITS}
        WHERE political_party IS NOT NULL AND political_entity IN
            ('Registered associations', 'Nomination contestants', 'Candidates')
        GROUP BY ALL)
    WHERE total_contributed > annual_limit"""

LARGE_SINGLE_CONTRIBUTIONS = f"""
    SELECT contribution_id, contributor_key, contributor_name, political_party, fiscal_year,
        contribution_received_date, total_amount, annual_limit
    FROM {_GIFTS_WITH_LIMITS} WHERE total_amount > annual_limit"""

HIGH_TOTAL_ACROSS_PARTIES = f"""
    SELECT contributor_key, contributor_name, fiscal_year, {TOTAL} AS grand_total,
        count(DISTINCT political_party)::INT AS parties_count, {PARTY_LIST} AS parties_list
    FROM {GIFTS} GROUP BY ALL HAVING grand_total > 3500"""

MISSING_DATA_LARGE_DONORS = f"""
    SELECT contributor_key, contributor_name, fiscal_year, {TOTAL} AS total_contributed,
        concat_ws(', ', if({blank("contributor_province")}, 'province', NULL),
            if({blank("contributor_city")}, 'city', NULL),
            if({blank("contributor_postal_code")}, 'postal_code', NULL)) AS missing_field
    FROM {GIFTS} WHERE missing_field <> '' GROUP BY ALL HAVING total_contributed > 500"""

FREQUENT_SMALL_DONATIONS = f"""
    SELECT contributor_key, contributor_name, political_party, fiscal_year,
        count(*) AS num_contributions, {TOTAL} AS total_contributed,
        {mean("sum(total_amount)", "count(*)")} AS avg_per_contribution
    FROM {GIFTS} WHERE political_party IS NOT NULL
    GROUP BY ALL HAVING num_contributions >= 10 AND avg_per_contribution < 100"""

INELIGIBLE_CONTRIBUTIONS = f"""
    SELECT contribution_id, contributor_key, contributor_name, contributor_type, recipient_id,
        political_party, fiscal_year, total_amount
    FROM {GIFTS} WHERE upper(trim(contributor_type, ' ')) NOT IN ('', 'INDIVIDUALS')"""

ANOMALY_FINDINGS = f"""
    SELECT 'over_limit' AS finding, 'High' AS severity, contributor_key AS subject, fiscal_year,
        political_party, total_contributed AS amount
    FROM ({OVER_LIMIT_CONTRIBUTORS})
    UNION ALL SELECT 'large_single', 'High', contribution_id::VARCHAR, fiscal_year, political_party,
        total_amount
    FROM ({LARGE_SINGLE_CONTRIBUTIONS})
    UNION ALL SELECT 'high_cross_party', 'Medium', contributor_key, fiscal_year, NULL, grand_total
    FROM ({HIGH_TOTAL_ACROSS_PARTIES})
    UNION ALL SELECT 'high_avg_district', 'Medium', electoral_district, fiscal_year,
        political_party, avg_per_contributor
    FROM ({DISTRICT_ANOMALIES}) WHERE anomaly_flag = 'High Avg'
    UNION ALL SELECT 'single_donor_district', 'Medium', electoral_district, fiscal_year,
        political_party, total_amount
    FROM ({DISTRICT_ANOMALIES}) WHERE anomaly_flag = 'Single Donor'
    UNION ALL SELECT 'frequent_small', 'Low', contributor_key, fiscal_year, political_party,
        total_contributed
    FROM ({FREQUENT_SMALL_DONATIONS})
    UNION ALL SELECT 'missing_data', 'Low', contributor_key, fiscal_year, NULL, total_contributed
    FROM ({MISSING_DATA_LARGE_DONORS})"""
