"""Test that each deterministic named query matches its reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from giftledger.queries import (
    compliance,
    compliance_sql,
    dashboard,
    dashboard_sql,
    filings,
    filings_sql,
    jobs,
    jobs_sql,
    quality,
    quality_sql,
    totals,
    totals_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    filings.dedup_raw_rows: filings_sql.DISTINCT_FILINGS,
    filings.repair_text_encoding: filings_sql.REPAIRED_TEXT,
    filings.standardize_addresses: filings_sql.STANDARD_ADDRESSES,
    filings.parse_typed_fields: filings_sql.TYPED_FIELDS,
    filings.replace_garbled_letters: filings_sql.LETTER_CHANGES,
    filings.canonicalize_party_labels: filings_sql.PARTY_LABELS,
    filings.silver_recipients: filings_sql.RECIPIENT_DIMENSION,
    filings.silver_contributors: filings_sql.CONTRIBUTOR_DIMENSION,
    filings.silver_electoral_events: filings_sql.EVENT_DIMENSION,
    filings.profile_categories: filings_sql.CATEGORY_FREQUENCIES,
    filings.profile_blanks: filings_sql.BLANK_COUNTS,
    filings.profile_duplicates: filings_sql.DUPLICATE_COUNTS,
    filings.profile_dates: filings_sql.FIRST_DATES,
    filings.profile_non_numeric_amounts: filings_sql.NON_NUMERIC_AMOUNTS,
    totals.contributions_by_party: totals_sql.BY_PARTY,
    totals.contributions_by_district: totals_sql.BY_DISTRICT,
    totals.contributions_by_contributor_type: totals_sql.BY_CONTRIBUTOR_TYPE,
    totals.contributions_by_year_exact: totals_sql.BY_YEAR_WITH_EXACT_MEDIAN,
    totals.contributor_year_totals: totals_sql.CONTRIBUTOR_YEAR_TOTALS,
    totals.top_contributors: totals_sql.TOP_CONTRIBUTORS,
    totals.donor_retention: totals_sql.DONOR_RETENTION,
    totals.party_donor_overlap: totals_sql.PARTY_DONOR_OVERLAP,
    totals.late_reported_gifts: totals_sql.LATE_REPORTED_GIFTS,
    compliance.donor_year_totals: compliance_sql.DONOR_YEAR_TOTALS,
    compliance.donor_identity_flags: compliance_sql.IDENTITY_FLAGS,
    compliance.shared_addresses: compliance_sql.SHARED_ADDRESSES,
    compliance.cap_status_summary: compliance_sql.CAP_STATUS_SUMMARY,
    compliance.refund_exposure: compliance_sql.REFUND_EXPOSURE,
    compliance.flag_counts: compliance_sql.FLAG_COUNTS,
    compliance.flag_priority: compliance_sql.FLAG_PRIORITY,
    compliance.cap_tracking: compliance_sql.CAP_TRACKING,
    compliance.refunds_by_gift: compliance_sql.REFUNDS_BY_GIFT,
    compliance.over_limit_contributors: compliance_sql.OVER_LIMIT_CONTRIBUTORS,
    compliance.over_limit_summary: compliance_sql.OVER_LIMIT_SUMMARY,
    compliance.over_limit_cross_entity: compliance_sql.OVER_LIMIT_CROSS_ENTITY,
    compliance.large_single_contributions: compliance_sql.LARGE_SINGLE_CONTRIBUTIONS,
    compliance.high_total_across_parties: compliance_sql.HIGH_TOTAL_ACROSS_PARTIES,
    compliance.missing_data_large_donors: compliance_sql.MISSING_DATA_LARGE_DONORS,
    compliance.frequent_small_donations: compliance_sql.FREQUENT_SMALL_DONATIONS,
    compliance.ineligible_contributions: compliance_sql.INELIGIBLE_CONTRIBUTIONS,
    compliance.anomaly_findings: compliance_sql.ANOMALY_FINDINGS,
    dashboard.report_overview_counters: dashboard_sql.OVERVIEW_COUNTERS,
    dashboard.report_top_districts: dashboard_sql.TOP_DISTRICTS,
    dashboard.report_district_totals: dashboard_sql.DISTRICT_TOTALS,
    dashboard.report_party_share: dashboard_sql.PARTY_SHARE,
    dashboard.report_party_year_comparison: dashboard_sql.PARTY_YEAR_COMPARISON,
    dashboard.report_party_monetary_split: dashboard_sql.PARTY_MONETARY_SPLIT,
    dashboard.report_district_anomalies: dashboard_sql.DISTRICT_ANOMALIES,
    dashboard.report_anomaly_distribution: dashboard_sql.ANOMALY_DISTRIBUTION,
    dashboard.report_gift_size_distribution: dashboard_sql.GIFT_SIZE_DISTRIBUTION,
    dashboard.report_top_donor_provinces: dashboard_sql.TOP_DONOR_PROVINCES,
    dashboard.report_multi_party_donors: dashboard_sql.MULTI_PARTY_DONORS,
    dashboard.report_province_by_party: dashboard_sql.PROVINCE_BY_PARTY,
    dashboard.report_top_provinces: dashboard_sql.TOP_PROVINCES,
    dashboard.report_party_province_matrix: dashboard_sql.PARTY_PROVINCE_MATRIX,
    dashboard.report_donor_frequency: dashboard_sql.DONOR_FREQUENCY,
    dashboard.report_repeat_donors: dashboard_sql.REPEAT_DONORS,
    dashboard.report_donor_scatter: dashboard_sql.DONOR_SCATTER,
    quality.table_summary: quality_sql.TABLE_SUMMARY,
    quality.find_matching_values: quality_sql.MATCHING_VALUES,
    quality.scan_encoding_artifacts: quality_sql.ENCODING_ARTIFACTS,
    quality.name_variants: quality_sql.NAME_VARIANTS,
    quality.name_spellings: quality_sql.NAME_SPELLINGS,
    quality.cleaning_metrics: quality_sql.CLEANING_METRICS,
    quality.fuzzy_donor_pairs: quality_sql.FUZZY_DONOR_PAIRS,
    quality.resolve_donor_identities: quality_sql.DONOR_IDENTITIES,
    quality.resolved_cap_breaches: quality_sql.RESOLVED_CAP_BREACHES,
    jobs.clean_silver_contributors: quality_sql.CLEANED_CONTRIBUTORS,
    jobs.validate_star: jobs_sql.STAR_CHECKS,
    jobs.aggregate_gold: jobs_sql.GOLD_CHECKS,
    jobs.apply_compliance_rules: compliance_sql.COMPLIANCE_FLAGS,
    jobs.disclosure_list: compliance_sql.DISCLOSURE_LIST,
    jobs.publish_dashboard_datasets: jobs_sql.DATASET_SIZES,
    jobs.publish_masked_donors: jobs_sql.MASKED_DONORS,
    jobs.repair_stored_encoding: jobs_sql.REPAIR_REPORT,
    jobs.canonicalize_city_names: jobs_sql.CITY_CHANGES,
    jobs.repair_stored_parties: jobs_sql.REPAIRED_PARTIES,
    jobs.recipient_party_history: jobs_sql.PARTY_PERIODS,
    jobs.apply_new_filings: jobs_sql.RESTATED_PARTY_TOTALS,
    jobs.rebuild_named_tables: jobs_sql.LAYER_TOTALS,
    jobs.cluster_contributions: jobs_sql.GIFTS_PER_MONTH,
    jobs.merge_contributors: jobs_sql.MERGED_CONTRIBUTORS,
    jobs.merge_recipients: jobs_sql.MERGED_RECIPIENTS,
    jobs.merge_electoral_events: jobs_sql.MERGED_EVENTS,
    jobs.append_quality_log: jobs_sql.CHECK_HISTORY,
}
DATASETS = ["sample_dir", "awkward_dir"]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves Spark mostly idle."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, dataset): pool.submit(compare, query, request.getfixturevalue(dataset))
        for query, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, dataset):
    comparisons[query, dataset].result()


@pytest.mark.parametrize("dataset", DATASETS)
def test_fact_table_matches_reference_sql_and_has_unique_ids(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    fact_df = jobs.transform_silver(spark, data_dir)
    ids = fact_df.toArrow()["contribution_id"].to_pylist()
    assert len(set(ids) - {None}) == len(ids)
    without_ids_df = fact_df.drop("contribution_id", "_source_file")
    assert_matches_sql(without_ids_df, data_dir, filings_sql.FACT_WITHOUT_IDS)
