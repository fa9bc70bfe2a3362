"""Every exact report against its DuckDB reference SQL, on the smallest scale
and on the copy of the tables with nulls, repeated rows and repeated keys."""

import pytest

from lakesmith.plans import customer_etl, daily_run, landing, listing, monthly_refresh, snapshots, writes
from tests.compare import compare

CASES = {
    "age_band": (landing.age_band, landing.AGE_BAND_SQL),
    "salary_band": (landing.salary_band, landing.SALARY_BAND_SQL),
    "processed_stamp": (landing.processed_stamp, landing.PROCESSED_STAMP_SQL),
    "year_month": (landing.year_month, landing.YEAR_MONTH_SQL),
    "enrich_customers": (landing.enrich_customers, landing.ENRICH_CUSTOMERS_SQL),
    "row_count": (landing.row_count, landing.ROW_COUNT_SQL),
    "city_stats": (landing.city_stats, landing.CITY_STATS_SQL),
    "category_count": (landing.category_count, landing.CATEGORY_COUNT_SQL),
    "preview": (landing.preview, landing.PREVIEW_SQL),
    "parquet_scan": (landing.parquet_scan, landing.PARQUET_SCAN_SQL),
    "drop_dedup": (landing.drop_dedup, landing.DROP_DEDUP_SQL),
    "drop_row_counts": (landing.drop_row_counts, landing.DROP_ROW_COUNTS_SQL),
    "late_drops": (landing.late_drops, landing.LATE_DROPS_SQL),
    "daily_landing_volume": (landing.daily_landing_volume, landing.DAILY_LANDING_VOLUME_SQL),
    "retry_consistency": (landing.retry_consistency, landing.RETRY_CONSISTENCY_SQL),
    "repeated_lines_by_file": (landing.repeated_lines_by_file, landing.REPEATED_LINES_BY_FILE_SQL),
    "tier_mix_by_month": (landing.tier_mix_by_month, landing.TIER_MIX_BY_MONTH_SQL),
    "raw_column_profile": (landing.raw_column_profile, landing.RAW_COLUMN_PROFILE_SQL),
    "quarantine_summary": (landing.quarantine_summary, landing.QUARANTINE_SUMMARY_SQL),
    "city_name_variants": (landing.city_name_variants, landing.CITY_NAME_VARIANTS_SQL),
    "current_city_stats": (landing.current_city_stats, landing.CURRENT_CITY_STATS_SQL),
    "monthly_city_stats": (landing.monthly_city_stats, landing.MONTHLY_CITY_STATS_SQL),
    "band_crosstab": (landing.band_crosstab, landing.BAND_CROSSTAB_SQL),
    "duplicate_customers": (landing.duplicate_customers, landing.DUPLICATE_CUSTOMERS_SQL),
    "city_band_cube": (landing.city_band_cube, landing.CITY_BAND_CUBE_SQL),
    "version_at_deletion": (landing.version_at_deletion, snapshots.VERSION_AT_DELETION_SQL),
    "customer_snapshot_as_of": (landing.customer_snapshot_as_of, landing.CUSTOMER_SNAPSHOT_AS_OF_SQL),
    "file_inventory": (listing.file_inventory, listing.FILE_INVENTORY_SQL),
    "storage_by_zone": (listing.storage_by_zone, listing.STORAGE_BY_ZONE_SQL),
    "daily_storage_growth": (listing.daily_storage_growth, listing.DAILY_STORAGE_GROWTH_SQL),
    "detail_partition_values": (listing.detail_partition_values, listing.DETAIL_PARTITION_VALUES_SQL),
    "small_file_report": (listing.small_file_report, listing.SMALL_FILE_REPORT_SQL),
    "empty_drop_objects": (listing.empty_drop_objects, listing.EMPTY_DROP_OBJECTS_SQL),
    "unlisted_drop_objects": (listing.unlisted_drop_objects, listing.UNLISTED_DROP_OBJECTS_SQL),
    "stats_output_check": (listing.stats_output_check, listing.STATS_OUTPUT_CHECK_SQL),
    "output_check": (listing.output_check, listing.OUTPUT_CHECK_SQL),
    "parquet_overwrite": (writes.parquet_overwrite, writes.PARQUET_OVERWRITE_SQL),
    "partitioned_overwrite": (writes.partitioned_overwrite, writes.PARTITIONED_OVERWRITE_SQL),
    "schema_merge_overwrite": (writes.schema_merge_overwrite, writes.SCHEMA_MERGE_OVERWRITE_SQL),
    "table_overwrite": (writes.table_overwrite, writes.TABLE_OVERWRITE_SQL),
    "csv_write": (writes.csv_write, writes.CSV_WRITE_SQL),
    "notebook_round_trip": (writes.notebook_round_trip, writes.NOTEBOOK_ROUND_TRIP_SQL),
    "category_count_job": (writes.category_count_job, writes.CATEGORY_COUNT_JOB_SQL),
    "customer_versions": (snapshots.customer_versions, snapshots.CUSTOMER_VERSIONS_SQL),
    "customer_changes_by_month": (snapshots.customer_changes_by_month, snapshots.CUSTOMER_CHANGES_BY_MONTH_SQL),
    "raw_row_validation": (snapshots.raw_row_validation, snapshots.RAW_ROW_VALIDATION_SQL),
    "customer_snapshot_upsert": (snapshots.customer_snapshot_upsert, snapshots.CUSTOMER_SNAPSHOT_UPSERT_SQL),
    "upsert_with_deletes": (snapshots.upsert_with_deletes, snapshots.UPSERT_WITH_DELETES_SQL),
    "daily_customer_run": (daily_run.daily_customer_run, daily_run.DAILY_CUSTOMER_RUN_SQL),
    "monthly_detail_refresh": (monthly_refresh.monthly_detail_refresh, monthly_refresh.MONTHLY_DETAIL_REFRESH_SQL),
}

SLOW = {"monthly_detail_refresh", "daily_customer_run"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_reference_sql(spark, data_root, name, scale):
    if scale == "odd" and name in SLOW:
        pytest.skip("covered at sf0.001; the job reruns many months")
    tables_dir = f"{data_root}/{scale}"
    report, sql = CASES[name]
    diff = compare(report(spark, tables_dir), sql, tables_dir, ordered=(name == "preview"))
    assert diff is None, diff


def test_customer_etl_reference_is_city_stats():
    assert customer_etl.CUSTOMER_ETL_SQL == landing.CITY_STATS_SQL
