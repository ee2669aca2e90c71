"""The catalogue of jobs by name, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import audits, comparisons, dashboard, estimates, gold, ingest, profiling, refresh, silver, studies
from strata.streaming import counts, landing, merge, requests

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    # raw pages
    "json_records_to_table": ingest.json_records_to_table,
    "normalize_column_names": ingest.normalize_column_names,
    "page_row_counts": ingest.page_row_counts,
    "failed_fetch_report": ingest.failed_fetch_report,
    "page_overlap_report": ingest.page_overlap_report,
    "fetch_run_latency": ingest.fetch_run_latency,
    "quarantined_pages": ingest.quarantined_pages,
    "paged_fetch_until_stop": ingest.paged_fetch_until_stop,
    "land_api_pages": ingest.land_api_pages,
    "landing_page_counts": ingest.landing_page_counts,
    "pending_page_changes": ingest.pending_page_changes,
    # bronze profiles
    "clean_town_names": profiling.clean_town_names,
    "town_name_variants": profiling.town_name_variants,
    "category_normalization": profiling.category_normalization,
    "unparseable_values": profiling.unparseable_values,
    "bronze_null_token_profile": profiling.bronze_null_token_profile,
    "bronze_schema_evolution": profiling.bronze_schema_evolution,
    "duplicate_ingestion_report": profiling.duplicate_ingestion_report,
    # silver
    "typed_bronze": silver.typed_bronze,
    "reject_rows": silver.reject_rows,
    "reject_summary": silver.reject_summary,
    "bronze_to_silver": silver.bronze_to_silver,
    "dedup_latest": silver.dedup_latest,
    "merge_key_conflicts": silver.merge_key_conflicts,
    "scd1_merge_silver": silver.scd1_merge_silver,
    "scd1_merge_silver_literal": silver.scd1_merge_silver_literal,
    "detect_changes": silver.detect_changes,
    "merge_classification": silver.merge_classification,
    "withdrawn_sales": silver.withdrawn_sales,
    "late_arrivals": silver.late_arrivals,
    "run_over_run_changes": silver.run_over_run_changes,
    "approx_distinct_sales_per_year": silver.approx_distinct_sales_per_year,
    "sale_history": studies.sale_history,
    # sales beside other sales
    "comparable_sales": comparisons.comparable_sales,
    "previous_sale_nearby": comparisons.previous_sale_nearby,
    "sales_within_radius": comparisons.sales_within_radius,
    "overlapping_versions": comparisons.overlapping_versions,
    "address_variants": comparisons.address_variants,
    # figures from small summaries
    "run_overlap_estimate": estimates.run_overlap_estimate,
    "quality_adjusted_index": estimates.quality_adjusted_index,
    "repeat_sales_index": studies.repeat_sales_index,
    # gold
    "build_dim_property": gold.build_dim_property,
    "dim_upsert": gold.dim_upsert,
    "build_fact_real_estate": gold.build_fact_real_estate,
    "silver_to_star": gold.silver_to_star,
    "scd1_merge_fact": gold.scd1_merge_fact,
    "scd1_merge_fact_literal": gold.scd1_merge_fact_literal,
    "sales_ratio_study": studies.sales_ratio_study,
    # audits
    "silver_key_audit": audits.silver_key_audit,
    "fact_utid_audit": audits.fact_utid_audit,
    "dim_key_audit": audits.dim_key_audit,
    "fact_orphan_property_ids": audits.fact_orphan_property_ids,
    "not_null_check": audits.not_null_check,
    "silver_fact_reconcile": audits.silver_fact_reconcile,
    "silver_fact_drift": audits.silver_fact_drift,
    "fact_ratio_audit": audits.fact_ratio_audit,
    "distinct_type_pairs": audits.distinct_type_pairs,
    # dashboard
    "yearly_from_bronze": dashboard.yearly_from_bronze,
    "yearly_summary": dashboard.yearly_summary,
    "type_summary": dashboard.type_summary,
    "town_summary": dashboard.town_summary,
    "top_towns": dashboard.top_towns,
    "type_marginals": dashboard.type_marginals,
    "yearly_type_summary": dashboard.yearly_type_summary,
    "town_year_summary": dashboard.town_year_summary,
    "star_join": dashboard.star_join_rows,
    "exclude_unspecified": dashboard.exclude_unspecified,
    # refreshes and streams
    "full_refresh_silver": refresh.full_refresh_silver,
    "full_refresh": refresh.full_refresh,
    "expire_table_versions": refresh.expire_table_versions,
    "materialize_summaries": refresh.materialize_summaries,
    "incremental_refresh": merge.incremental_refresh,
    "stream_silver_upsert": merge.stream_silver_upsert,
    "stream_land_pages": landing.stream_land_pages,
    "stream_request_errors": requests.stream_request_errors,
    "stream_stalled_fetches": requests.stream_stalled_fetches,
    "stream_answered_retries": requests.stream_answered_retries,
    "stream_reject_counts": counts.stream_reject_counts,
    "stream_yearly_from_bronze": counts.stream_yearly_from_bronze,
}
