"""Expected-result SQL for the queries whose results SQL can state exactly.

The statements are top-level constants beside the operator code
(``operators/*_sql.py``) and read the input tables as views named after
them. The tests run them with DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

from tradelens.operators import insights_sql, merge_sql, partners_sql, release_sql, reports_sql, series_sql
from tradelens.plans.refresh_sql import REFRESH_STORE_SQL


def oracle_queries() -> dict[str, str]:
    """Query name → SQL text."""
    return {
        "select_members": release_sql.SELECT_MEMBERS_SQL,
        "header_mapping": release_sql.HEADER_MAPPING_SQL,
        "country_lookup": release_sql.COUNTRY_LOOKUP_SQL,
        "clean_detail_lines": release_sql.CLEAN_DETAIL_LINES_SQL,
        "rejected_detail_lines": release_sql.REJECTED_DETAIL_LINES_SQL,
        "label_country": release_sql.LABEL_COUNTRY_SQL,
        "rollup_detail": release_sql.ROLLUP_DETAIL_SQL,
        "allocate_residual": release_sql.ALLOCATE_RESIDUAL_SQL,
        "control_totals": release_sql.CONTROL_TOTALS_SQL,
        "reconcile_release": release_sql.RECONCILE_RELEASE_SQL,
        "reconcile_summary": release_sql.RECONCILE_SUMMARY_SQL,
        "reconcile_chapters": release_sql.RECONCILE_CHAPTERS_SQL,
        "ingest_release": release_sql.INGEST_RELEASE_SQL,
        "top_products": release_sql.TOP_PRODUCTS_SQL,
        "scan_facts": merge_sql.SCAN_FACTS_SQL,
        "months_present": merge_sql.MONTHS_PRESENT_SQL,
        "years_without_province": merge_sql.YEARS_WITHOUT_PROVINCE_SQL,
        "years_to_refresh": merge_sql.YEARS_TO_REFRESH_SQL,
        "coerce_batch_values": merge_sql.COERCE_BATCH_VALUES_SQL,
        "normalize_legacy": merge_sql.NORMALIZE_LEGACY_SQL,
        "scan_batches": merge_sql.SCAN_BATCHES_SQL,
        "merge_legacy_facts": merge_sql.MERGE_LEGACY_FACTS_SQL,
        "merge_facts": merge_sql.MERGE_FACTS_SQL,
        "incremental_ingest": merge_sql.INCREMENTAL_INGEST_SQL,
        "current_totals": merge_sql.CURRENT_TOTALS_SQL,
        "refresh_store": REFRESH_STORE_SQL,
        "revision_impact": merge_sql.REVISION_IMPACT_SQL,
        "display_columns": reports_sql.DISPLAY_COLUMNS_SQL,
        "bucket_province": reports_sql.BUCKET_PROVINCE_SQL,
        "label_province": reports_sql.LABEL_PROVINCE_SQL,
        "trailing_months": reports_sql.TRAILING_MONTHS_SQL,
        "monthly": reports_sql.MONTHLY_SQL,
        "countries": reports_sql.COUNTRIES_SQL,
        "countries_monthly": reports_sql.COUNTRIES_MONTHLY_SQL,
        "commodities": reports_sql.COMMODITIES_SQL,
        "commodities_monthly": reports_sql.COMMODITIES_MONTHLY_SQL,
        "provinces": reports_sql.PROVINCES_SQL,
        "provinces_commodities": reports_sql.PROVINCES_COMMODITIES_SQL,
        "provinces_monthly": reports_sql.PROVINCES_MONTHLY_SQL,
        "provinces_commodities_monthly": reports_sql.PROVINCES_COMMODITIES_MONTHLY_SQL,
        "metadata": reports_sql.METADATA_SQL,
        "hs2_summary": reports_sql.HS2_SUMMARY_SQL,
        "period_totals": reports_sql.PERIOD_TOTALS_SQL,
        "partner_profile": reports_sql.PARTNER_PROFILE_SQL,
        "top_partners": reports_sql.TOP_PARTNERS_SQL,
        "top_commodities": reports_sql.TOP_COMMODITIES_SQL,
        "partner_commodity_flows": reports_sql.PARTNER_COMMODITY_FLOWS_SQL,
        "partner_chapter_series": insights_sql.PARTNER_CHAPTER_SERIES_SQL,
        "import_dependence": insights_sql.IMPORT_DEPENDENCE_SQL,
        "trade_change_drivers": insights_sql.TRADE_CHANGE_DRIVERS_SQL,
        "forecast_realized_error": insights_sql.FORECAST_REALIZED_ERROR_SQL,
        "partner_history": partners_sql.PARTNER_HISTORY_SQL,
        "partner_opportunities": partners_sql.PARTNER_OPPORTUNITIES_SQL,
        "recent_month_estimates": partners_sql.RECENT_MONTH_ESTIMATES_SQL,
        "audit_releases": partners_sql.AUDIT_RELEASES_SQL,
        "bilateral_series": series_sql.BILATERAL_SERIES_SQL,
        "drop_partial_month": series_sql.DROP_PARTIAL_MONTH_SQL,
        "recent_history": series_sql.RECENT_HISTORY_SQL,
        "seasonal_naive": series_sql.SEASONAL_NAIVE_SQL,
        "naive_forecast": series_sql.NAIVE_FORECAST_SQL,
        "model_eligibility": series_sql.MODEL_ELIGIBILITY_SQL,
        "rolling_origins": series_sql.ROLLING_ORIGINS_SQL,
        "baseline_backtest": series_sql.BASELINE_BACKTEST_SQL,
    }
