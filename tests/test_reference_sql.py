"""Each report with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from panelspark.plans import api_reports, change_reports, document_reports, oracle, panel_reports, relational_reports, stream_reports, upkeep_reports
from tests.helpers import assert_same_rows, duck, rows_of, spark_rows

REPORTS = {
    "top_gdp_latest_year": relational_reports.top_gdp_latest_year,
    "country_indicators_range": relational_reports.country_indicators_range,
    "avg_gdp_by_currency": relational_reports.avg_gdp_by_currency,
    "country_latest_snapshot": relational_reports.country_latest_snapshot,
    "gdp_with_ama_rates": relational_reports.gdp_with_ama_rates,
    "top_gdp_every_year": relational_reports.top_gdp_every_year,
    "currency_year_averages": relational_reports.currency_year_averages,
    "sql_record_view": relational_reports.sql_record_view,
    "latest_per_economy": relational_reports.latest_per_economy,
    "integrity_report": relational_reports.integrity_report,
    "doc_top_gdp": document_reports.doc_top_gdp,
    "doc_country_range": document_reports.doc_country_range,
    "doc_records_per_country": document_reports.doc_records_per_country,
    "doc_avg_gni_by_currency": document_reports.doc_avg_gni_by_currency,
    "flatten_documents": document_reports.flatten_documents_report,
    "normalize_countries": panel_reports.normalize_countries,
    "panel_new_keys": panel_reports.panel_new_keys,
    "panel_quality_report": panel_reports.panel_quality_report,
    "gdp_lag_features": panel_reports.gdp_lag_features,
    "gdp_moving_averages": panel_reports.gdp_moving_averages,
    "series_latest": api_reports.series_latest,
    "reconcile_layouts": document_reports.reconcile_layouts,
    "preview_documents": document_reports.preview_documents,
    "resolve_change_targets": change_reports.resolve_change_targets,
    "dedupe_panel_rows": panel_reports.dedupe_panel_rows,
    "fill_measures": panel_reports.fill_measures,
    "missing_value_counts": panel_reports.missing_value_counts,
    "series_history": api_reports.series_history,
    "series_range": api_reports.series_range,
    "request_outcome_counts": api_reports.request_outcome_counts,
    "validate_change_bodies": change_reports.validate_change_bodies,
    "apply_panel_revisions": upkeep_reports.apply_panel_revisions,
    "gdp_per_capita_check": upkeep_reports.gdp_per_capita_check,
    "stream_hourly_demand": stream_reports.stream_hourly_demand,
    "gdp_growth_by_year": panel_reports.gdp_growth_by_year,
}
SQL = oracle.all_sql()


def test_every_sql_has_a_report():
    assert set(SQL) <= set(REPORTS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(folder)
    expected = rows_of(duck(data_dir).execute(SQL[name]).fetchdf())
    actual = spark_rows(REPORTS[name](spark, data_dir))
    assert_same_rows(actual, expected)
