"""Panel queries against independent DuckDB formulations."""

from __future__ import annotations

import pytest

from carelake.operators import panel_sql as sql
from carelake.plans import panel
from table_compare import assert_same_multiset, rows_of_duckdb, rows_of_spark

CASES = [
    (panel.clean_panel, sql.CLEAN_PANEL),
    (panel.duplicate_rows, sql.DUPLICATE_ROWS),
    (panel.drop_duplicate_rows, sql.DROP_DUPLICATE_ROWS),
    (panel.propagate_status, sql.PROPAGATE_STATUS),
    (panel.fill_status, sql.FILL_STATUS),
    (panel.status_donors, sql.STATUS_DONORS),
    (panel.gap_neighbours, sql.GAP_NEIGHBOURS),
    (panel.interpolate_gaps, sql.INTERPOLATE_GAPS),
    (panel.missing_value_rows, sql.MISSING_VALUE_ROWS),
    (panel.developing_countries, sql.DEVELOPING_COUNTRIES),
    (panel.year_bounds, sql.YEAR_BOUNDS),
    (panel.metric_range, sql.METRIC_RANGE),
    (panel.entity_peak, sql.ENTITY_PEAK),
    (panel.endpoint_trend, sql.ENDPOINT_TREND),
    (panel.endpoint_trend_valid, sql.ENDPOINT_TREND_VALID),
    (panel.invalid_endpoints, sql.INVALID_ENDPOINTS),
    (panel.yearly_average, sql.YEARLY_AVERAGE),
    (panel.life_vs_gdp, sql.LIFE_VS_GDP),
    (panel.life_vs_bmi, sql.LIFE_VS_BMI),
    (panel.gdp_split, sql.GDP_SPLIT),
    (panel.status_summary, sql.STATUS_SUMMARY),
    (panel.running_total, sql.RUNNING_TOTAL),
    (panel.entity_year_extremes, sql.ENTITY_YEAR_EXTREMES),
    (panel.entity_series, sql.ENTITY_SERIES),
    (panel.zero_metric_rows, sql.ZERO_METRIC_ROWS),
    (panel.zero_years_by_entity, sql.ZERO_YEARS_BY_ENTITY),
    (panel.always_zero_entities, sql.ALWAYS_ZERO_ENTITIES),
    (panel.panel_counts, sql.PANEL_COUNTS),
    (panel.sharpest_declines, sql.SHARPEST_DECLINES),
    (panel.distinct_statuses, sql.DISTINCT_STATUSES),
    (panel.distinct_years, sql.DISTINCT_YEARS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, oracle):
    base = data_root / folder
    if not base.exists():
        pytest.skip(f"{base} not present")
    got = rows_of_spark(job(spark, str(base)))
    want = rows_of_duckdb(oracle, str(base), ["country_indicators"])
    assert_same_multiset(got, want)
