"""Every job that SQL can state is compared with its reference SQL, on clean and on odd tables.

The odd tables hold NULLs in every column that may be NULL, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from burnbook import jobs
from burnbook.plans import reference_sql
from frames import compare, data_dir, duckdb_for

CHECKED = [
    "daily_site_burn", "daily_area_burn", "burn_quantity_lines", "area_site_assignment", "latest_burn_day",
    "series_site_assignment", "subhourly_rollup", "unit_generation_hourly", "site_generation_hourly",
    "site_generation_daily", "spike_repaired_generation", "unit_availability_hourly", "site_availability_hourly",
    "availability_header_catalog", "unit_site_assignment", "bad_availability_stamps", "newest_availability_drops",
    "future_site_availability", "market_feed_records", "market_forecast_hourly", "market_actual_hourly",
    "feed_hourly_latest", "duplicate_feed_hours", "feed_schema_drift", "hourly_burn_allocation",
    "site_history_hourly", "generation_days_missing_burn", "history_join_coverage", "generation_conservation",
    "generation_over_availability", "generation_over_capacity", "zero_denominator_counts",
    "history_column_profile", "incomplete_gas_days", "heat_rate_band_outliers", "daily_heat_rate",
    "utilization_profile", "heat_rate_profile", "burn_statistics_by_site", "history_rows_per_site",
    "top_burn_hours", "site_daily_burn_vs_allocated", "hourly_burn_lags", "training_table",
    "median_imputed_availability", "history_tail", "forecast_horizon_grid", "horizon_availability_filled",
    "forecast_inputs_hourly", "future_frame", "dense_site_hour_grid", "fraction_split", "trailing_holdout_split",
    "site_heat_rate_trend", "availability_drop_changes", "feed_forecast_error", "spike_repair_summary",
    "date_window_split", "rolling_folds",
]

_connections = {}


def _con(folder):
    if folder not in _connections:
        _connections[folder] = duckdb_for(folder)
    return _connections[folder]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    problems = compare(result, _con(folder), getattr(reference_sql, f"{name.upper()}_SQL"))
    assert not problems, "\n".join(problems)
