"""Demand-series jobs against reference SQL."""

import pytest

from atelier.plans import timeseries as ts
from tests.oracle import assert_matches, duck

CASES = [
    ("daily_sales_dataset", ts.run_daily_sales_dataset, ts.DAILY_SALES_DATASET_SQL),
    ("daily_category_sales", ts.run_daily_category_sales, ts.DAILY_CATEGORY_SALES_SQL),
    ("weekly_sales", ts.run_weekly_sales, ts.WEEKLY_SALES_SQL),
    ("gap_fill_daily", ts.run_gap_fill_daily, ts.GAP_FILL_DAILY_SQL),
    ("series_quality", ts.run_series_quality, ts.SERIES_QUALITY_SQL),
    ("lag_features", ts.run_lag_features, ts.LAG_FEATURES_SQL),
    ("top_series", ts.run_top_series, ts.TOP_SERIES_SQL),
    ("rolling_baseline_forecast", ts.run_rolling_baseline_forecast, ts.ROLLING_BASELINE_FORECAST_SQL),
    ("forecast_risk_flags", ts.run_forecast_risk_flags, ts.FORECAST_RISK_FLAGS_SQL),
    ("forecast_calendar_totals", ts.run_forecast_calendar_totals, ts.FORECAST_CALENDAR_TOTALS_SQL),
    ("revenue_forecast", ts.run_revenue_forecast, ts.REVENUE_FORECAST_SQL),
    ("sales_momentum", ts.run_sales_momentum, ts.SALES_MOMENTUM_SQL),
    ("demand_risk_level", ts.run_demand_risk_level, ts.DEMAND_RISK_LEVEL_SQL),
    ("resample_totals", ts.run_resample_totals, ts.RESAMPLE_TOTALS_SQL),
    ("forecast_backtest", ts.run_forecast_backtest, ts.FORECAST_BACKTEST_SQL),
    ("forecast_metrics", ts.run_forecast_metrics, ts.FORECAST_METRICS_SQL),
    ("recursive_forecast", ts.run_recursive_forecast, ts.RECURSIVE_FORECAST_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = f"{data_root}/{folder}"
    assert_matches(run(spark, base), duck(base), sql, rel=1e-9, abs_=1e-6)
