"""Deterministic jobs against SQL that states what they return, on the sample
tables and on the small table copy with nulls, repeated rows and keys."""

import pytest

from demandcast.plans import events, forecasting, orders, planning, published, summary
from demandcast.streaming import jobs as streams
from tests.helpers import assert_same

CASES = [
    (summary.daily_total, summary.DAILY_TOTAL_SQL),
    (summary.status_pivot, summary.STATUS_PIVOT_SQL),
    (summary.daily_series, summary.DAILY_SERIES_SQL),
    (summary.distinct_statuses, summary.DISTINCT_STATUSES_SQL),
    (summary.weekly_resample, summary.WEEKLY_RESAMPLE_SQL),
    (summary.weekly_series, summary.WEEKLY_SERIES_SQL),
    (summary.holiday_flag, summary.HOLIDAY_FLAG_SQL),
    (summary.daily_moving_averages, summary.DAILY_MOVING_AVERAGES_SQL),
    (summary.monthly_status_rollup, summary.MONTHLY_STATUS_ROLLUP_SQL),
    (orders.status_counts, orders.STATUS_COUNTS_SQL),
    (orders.daily_series_from_orders, orders.DAILY_SERIES_FROM_ORDERS_SQL),
    (orders.daily_series_by_store, orders.DAILY_SERIES_BY_STORE_SQL),
    (orders.channel_mix_daily, orders.CHANNEL_MIX_DAILY_SQL),
    (orders.top_stores_by_volume, orders.TOP_STORES_BY_VOLUME_SQL),
    (orders.missing_status_days, orders.MISSING_STATUS_DAYS_SQL),
    (orders.order_facts_quarantine, orders.ORDER_FACTS_QUARANTINE_SQL),
    (orders.series_gap_report, orders.SERIES_GAP_REPORT_SQL),
    (orders.weekday_profile_by_store, orders.WEEKDAY_PROFILE_BY_STORE_SQL),
    (orders.late_arrival_report, orders.LATE_ARRIVAL_REPORT_SQL),
    (orders.hourly_demand_profile, orders.HOURLY_DEMAND_PROFILE_SQL),
    (orders.duplicate_rows_report, orders.DUPLICATE_ROWS_REPORT_SQL),
    (orders.capacity_breach_days, orders.CAPACITY_BREACH_DAYS_SQL),
    (orders.regional_daily_series, orders.REGIONAL_DAILY_SERIES_SQL),
    (orders.summary_vs_orders_reconciliation, orders.SUMMARY_VS_ORDERS_RECONCILIATION_SQL),
    (orders.demand_anomaly_days, orders.DEMAND_ANOMALY_DAYS_SQL),
    (summary.weekly_series_by_store, summary.WEEKLY_SERIES_BY_STORE_SQL),
    (summary.cancellation_rate_weekly_by_store, summary.CANCELLATION_RATE_WEEKLY_BY_STORE_SQL),
    (summary.weekly_gap_fill, summary.WEEKLY_GAP_FILL_SQL),
    (summary.daily_calendar_features, summary.DAILY_CALENDAR_FEATURES_SQL),
    (forecasting.last_observed_date, forecasting.LAST_OBSERVED_DATE_SQL),
    (forecasting.required_targets_check, forecasting.REQUIRED_TARGETS_CHECK_SQL),
    (published.forecast_accuracy_by_horizon, published.FORECAST_ACCURACY_BY_HORIZON_SQL),
    (published.forecast_revision_between_runs, published.FORECAST_REVISION_SQL),
    (summary.daily_feature_table, summary.DAILY_FEATURE_TABLE_SQL),
    (summary.weekly_moving_averages, summary.WEEKLY_MOVING_AVERAGES_SQL),
    (summary.weekly_calendar_features, summary.WEEKLY_CALENDAR_FEATURES_SQL),
    (summary.weekly_feature_table, summary.WEEKLY_FEATURE_TABLE_SQL),
    (orders.daily_features_by_store, orders.DAILY_FEATURES_BY_STORE_SQL),
    (forecasting.daily_horizon, forecasting.DAILY_HORIZON_SQL),
    (published.forecast_accuracy_by_store, published.FORECAST_ACCURACY_BY_STORE_SQL),
    (forecasting.weekly_horizon, forecasting.WEEKLY_HORIZON_SQL),
    (orders.holiday_effect_by_store, orders.HOLIDAY_EFFECT_BY_STORE_SQL),
    (streams.stream_event_dedup, streams.STREAM_EVENT_DEDUP_SQL),
    (streams.stream_order_status_upsert, streams.STREAM_ORDER_STATUS_SQL),
    (streams.stream_late_event_quarantine, streams.STREAM_LATE_EVENT_QUARANTINE_SQL),
    (events.event_log_dedup, events.EVENT_DEDUP_SQL),
    (events.order_status_upsert, events.ORDER_STATUS_SQL),
    (published.latest_published_forecast, published.LATEST_PUBLISHED_SQL),
    (published.incomplete_runs_report, published.INCOMPLETE_RUNS_SQL),
    (published.daily_series_known_at_runs, published.SERIES_KNOWN_AT_RUNS_SQL),
    (published.recent_demand_nowcast, published.RECENT_DEMAND_NOWCAST_SQL),
    (planning.forecast_hourly_by_store, planning.FORECAST_HOURLY_BY_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[1]], ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_clean_orders_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    df = orders.clean_facts(spark, base)
    # Differing rows that tie on every ordering key may resolve either way;
    # compare the keys and the ordering columns.
    assert_same(df, orders.CLEAN_ORDERS_SQL, base,
                ["order_id", "order_date", "ordered_at", "updated_at", "loaded_at", "status"])


def test_summary_clean_counts(spark, odd, tmp_path):
    usable = summary.summary_clean(spark, odd, out_dir=str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    total = spark.read.parquet(f"{odd}/status_summary.parquet").count()
    assert usable.count() + quarantine.count() == total
    assert_same(usable, summary.SUMMARY_CLEAN_SQL, odd)
    reasons = {r[0] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_date", "null_status", "null_orders", "negative_orders"}
