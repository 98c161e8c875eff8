"""Forecast exports, holdout reports and approximate reports, recomputed from
the rows that they are built on."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.operators import forest as rf
from demandcast.plans import events, forecasting as fc, orders, summary
from demandcast.plans.forecast import holdout_report
from demandcast.session import work_path

TARGETS = ("total", "delivered", "cancelled")


@pytest.fixture(autouse=True)
def small_forests(monkeypatch):
    for name, value in (("numTrees", 6), ("maxDepth", 4)):
        monkeypatch.setitem(rf.FOREST_PARAMS, name, value)


def test_weekly_export_replaces_the_last(spark, sf001):
    folder = work_path(spark, "exports", "forecast_weekly")
    for hour in (8, 9):
        out = fc.forecast_weekly(spark, sf001, dt.datetime(2024, 7, 1, hour))
        files = [f for f in os.listdir(folder) if f.endswith(".csv")]
        with open(f"{folder}/{files[0]}") as first:
            assert first.readline().strip() == "date,total_pred,delivered_pred,cancelled_pred,generated_at"
        exported = spark.read.option("header", True).csv(folder)
        assert [r[0][11:13] for r in exported.select("generated_at").distinct().collect()] == [f"{hour:02d}"]
    weeks = [r[0] for r in summary.weekly_series(spark, sf001).select("date").collect()]
    ahead = [max(weeks) + dt.timedelta(days=7 * i) for i in range(1, 27)]
    assert sorted(r[0] for r in out.select("date").collect()) == sorted(weeks + ahead)


def test_export_files_keep_names_and_types(spark, sf001, tmp_path):
    out = fc.forecast_export_files(spark, sf001, str(tmp_path / "out"), fmt="parquet")
    assert out.dtypes == [("date", "date"), *[(f"{t}_pred", "bigint") for t in TARGETS], ("generated_at", "timestamp")]
    assert out.count() == spark.read.parquet(str(tmp_path / "out")).count() > 26


def test_weekly_holdout_report(spark, sf001):
    series = summary.weekly_series(spark, sf001).toPandas().set_index("date")
    report = fc.holdout_report_weekly(spark, sf001).toPandas()
    assert report.groupby("target").size().to_dict() == {t: math.ceil(len(series) / 5) for t in TARGETS}
    assert (report.lower <= report.upper).all()
    assert all(series.loc[r.date, r.target] == r.actual for r in report.itertuples())


def test_preview_and_coverage_follow_the_report(spark, sf001):
    report = holdout_report(fc.fit_summary_daily(spark, sf001).fit).toPandas()
    preview = fc.interval_preview(spark, sf001).toPandas()
    for target, rows in report.sort_values("holdout_rank").groupby("target"):
        first = preview[preview.target == target].sort_values("position")
        assert first.position.tolist() == [1, 2, 3, 4, 5] and first.date.tolist() == rows.date.tolist()[:5]
        np.testing.assert_allclose(first.lower, rows.lower[:5], atol=0.0051)
        np.testing.assert_allclose(first.actual, rows.actual[:5])
    inside = report.assign(inside=report.actual.between(report.lower, report.upper)).groupby("target").inside.mean()
    coverage = fc.holdout_coverage(spark, sf001).where("grain = 'daily'").toPandas().set_index("target")
    np.testing.assert_allclose(coverage.coverage[list(TARGETS)], inside[list(TARGETS)])


def test_holdout_errors(spark, sf001):
    held = fc.holdout_predict(spark, sf001).toPandas()
    want = ((held.label - held.prediction) ** 2).groupby(held.target).mean() ** 0.5
    got = fc.holdout_rmse(spark, sf001).toPandas()
    assert got.groupby("grain").size().to_dict() == {"daily": 3, "weekly": 3}
    daily = got[got.grain == "daily"].set_index("target")
    np.testing.assert_allclose(daily.rmse[list(TARGETS)], want[list(TARGETS)])
    assert (daily.rmse < daily.baseline_rmse)[["total", "delivered"]].all()


def test_store_forecasts_cover_every_store(spark, sf001, tmp_path):
    errors = fc.holdout_rmse_by_store(spark, sf001).toPandas()
    daily = orders.daily_series_by_store(spark, sf001).toPandas()
    days = daily.groupby("store_id").size()
    assert all(r.n_holdout == math.ceil(days[r.store_id] / 5) and r.mae <= r.rmse + 1e-9 for r in errors.itertuples())
    assert len(errors) == 3 * len(days)
    out = fc.forecast_daily_by_store(spark, sf001, folder=str(tmp_path / "stores")).toPandas()
    weekly = summary.weekly_series_by_store(spark, sf001).toPandas()
    weeks_out = fc.forecast_weekly_by_store(spark, sf001).toPandas()
    for store, rows in out.groupby("store_id"):
        last = daily[daily.store_id == store].date.max()
        assert (rows.date <= last).sum() == days[store] and 181 <= (rows.date > last).sum() <= 184
    for store, rows in weeks_out.groupby("store_id"):
        last = weekly[weekly.store_id == store].date.max()
        assert (rows.date > last).sum() == 26
    assert set(out.store_id) == set(days.index) and set(weeks_out.store_id) == set(weekly.store_id)


def test_fitted_forests(spark, sf001):
    models = fc.forest_fit(spark, sf001).toPandas()
    assert len(models) == 9 and (models.num_trees == 6).all() and (models.total_nodes > 6).all()
    days = summary.daily_series(spark, sf001).count()
    assert (models[models.series == "daily"].training_rows == days - math.ceil(days / 5)).all()
    for importances in models.feature_importances:
        assert sum(importances.values()) == pytest.approx(1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_reports_are_near_the_exact_ones(spark, request, which):
    base = request.getfixturevalue(which)
    log = spark.read.parquet(f"{base}/order_events.parquet")
    exact = {r.d: r.n for r in log.groupBy(F.to_date("event_ts").alias("d")).agg(
        F.countDistinct("order_id").alias("n")).collect()}
    got = {r.date: r.approx_orders for r in events.approx_distinct_orders_daily(spark, base).collect()}
    assert got.keys() == exact.keys() and all(abs(got[d] - n) <= max(1, 0.05 * n) for d, n in exact.items())

    minutes = events._creation_to_delivery(spark, base).toPandas().groupby("store_id").minutes
    for r in events.approx_delivery_time_quantiles(spark, base).collect():
        values = np.sort(minutes.get_group(r.store_id))
        assert r.n_orders == len(values)
        assert_near_rank(values, r.p50_minutes, 0.5)
        assert_near_rank(values, r.p90_minutes, 0.9)

    totals = orders.daily_series_by_store(spark, base).toPandas().groupby("store_id").total
    for r in orders.approx_daily_total_quantiles_by_store(spark, base).collect():
        values = np.sort(totals.get_group(r.store_id))
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert_near_rank(values, next(v for k, v in r.asDict().items() if k.startswith(name)), q)


def assert_near_rank(values, found, q):
    """``found`` is a value whose rank is within 1% (or one row) of ``q``."""
    slack = max(1.0, 0.01 * len(values))
    low, high = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
    assert low - slack <= q * len(values) <= high + slack


def test_selected_method_did_better(spark, sf001):
    out = fc.forecast_selected_by_store(spark, sf001).toPandas()
    series = orders.daily_series_by_store(spark, sf001).toPandas().fillna(0)
    last = series.date.max()
    origin = last - dt.timedelta(days=28)
    assert out.groupby(["store_id", "target"]).size().between(181, 184).all() and out.date.min() == last + dt.timedelta(days=1)
    assert ((out.forest_mae < out.repeat_mae) == (out.method == "forest")).all() and set(out.method) <= {"forest", "repeat"}

    def repeat(rows, day, target):
        same = rows[[d.weekday() == day.weekday() for d in rows.date]]
        return same.sort_values("date")[target].iloc[-1] if len(same) else 0

    for (store, target), group in out.groupby(["store_id", "target"]):
        rows = series[series.store_id == store]
        past, latest = rows[rows.date <= origin], rows[rows.date > origin]
        if not len(past) or not len(latest):
            assert group.repeat_mae.isna().all() and (group.method == "repeat").all()
            continue
        error = np.mean([abs(repeat(past, r.date, target) - getattr(r, target)) for r in latest.itertuples()])
        assert group.repeat_mae.iloc[0] == pytest.approx(error)
        for r in group[group.method == "repeat"].itertuples():
            assert r.prediction == repeat(rows, r.date, target)
