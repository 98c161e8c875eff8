"""Model properties of the forecast jobs (a forest has no SQL oracle)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from demandcast.operators import features as ft
from demandcast.plans import forecast as plan
from demandcast.plans import forecasting as fc
from demandcast.plans.forecast import fit_series, holdout_predictions, holdout_report
from demandcast.plans.published import forecast_reconciled_by_store, latest_published_forecast
from demandcast.sources.tables import HOLIDAY_CALENDAR, read_holidays, read_summary

TARGETS = ("total", "delivered", "cancelled")


@pytest.fixture(scope="module")
def daily_run(spark, sf001):
    return fc.fit_summary_daily(spark, sf001)


def label_ranges(run):
    train = run.fit.table.where(~F.col("is_holdout"))
    row = train.agg(*[F.min(t) for t in TARGETS], *[F.max(t) for t in TARGETS]).first()
    return {t: (row[i], row[i + 3]) for i, t in enumerate(TARGETS)}


def test_forecast_rows_and_ranges(spark, daily_run):
    stamp = dt.datetime(2024, 7, 1, 8, 0, 0)
    out = fc.forecast_rows(daily_run, stamp).cache()
    n_hist = daily_run.series.count()
    last = daily_run.series.agg(F.max("date")).first()[0]
    future = out.where(F.col("date") > F.lit(last))
    assert out.count() - future.count() == n_hist
    assert 181 <= future.count() <= 184
    assert out.select("generated_at").distinct().count() == 1
    ranges = label_ranges(daily_run)
    for t in TARGETS:
        lo, hi = out.agg(F.min(f"{t}_pred"), F.max(f"{t}_pred")).first()
        assert ranges[t][0] <= lo and hi <= ranges[t][1]


def test_holdout_report(spark, daily_run):
    rep = holdout_report(daily_run.fit).cache()
    n = daily_run.series.count()
    counts = {r[0]: r[1] for r in rep.groupBy("target").count().collect()}
    assert counts == {t: math.ceil(n / 5) for t in TARGETS}
    dates = [set(r[0] for r in rep.where(F.col("target") == t).select("date").collect()) for t in TARGETS]
    assert dates[0] == dates[1] == dates[2]
    assert rep.where(F.col("lower") > F.col("upper")).count() == 0
    ranges = label_ranges(daily_run)
    for t in TARGETS:
        lo, hi = rep.where(F.col("target") == t).agg(F.min("lower"), F.max("upper")).first()
        assert ranges[t][0] <= lo and hi <= ranges[t][1]


def test_tree_mean_equals_forest(spark, daily_run):
    rep = holdout_report(daily_run.fit).select("target", "date", F.col("prediction").alias("tree_mean"))
    preds = holdout_predictions(daily_run.fit)
    joined = rep.join(preds, ["target", "date"])
    assert joined.count() == rep.count()
    assert joined.where(F.abs(F.col("tree_mean") - F.col("prediction")) > 1e-6).count() == 0


def _synthetic_table(spark, values):
    start = dt.date(2023, 1, 2)
    rows = [(start + dt.timedelta(days=i), v, v, v) for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "date date, total long, delivered long, cancelled long")
    holidays = spark.createDataFrame([], HOLIDAY_CALENDAR)
    return ft.daily_feature_table(series, holidays)


def test_constant_series_predicts_constant(spark):
    fit = fit_series(_synthetic_table(spark, [7] * 60), ft.daily_features_for)
    preds = holdout_predictions(fit)
    assert preds.where(F.col("prediction") != 7.0).count() == 0


def test_weekday_pattern_beats_mean(spark):
    # A made-up series: weekends are three times busier than weekdays.
    values = [30 if (dt.date(2023, 1, 2) + dt.timedelta(days=i)).weekday() >= 5 else 10
              for i in range(140)]
    fit = fit_series(_synthetic_table(spark, values), ft.daily_features_for)
    rows = holdout_predictions(fit).where(F.col("target") == "total").collect()
    mean = sum(values) / len(values)
    model = math.sqrt(sum((r["label"] - r["prediction"]) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((r["label"] - mean) ** 2 for r in rows) / len(rows))
    assert model < 0.5 * base


def test_future_only_filter_and_sink(spark, sf001, tmp_path):
    stamp = dt.datetime(2024, 7, 1, 8, 0, 0)
    first = fc.forecast_sink_replace(spark, sf001, generated_at=stamp, table="sink_test",
                                     root=str(tmp_path)).cache()
    origin = first.agg(F.min("date")).first()[0] - dt.timedelta(days=1)
    n_first = first.count()
    as_of = origin + dt.timedelta(days=10)
    second = fc.forecast_sink_replace(spark, sf001, as_of=as_of, generated_at=stamp + dt.timedelta(days=1),
                                      table="sink_test", root=str(tmp_path))
    assert second.count() == n_first - 10
    assert second.where(F.col("date") <= F.lit(as_of)).count() == 0
    assert second.select("generated_at").distinct().count() == 1
    assert spark.table("sink_test").count() == n_first - 10


def test_forest_arrays_match_mllib(spark, daily_run):
    import numpy as np
    from demandcast.operators import forest as rf
    fit = daily_run.fit
    rows = holdout_predictions(fit).where(F.col("target") == "total").select("date", "prediction")
    feats = fit.features_for("total")
    table = fit.holdout_rows().select("date", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                               for c in feats])
    joined = rows.join(table, "date").collect()
    arrays = rf.forest_arrays(fit.models["total"])
    for r in joined:
        x = np.array([r[c] for c in feats], dtype=np.float64)
        assert abs(rf.forest_mean(arrays, x) - r["prediction"]) < 1e-9


def test_recursive_forecast_is_one_group_per_store(spark, sf001):
    run = fc.fit_daily(read_summary(spark, sf001), read_holidays(spark, sf001), SMALL, keys=["store_id"])
    out = fc.recursive_rows(run)
    assert "FlatMapGroupsInPandas [store_id" in out._jdf.queryExecution().executedPlan().toString()
    last = {r.store_id: r.last for r in run.series.groupBy("store_id").agg(F.max("date").alias("last")).collect()}
    rows = out.orderBy("store_id", "date").toPandas()
    assert set(rows.store_id) == set(last) and (rows[["total_pred", "delivered_pred"]] >= 0).all().all()
    for store, group in rows.groupby("store_id"):
        dates = group.date.tolist()
        assert dates == [last[store] + dt.timedelta(days=i + 1) for i in range(len(dates))]
        assert 181 <= len(dates) <= 184


def test_recursive_forecast_starts_from_the_last_days(spark, daily_run):
    got = fc.recursive_rows(daily_run).orderBy("date").first()
    past = [r.total for r in ft.fill_labels(daily_run.series).orderBy(F.desc("date")).limit(7).collect()]
    day = ft.daily_horizon_features(ft.last_dates(daily_run.series), daily_run.holidays).where(F.col("date") == got.date)
    day = day.withColumns({"total_ma_3": F.lit(sum(past[:3]) / 3), "total_ma_7": F.lit(sum(past) / 7)})
    assert daily_run.fit.score(day).first().total_pred == got.total_pred


def test_future_fill_last_carries_averages(spark, daily_run):
    from demandcast.operators.features import MA_COLUMNS
    from demandcast.plans.forecast import daily_future
    zero = daily_future(daily_run.fit, daily_run.series, daily_run.holidays)
    last = daily_future(daily_run.fit, daily_run.series, daily_run.holidays, future_fill="last")
    assert zero.agg(*[F.max(c) for c in MA_COLUMNS]).first() == tuple([0.0] * len(MA_COLUMNS))
    latest = daily_run.fit.table.orderBy(F.desc("date")).select(*MA_COLUMNS).first()
    got = last.select(*MA_COLUMNS).distinct().collect()
    assert len(got) == 1
    assert all(abs(got[0][c] - (latest[c] or 0.0)) < 1e-12 for c in MA_COLUMNS)


def test_upsert_merge_is_idempotent(spark, sf001):
    from demandcast.plans.published import merge_forecast_run
    from demandcast.sources.tables import read_published
    existing = read_published(spark, sf001)
    stamp = dt.datetime(2030, 1, 1)
    new = spark.createDataFrame(
        [(999, None, dt.date(2024, 7, 1), 10, 7, 3, stamp), (999, 1001, dt.date(2024, 7, 2), 5, None, 1, stamp)],
        "run_id long, store_id long, forecast_date date, total_pred long, delivered_pred long, "
        "cancelled_pred long, generated_at timestamp_ntz")
    once = merge_forecast_run(existing, new).cache()
    twice = merge_forecast_run(once, new)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    keys = existing.select("store_id", "forecast_date").distinct().count()
    assert once.count() >= keys
    assert once.where((F.col("run_id") == 999)).count() == 2


def test_pooled_constant_store_predicts_constant(spark):
    # Made-up store series: store 2 never has cancelled orders.
    start = dt.date(2023, 1, 2)
    rows = []
    for i in range(120):
        d = start + dt.timedelta(days=i)
        rows.append((1, d, 10 + i % 7, 8 + i % 5, 2 + i % 3))
        rows.append((2, d, 5 + i % 4, 5 + i % 4, 0))
    series = spark.createDataFrame(rows, "store_id long, date date, total long, delivered long, cancelled long")
    holidays = spark.createDataFrame([], HOLIDAY_CALENDAR)
    table = ft.daily_feature_table(series, holidays, keys=["store_id"])
    fit = fit_series(table, ft.daily_features_for, keys=["store_id"])
    preds = holdout_predictions(fit).where((F.col("store_id") == 2) & (F.col("target") == "cancelled"))
    assert preds.count() == 24
    assert preds.where(F.col("prediction") != 0.0).count() == 0


def test_missing_target_error_names_status(spark, tmp_path):
    from demandcast.operators import series as sr
    from demandcast.sources.tables import STATUS_SUMMARY
    summary = spark.createDataFrame([(dt.date(2024, 1, 1), "Entregado", 3, 1, "s")], STATUS_SUMMARY)
    with pytest.raises(sr.MissingTargetError, match="cancelled.*Cancelado"):
        sr.require_targets(sr.summary_target_rows(summary), status_map=sr.SUMMARY_STATUS_MAP)


def test_rolling_origin_backtest(spark, sf001):
    origin = dt.date(2023, 12, 31)
    out = fc.rolling_origin_backtest(spark, sf001, origins=[origin]).collect()
    assert out and all(r["origin"] == origin for r in out)
    assert {r["target"] for r in out} <= set(TARGETS)
    assert all(1 <= r["horizon_month"] <= 6 and r["n"] > 0 for r in out)
    assert all(0 <= r["mae"] <= r["rmse"] + 1e-9 for r in out)


def test_holdout_split_sizes(spark, sf001):
    split = fc.holdout_split(spark, sf001)
    sizes = split.groupBy("series", "store_id").agg(
        F.count("*").alias("n"), F.sum(F.col("is_holdout").cast("int")).alias("h")).collect()
    assert {r["series"] for r in sizes} == {"daily", "weekly", "daily_store"}
    assert all(r["h"] == math.ceil(r["n"] / 5) for r in sizes)


SMALL = {"numTrees": 5, "maxDepth": 4}


def test_own_count_does_not_feed_lagged_averages(spark, sf001):
    series = spark.createDataFrame([(dt.date(2024, 1, d), 10 * d, d, 0) for d in (1, 2, 3)],
                                   "date date, total long, delivered long, cancelled long")
    rows = ft.daily_feature_table(series, spark.createDataFrame([], HOLIDAY_CALENDAR), lag=1)
    assert [r.total_ma_3 for r in rows.orderBy("date").collect()] == [None, 10.0, 15.0]


def test_pooled_models_ignore_the_input_partitions(spark, sf001, daily_run):
    rows = daily_run.fit.table.drop("is_holdout", "holdout_rank").withColumn("store_id", F.weekday("date"))
    sums = []
    for parts in (2, 7):
        fit = fit_series(rows.repartition(parts), ft.daily_features_for, keys=["store_id"], params=SMALL)
        sums.append(fit.score(fit.table).agg(F.sum(F.round("total_raw", 6))).first()[0])
    assert sums[0] == pytest.approx(sums[1], abs=1e-3)


def test_interval_margin_covers_held_out_days(spark, sf001):
    rows = fc.forecast_daily_intervals(spark, sf001, SMALL).toPandas()
    assert set(rows.target) == set(TARGETS)
    assert (rows.groupby("target").margin.nunique() == 1).all() and (rows.margin >= 0).all()


def test_forecast_from_workbooks_and_stable_table(spark, sf001, tmp_path):
    for hour in (8, 9):
        stamp = dt.datetime(2024, 7, 1, hour)
        out = fc.forecast_daily_from_workbooks(spark, sf001, stamp, root=str(tmp_path), params=SMALL)
        assert [r[0] for r in out.select("generated_at").distinct().collect()] == [stamp]
    assert out.count() == out.select("date").distinct().count() > 180


def test_stores_add_up_to_the_whole(spark, sf001):
    out = forecast_reconciled_by_store(spark, sf001)
    newest = latest_published_forecast(spark, sf001)
    whole = newest.where("store_id IS NULL").select("forecast_date", F.col("total_pred").alias("whole"))
    before = newest.where("store_id IS NOT NULL").groupBy("forecast_date").agg(F.sum("total_pred").alias("before"))
    sums = out.groupBy("forecast_date").agg(F.sum("total_pred").alias("sum"))
    checked = sums.join(before, "forecast_date").join(whole, "forecast_date").where("before > 0 AND whole IS NOT NULL")
    assert checked.count() > 0 and checked.where("sum != whole").count() == 0


def test_forecast_from_counted_orders(spark, tmp_path):
    # Made-up counts, as a database returns them.
    rows = [(dt.date(2023, 1, 2) + dt.timedelta(days=i), status, n)
            for i in range(40) for status, n in (("ENTREGADO", 9), ("CANCELADO", 2))]
    counts = spark.createDataFrame(rows, "date date, status string, orders long")
    out = fc.forecast_daily_from_counts(counts, spark.createDataFrame([], HOLIDAY_CALENDAR),
                                        table="counted_test", root=str(tmp_path))
    first = out.agg(F.min("date")).first()[0]
    assert first == dt.date(2023, 1, 2) + dt.timedelta(days=40)
    assert out.select("total_pred", "delivered_pred", "cancelled_pred").distinct().collect() == [(11, 9, 2)]


def test_many_training_rows_get_more_partitions(spark, sf001, monkeypatch):
    """A task of the fit holds a bounded number of training rows."""
    trained = []
    monkeypatch.setattr(plan.rf, "fit_forests", lambda train, *_: trained.append(train) or {})
    monkeypatch.setattr(plan, "ROWS_A_PARTITION", 20, raising=False)
    fit = fc.fit_daily(read_summary(spark, sf001), read_holidays(spark, sf001), keys=["store_id"]).fit
    rows = fit.table.where(~F.col("is_holdout")).count()
    assert rows > 80 and trained[0].rdd.getNumPartitions() == math.ceil(rows / 20)


def test_a_million_training_rows_are_divided(spark):
    assert plan.training_partitions(spark.range(1_050_000)) == 7
    assert plan.training_partitions(spark.range(200_000)) == 4  # small tables keep their models


@pytest.mark.parametrize("job", [
    fc.forecast_selected_by_store,
    fc.forecast_upsert_by_store,
    fc.holdout_rmse_by_store,
    fc.recursive_forecast_daily,
])
def test_store_forecasts_divide_their_training_rows(spark, sf001, monkeypatch, job):
    class Fitted(Exception):
        pass

    def fit(train, *_):
        raise Fitted(train.count(), train.rdd.getNumPartitions())

    monkeypatch.setattr(plan.rf, "fit_forests", fit)
    monkeypatch.setattr(plan, "ROWS_A_PARTITION", 20)
    with pytest.raises(Fitted) as found:
        job(spark, sf001)
    rows, partitions = found.value.args
    assert rows > 80 and partitions == math.ceil(rows / 20)
