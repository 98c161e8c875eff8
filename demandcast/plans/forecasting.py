"""End-to-end forecast jobs and their evaluation outputs.

Three jobs mirror how the business forecasts:

* daily from the status summary (history plus six months, published to a table),
* daily from raw order facts (only dates after ``as_of`` are published),
* weekly from the status summary (history plus 26 Mondays, exported to files),

plus per-store variants that fit one pooled model per target over every store
series at once.  Each job validates its targets before fitting, fits once, and
shares the fitted models with its holdout report.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast import TARGETS
from demandcast.functions.calendar import with_daily_calendar
from demandcast.operators import clean as cl
from demandcast.operators import features as ft
from demandcast.operators import forest as rf
from demandcast.operators import series as sr
from demandcast.operators.split import with_holdout
from demandcast.plans import published as pub
from demandcast.plans.forecast import (
    PRED_COLUMNS, ForecastFit, daily_future, fit_series, history_and_future, holdout_predictions,
    holdout_report, holdout_tree_predictions, run_timestamp, training_means, weekly_future,
    with_generated_at)
from demandcast.session import cut_lineage, work_path
from demandcast.sources.sinks import overwrite_folder, replace_table
from demandcast.sources.tables import (
    read_holidays, read_order_facts, read_published, read_summary)
from demandcast.sources.workbooks import workbook_ingest

STORE = ["store_id"]
FORECAST_COLUMNS = ["date", *PRED_COLUMNS, "generated_at"]


LAST_OBSERVED_DATE_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
         ORDER BY updated_at DESC, loaded_at DESC, status DESC NULLS LAST,
                  store_id DESC NULLS LAST, ordered_at DESC NULLS LAST) AS rn
  FROM order_facts),
kept AS (SELECT store_id, CAST(ordered_at AS DATE) AS date FROM ranked
         WHERE rn = 1 AND ordered_at IS NOT NULL AND ordered_at >= TIMESTAMP '2000-01-01'
           AND ordered_at <= loaded_at AND lower(status) IN ('entregado', 'cancelado'))
SELECT 'summary' AS source, CAST(NULL AS BIGINT) AS store_id, MAX(date) AS last_date,
       COUNT(DISTINCT date) AS n_dates FROM status_summary WHERE date IS NOT NULL
UNION ALL
SELECT 'summary', store_id, MAX(date), COUNT(DISTINCT date) FROM status_summary
WHERE date IS NOT NULL GROUP BY store_id
UNION ALL
SELECT 'orders', CAST(NULL AS BIGINT), MAX(date), COUNT(DISTINCT date) FROM kept
UNION ALL
SELECT 'orders', store_id, MAX(date), COUNT(DISTINCT date) FROM kept GROUP BY store_id
"""

REQUIRED_TARGETS_CHECK_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
         ORDER BY updated_at DESC, loaded_at DESC, status DESC NULLS LAST,
                  store_id DESC NULLS LAST, ordered_at DESC NULLS LAST) AS rn
  FROM order_facts),
clean AS (SELECT status FROM ranked
          WHERE rn = 1 AND ordered_at IS NOT NULL AND ordered_at >= TIMESTAMP '2000-01-01'
            AND ordered_at <= loaded_at),
s AS (SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE status = 'Entregado') AS delivered,
             COUNT(*) FILTER (WHERE status = 'Cancelado') AS cancelled
      FROM status_summary WHERE date IS NOT NULL),
o AS (SELECT COUNT(*) FILTER (WHERE lower(status) IN ('entregado', 'cancelado')) AS total,
             COUNT(*) FILTER (WHERE status = 'ENTREGADO') AS delivered,
             COUNT(*) FILTER (WHERE status = 'CANCELADO') AS cancelled FROM clean),
u AS (SELECT 'summary' AS source, 'total' AS target, total AS rows FROM s
      UNION ALL SELECT 'summary', 'delivered', delivered FROM s
      UNION ALL SELECT 'summary', 'cancelled', cancelled FROM s
      UNION ALL SELECT 'orders', 'total', total FROM o
      UNION ALL SELECT 'orders', 'delivered', delivered FROM o
      UNION ALL SELECT 'orders', 'cancelled', cancelled FROM o)
SELECT source, target, CAST(rows AS BIGINT) AS rows, rows > 0 AS present FROM u
"""

DAILY_HORIZON_SQL = f"""
WITH o AS ({LAST_OBSERVED_DATE_SQL}),
d AS (SELECT source, store_id,
             CAST(unnest(generate_series(last_date + INTERVAL 1 DAY, last_date + INTERVAL 6 MONTH,
                                         INTERVAL 1 DAY)) AS DATE) AS date
      FROM o)
SELECT source, store_id, date, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(day(date) AS INTEGER) AS day_of_month, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year,
       EXISTS (SELECT 1 FROM holiday_calendar h
               WHERE h.holiday_date = d.date AND h.region IS NULL) AS is_holiday,
       0.0 AS total_ma_3, 0.0 AS total_ma_7, 0.0 AS delivered_ma_3, 0.0 AS delivered_ma_7,
       0.0 AS cancelled_ma_3, 0.0 AS cancelled_ma_7
FROM d
"""

WEEKLY_HORIZON_SQL = """
WITH w AS (
  SELECT store_id, status, CAST(date + ((8 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week
  FROM status_summary WHERE date IS NOT NULL AND status IS NOT NULL),
o AS (SELECT CAST(NULL AS BIGINT) AS store_id, MAX(week) AS last_date FROM w
      UNION ALL SELECT store_id, MAX(week) FROM w GROUP BY store_id),
d AS (SELECT store_id,
             CAST(unnest(generate_series(last_date + INTERVAL 7 DAY, last_date + INTERVAL 182 DAY,
                                         INTERVAL 7 DAY)) AS DATE) AS date FROM o)
SELECT store_id, date, CAST(year(date) AS INTEGER) AS year,
       CAST(weekofyear(date) AS INTEGER) AS iso_week, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       EXISTS (SELECT 1 FROM holiday_calendar h
               WHERE h.holiday_date = d.date AND h.region IS NULL) AS is_holiday,
       0.0 AS total_ma_3, 0.0 AS total_ma_7, 0.0 AS delivered_ma_3, 0.0 AS delivered_ma_7,
       0.0 AS cancelled_ma_3, 0.0 AS cancelled_ma_7
FROM d
"""

@dataclass
class SeriesRun:
    """A series, its fitted forecast, and the calendar used for its horizon."""

    series: DataFrame
    fit: ForecastFit
    holidays: DataFrame
    grain: str


# ------------------------------------------------------------------ fitting

def fit_summary_daily(spark: SparkSession, base: str, params: dict | None = None) -> SeriesRun:
    """Fit the whole-table daily models of the status summary."""
    return fit_daily(read_summary(spark, base), read_holidays(spark, base), params)


def fit_daily(summary: DataFrame, holidays: DataFrame, params: dict | None = None,
              lag: int = 0, status_map: dict[str, str] = sr.SUMMARY_STATUS_MAP,
              keys: Sequence[str] = ()) -> SeriesRun:
    """Validate the targets of ``summary`` (date, status, orders), whatever its
    source, then fit the daily models.  ``lag=1`` keeps a row's own counts out of
    its averages; ``keys`` make a series of each store or region.  The series is
    saved, so the source is read once."""
    series = cut_lineage(sr.daily_series(summary, keys, status_map))
    sr.require_targets(sr.series_target_rows(series), status_map=status_map)
    table = ft.daily_feature_table(series, holidays, keys, lag)
    return SeriesRun(series, fit_series(table, ft.daily_features_for, keys, params), holidays, "daily")


def fit_summary_weekly(spark: SparkSession, base: str, params: dict | None = None) -> SeriesRun:
    """Validate the summary's targets, then fit the whole-table weekly models."""
    summary = read_summary(spark, base)
    sr.require_targets(sr.summary_target_rows(summary), status_map=sr.SUMMARY_STATUS_MAP)
    holidays = read_holidays(spark, base)
    series = sr.weekly_series(summary)
    table = ft.weekly_feature_table(series, holidays)
    return SeriesRun(series, fit_series(table, ft.weekly_features_for, params=params), holidays, "weekly")


def fit_orders_daily(spark: SparkSession, base: str, params: dict | None = None,
                     fold_case: bool = False) -> SeriesRun:
    """Clean the order facts, validate targets, fit the daily models.
    ``fold_case`` makes the delivered/cancelled status map ignore case."""
    clean = cl.clean_orders(read_order_facts(spark, base), cl.SERIES_PAYLOAD)
    series = cut_lineage(sr.daily_series_from_orders(clean, fold_case=fold_case))
    sr.require_targets(sr.series_target_rows(series), status_map=sr.ORDERS_STATUS_MAP)
    holidays = read_holidays(spark, base)
    table = ft.daily_feature_table(series, holidays)
    return SeriesRun(series, fit_series(table, ft.daily_features_for, params=params), holidays, "daily")


def fit_orders_daily_by_store(spark: SparkSession, base: str, params: dict | None = None) -> SeriesRun:
    """Per-store daily series from clean orders, one pooled model per target."""
    clean = cl.clean_orders(read_order_facts(spark, base), cl.SERIES_PAYLOAD)
    holidays = read_holidays(spark, base)
    series = cut_lineage(sr.daily_series_from_orders(clean, keys=STORE))
    table = ft.daily_feature_table(series, holidays, keys=STORE)
    return SeriesRun(series, fit_series(table, ft.daily_features_for, keys=STORE, params=params),
                     holidays, "daily")


def fit_summary_weekly_by_store(spark: SparkSession, base: str, params: dict | None = None) -> SeriesRun:
    """Per-store weekly series of the summary, one pooled model per target."""
    summary = read_summary(spark, base)
    holidays = read_holidays(spark, base)
    series = sr.weekly_series(summary, keys=STORE)
    table = ft.weekly_feature_table(series, holidays, keys=STORE)
    return SeriesRun(series, fit_series(table, ft.weekly_features_for, keys=STORE, params=params),
                     holidays, "weekly")


def future_rows(run: SeriesRun, future_fill: str = "zero") -> DataFrame:
    """Horizon rows with features; ``future_fill`` chooses the averages fed to
    unobserved days (``"zero"``, or ``"last"`` observed)."""
    if run.grain == "daily":
        return daily_future(run.fit, run.series, run.holidays, future_fill=future_fill)
    return weekly_future(run.fit, run.series, run.holidays, future_fill=future_fill)


def forecast_rows(run: SeriesRun, generated_at: _dt.datetime, future_fill: str = "zero") -> DataFrame:
    """Fitted history plus horizon, with one generation time."""
    out = history_and_future(run.fit, future_rows(run, future_fill))
    return with_generated_at(out, generated_at)


# ------------------------------------------------------------------ jobs

def forecast_daily(spark: SparkSession, base: str, generated_at: _dt.datetime | None = None,
                   table: str | None = None, root: str | None = None,
                   params: dict | None = None,
                   future_fill: str = "zero") -> DataFrame:
    """Summary to daily history and six-month forecast, published to a table.

    The forecast is written in full before the table is switched to it; the
    holdout report of the same models is published beside it.
    """
    generated_at = run_timestamp(generated_at)
    return publish_daily(fit_summary_daily(spark, base, params), table or "forecast_daily", root,
                         generated_at, future_fill)


def publish_daily(run: SeriesRun, table: str, root: str | None, generated_at: _dt.datetime,
                  future_fill: str = "zero") -> DataFrame:
    """Replace ``table`` by the forecast of ``run``, and ``<table>_holdout`` by
    its holdout report; returns the published rows."""
    forecast = forecast_rows(run, generated_at, future_fill).select(*FORECAST_COLUMNS)
    root = root or work_path(forecast.sparkSession, "sinks")
    published = replace_table(forecast, table, root)
    replace_table(holdout_report(run.fit).drop("holdout_rank"), f"{table}_holdout", root)
    return published


def forecast_daily_lagged(spark: SparkSession, base: str, generated_at: _dt.datetime | None = None,
                          table: str | None = None, root: str | None = None,
                          params: dict | None = None) -> DataFrame:
    """The daily forecast with averages over earlier rows only, so that no count
    feeds its own prediction."""
    run = fit_daily(read_summary(spark, base), read_holidays(spark, base), params, lag=1)
    return publish_daily(run, table or "forecast_daily_lagged", root, run_timestamp(generated_at))


def forecast_daily_from_workbooks(spark: SparkSession, base: str,
                                  generated_at: _dt.datetime | None = None, table: str | None = None,
                                  root: str | None = None, params: dict | None = None) -> DataFrame:
    """The daily forecast straight from uploaded workbooks.  Their usable rows
    form one series; the others go to the quarantine of the ingest."""
    run = fit_daily(workbook_ingest(spark, base, table="summary_uploads"), read_holidays(spark, base), params)
    return publish_daily(run, table or "forecast_daily_from_workbooks", root, run_timestamp(generated_at))


def forecast_daily_from_counts(counts: DataFrame, holidays: DataFrame, as_of: _dt.date | None = None,
                               generated_at: _dt.datetime | None = None, table: str | None = None,
                               root: str | None = None, rename: dict[str, str] | None = None,
                               params: dict | None = None) -> DataFrame:
    """The daily forecast from orders already counted per date and raw status
    (date, status, orders), as a database returns them; the dates after ``as_of``
    (default: the last counted one) replace the sink table's contents."""
    run = fit_daily(counts, holidays, params, status_map=sr.ORDERS_STATUS_MAP)
    as_of = as_of or run.series.agg(F.max("date")).first()[0]
    forecast = forecast_rows(run, run_timestamp(generated_at)).select(*FORECAST_COLUMNS)
    return replace_table(forecast.where(F.col("date") > F.lit(as_of)), table or "forecast_daily_from_counts",
                         root or work_path(counts.sparkSession, "sinks"), rename)


def forecast_daily_intervals(spark: SparkSession, base: str, params: dict | None = None) -> DataFrame:
    """Six-month daily forecast with the margin that covers 95% of the held-out
    days when these are predicted like future days, without averages."""
    run = fit_summary_daily(spark, base, params)
    held = holdout_predictions(replace(run.fit, table=ft.zero_averages(run.fit.table)))
    # One error per held-out day; the list is as long as a fifth of the series.
    errors = held.groupBy("target").agg(
        F.array_sort(F.collect_list(F.abs(F.col("label") - F.col("prediction")))).alias("errors"))
    covered = F.ceil(F.size("errors") * 95 / F.lit(100)).cast("int")
    margins = errors.select("target", F.element_at("errors", covered).alias("margin"))
    future = run.fit.score(future_rows(run)).select("date", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"{t}_raw").alias("prediction")) for t in TARGETS])).alias("p"))
    return future.select("date", "p.*").join(margins, "target").select(
        "target", "date", "prediction", (F.col("prediction") - F.col("margin")).alias("lower"),
        (F.col("prediction") + F.col("margin")).alias("upper"), "margin")


def order_forecast_rows(spark: SparkSession, base: str, as_of: _dt.date | None = None,
                        generated_at: _dt.datetime | None = None, params: dict | None = None,
                        future_fill: str = "zero", fold_case: bool = False) -> DataFrame:
    """Raw orders to daily forecast rows of the dates strictly after ``as_of``.

    Models are fitted on all history; only the output is filtered.  Pass
    today's date to keep the days still to come; by default ``as_of`` is the
    series' last observed date, so the whole horizon is kept.
    """
    generated_at = run_timestamp(generated_at)
    run = fit_orders_daily(spark, base, params, fold_case)
    if as_of is None:
        as_of = run.series.agg(F.max("date")).first()[0]
    forecast = forecast_rows(run, generated_at, future_fill).select(*FORECAST_COLUMNS)
    return forecast.where(F.col("date") > F.lit(as_of))


def forecast_daily_from_orders(spark: SparkSession, base: str, as_of: _dt.date | None = None,
                               generated_at: _dt.datetime | None = None, table: str | None = None,
                               root: str | None = None, rename: dict[str, str] | None = None,
                               params: dict | None = None, future_fill: str = "zero",
                               fold_case: bool = False) -> DataFrame:
    """Daily forecast from raw orders, published: the rows after ``as_of`` are
    computed in full, then replace the sink table's contents in one step
    (``rename`` maps output to sink column names).  Returns the sink's rows."""
    forecast = order_forecast_rows(spark, base, as_of, generated_at, params, future_fill, fold_case)
    root = root or work_path(spark, "sinks")
    table = table or "forecast_daily_from_orders"
    return replace_table(forecast, table, root, rename)


def forecast_sink_replace(spark: SparkSession, base: str, as_of: _dt.date | None = None,
                          generated_at: _dt.datetime | None = None, table: str | None = None,
                          root: str | None = None, rename: dict[str, str] | None = None,
                          params: dict | None = None) -> DataFrame:
    """Compute the order-based forecast in full, then replace the sink table's
    contents in one visible step; returns the sink's content.  A failed
    computation or write raises and leaves the previous rows in place."""
    return forecast_daily_from_orders(spark, base, as_of, generated_at, table or "forecast_sink",
                                      root, rename, params)


def forecast_weekly(spark: SparkSession, base: str, generated_at: _dt.datetime | None = None,
                    folder: str | None = None, fmt: str = "csv", params: dict | None = None,
                    future_fill: str = "zero") -> DataFrame:
    """Summary to weekly history and the next 26 Mondays, exported over
    ``folder`` (CSV with a header by default) with the holdout report in
    ``<folder>_holdout``; returns the exported rows read back.  Targets are
    validated before any column is built.  Each run replaces the export of the
    last one; without ``folder`` it lies in the shared work folder."""
    generated_at = run_timestamp(generated_at)
    run = fit_summary_weekly(spark, base, params)
    forecast = forecast_rows(run, generated_at, future_fill).select(*FORECAST_COLUMNS)
    folder = folder or work_path(spark, "exports", "forecast_weekly")
    written = overwrite_folder(forecast, folder, fmt)
    overwrite_folder(holdout_report(run.fit).drop("holdout_rank"), f"{folder}_holdout", "parquet")
    return written


def forecast_export_files(spark: SparkSession, base: str, folder: str | None = None,
                          generated_at: _dt.datetime | None = None, fmt: str = "csv",
                          params: dict | None = None, future_fill: str = "zero") -> DataFrame:
    """The weekly forecast written over ``folder`` (replacing what it held) and
    read back: exactly this run's rows."""
    folder = folder or work_path(spark, "exports", "forecast_weekly_files")
    return forecast_weekly(spark, base, generated_at, folder, fmt, params, future_fill)


def forecast_daily_by_store(spark: SparkSession, base: str,
                            generated_at: _dt.datetime | None = None, folder: str | None = None,
                            params: dict | None = None,
                            future_fill: str = "zero") -> DataFrame:
    """Daily forecast of every store at once, written partitioned by store."""
    generated_at = run_timestamp(generated_at)
    run = fit_orders_daily_by_store(spark, base, params)
    out = forecast_rows(run, generated_at, future_fill).select("store_id", *FORECAST_COLUMNS)
    folder = folder or work_path(spark, "exports", f"forecast_daily_by_store_{_token()}")
    out.repartition("store_id").write.mode("errorifexists").partitionBy("store_id").parquet(folder)
    written = spark.read.parquet(folder)
    return written.select(F.col("store_id").cast("bigint").alias("store_id"), *FORECAST_COLUMNS)


def forecast_selected_by_store(spark: SparkSession, base: str, test_days: int = 28, months: int = 6,
                               params: dict | None = None) -> DataFrame:
    """Six-month forecast of every store and target by the method that did better on the
    latest four weeks: the forest, or repeating the store's last value of that weekday.

    Both methods predict those weeks from the rows before them.  The method with the
    smaller mean absolute error then predicts from the whole series; ``repeat`` is chosen
    if they are equal, and for stores without rows before or in those weeks.
    """
    clean = cl.clean_orders(read_order_facts(spark, base), cl.SERIES_PAYLOAD)
    holidays = read_holidays(spark, base)
    series = cut_lineage(ft.fill_labels(sr.daily_series_from_orders(clean, keys=STORE)))
    last = series.agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "store_id long, target string, date date, method string, prediction long, "
                                         "repeat_mae double, forest_mae double")
    origin = last - _dt.timedelta(days=test_days)
    past, latest = series.where(F.col("date") <= F.lit(origin)), series.where(F.col("date") > F.lit(origin))

    def both_methods(known: DataFrame, rows: DataFrame) -> DataFrame:
        """``rows`` (store_id, date, ...) with ``<t>_pred`` and ``<t>_repeat``, from ``known``."""
        fit = fit_series(ft.daily_feature_table(known, holidays, STORE), ft.daily_features_for, STORE, params)
        scored = fit.score(ft.zero_averages(with_daily_calendar(rows, holidays)))
        week = known.groupBy("store_id", F.weekday("date").alias("weekday")).agg(
            *[F.max_by(t, "date").alias(f"{t}_repeat") for t in TARGETS])
        return scored.join(week, [*STORE, "weekday"], "left").fillna(0, [f"{t}_repeat" for t in TARGETS])

    def stacked(rows: DataFrame, **columns: str) -> DataFrame:
        return rows.select("store_id", "date", F.inline(F.array(*[F.struct(F.lit(t).alias("target"), *[
            F.col(t + suffix).alias(name) for name, suffix in columns.items()]) for t in TARGETS])))

    errors = None
    if past.head(1):
        tested = latest.join(past.select("store_id").distinct(), "store_id", "left_semi")
        errors = stacked(both_methods(past, tested), actual="", forest="_pred", repeat="_repeat").groupBy(
            "store_id", "target").agg(*[F.avg(F.abs(F.col(m) - F.col("actual"))).alias(f"{m}_mae") for m in ("repeat", "forest")])
    stores = series.select("store_id").distinct().withColumn("last_date", F.lit(last))
    ahead = stacked(both_methods(series, ft.daily_horizon_dates(stores, months)), forest="_pred", repeat="_repeat")
    if errors is None:
        none = F.lit(None).cast("double")
        ahead = ahead.withColumns({"repeat_mae": none, "forest_mae": none})
    else:
        ahead = ahead.join(errors, ["store_id", "target"], "left")
    better = F.coalesce(F.col("forest_mae") < F.col("repeat_mae"), F.lit(False))
    return ahead.select("store_id", "target", "date", F.when(better, "forest").otherwise("repeat").alias("method"),
                        F.when(better, F.col("forest")).otherwise(F.col("repeat")).alias("prediction"),
                        "repeat_mae", "forest_mae")


def forecast_weekly_by_store(spark: SparkSession, base: str,
                             generated_at: _dt.datetime | None = None,
                             params: dict | None = None,
                             future_fill: str = "zero") -> DataFrame:
    """Weekly forecast of every store of the summary; an absent status gives 0."""
    generated_at = run_timestamp(generated_at)
    run = fit_summary_weekly_by_store(spark, base, params)
    return forecast_rows(run, generated_at, future_fill).select("store_id", *FORECAST_COLUMNS)


def forecast_upsert_by_store(spark: SparkSession, base: str, run_id: int | None = None,
                             generated_at: _dt.datetime | None = None, table: str | None = None,
                             root: str | None = None, params: dict | None = None) -> DataFrame:
    """Merge a new per-store run into the published forecast table: one newest
    row per (store_id, forecast_date); old rows the run lacks are kept."""
    existing = read_published(spark, base)
    if run_id is None:
        run_id = (existing.agg(F.max("run_id")).first()[0] or 0) + 1
    generated_at = run_timestamp(generated_at)
    run = fit_orders_daily_by_store(spark, base, params)
    new = history_and_future(run.fit, future_rows(run))
    new = with_generated_at(new, generated_at, ntz=True).select(
        F.lit(run_id).cast("bigint").alias("run_id"), "store_id",
        F.col("date").alias("forecast_date"), *PRED_COLUMNS, "generated_at")
    merged = pub.merge_forecast_run(existing, new)
    root = root or work_path(spark, "sinks")
    return replace_table(merged, table or "published_forecasts_merged", root)


def _token() -> str:
    return uuid.uuid4().hex[:10]


# ------------------------------------------------------------------ model outputs

def holdout_report_daily(spark: SparkSession, base: str) -> DataFrame:
    """Held-out daily rows: prediction, ensemble interval, actual, per target."""
    return holdout_report(fit_summary_daily(spark, base).fit).drop("holdout_rank")


def holdout_report_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Held-out weekly rows: prediction, ensemble interval, actual, per target."""
    return holdout_report(fit_summary_weekly(spark, base).fit).drop("holdout_rank")


def tree_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Every tree's prediction for every held-out daily row, per target."""
    trees = holdout_tree_predictions(fit_summary_daily(spark, base).fit)
    return trees.select("target", "date", "tree_preds")


def ensemble_interval(spark: SparkSession, base: str) -> DataFrame:
    """2.5th and 97.5th percentiles of the trees' predictions per held-out row."""
    return holdout_report_daily(spark, base).select("target", "date", "lower", "upper")


def interval_preview(spark: SparkSession, base: str, rows: int = 5) -> DataFrame:
    """First ``rows`` held-out rows per target in split order, prediction and
    interval rounded half to even to 2 decimals."""
    report = holdout_report(fit_summary_daily(spark, base).fit)
    order = Window.partitionBy("target").orderBy("holdout_rank")
    ranked = report.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= rows).select(
        "target", "position", "date", F.bround("prediction", 2).alias("prediction"),
        F.bround("lower", 2).alias("lower"), F.bround("upper", 2).alias("upper"), "actual")


def holdout_predict(spark: SparkSession, base: str) -> DataFrame:
    """Unrounded forest prediction of every held-out daily row, per target."""
    return holdout_predictions(fit_summary_daily(spark, base).fit)


def history_predict(spark: SparkSession, base: str) -> DataFrame:
    """Every historical daily row scored by each target's forest, rounded."""
    fit = fit_summary_daily(spark, base).fit
    return fit.score(fit.table).select("date", *PRED_COLUMNS)


def future_predict(spark: SparkSession, base: str) -> DataFrame:
    """The six-month daily horizon scored at once, no feedback."""
    run = fit_summary_daily(spark, base)
    return run.fit.score(future_rows(run)).select("date", *PRED_COLUMNS)


def forest_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit the daily (summary and orders) and weekly forests; one row per
    model with its size and feature importances."""
    runs = {"daily": fit_summary_daily(spark, base), "daily_orders": fit_orders_daily(spark, base),
            "weekly": fit_summary_weekly(spark, base)}
    rows = []
    for name, run in runs.items():
        train_rows = run.fit.table.where(~F.col("is_holdout")).count()
        for target, model in run.fit.models.items():
            feats = run.fit.features_for(target)
            rows.append((name, target, model.getNumTrees, model.totalNumNodes, train_rows,
                         dict(zip(feats, [float(x) for x in model.featureImportances.toArray()]))))
    return spark.createDataFrame(rows, "series string, target string, num_trees int, "
                                       "total_nodes int, training_rows long, "
                                       "feature_importances map<string,double>")


def _rmse_rows(report: DataFrame, means: DataFrame, grain: str) -> DataFrame:
    stacked_means = means.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("mean_label")) for t in means.columns]))
        .alias("m")).select("m.*")
    joined = report.join(F.broadcast(stacked_means), "target")
    return joined.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("mean_label"), 2))).alias("baseline_rmse"),
    ).withColumn("grain", F.lit(grain)).select("grain", "target", "n_holdout", "rmse", "baseline_rmse")


def holdout_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Holdout RMSE per grain and target, beside a mean-label baseline."""
    parts = []
    for grain, fit_fn in (("daily", fit_summary_daily), ("weekly", fit_summary_weekly)):
        fit = fit_fn(spark, base).fit
        parts.append(_rmse_rows(holdout_predictions(fit).withColumnRenamed("label", "actual"),
                                training_means(fit), grain))
    return reduce(DataFrame.unionByName, parts)


def holdout_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of held-out values inside the interval of the trees, per grain and
    target, and how far it is from 95%."""
    reports = [holdout_report(fit(spark, base).fit).withColumn("grain", F.lit(grain))
               for grain, fit in (("daily", fit_summary_daily), ("weekly", fit_summary_weekly))]
    inside = F.col("actual").between(F.col("lower"), F.col("upper"))
    counts = reduce(DataFrame.unionByName, reports).groupBy("grain", "target").agg(
        F.count(F.lit(1)).alias("n_holdout"), F.count_if(inside).alias("n_inside"))
    return counts.withColumn("coverage", F.col("n_inside") / F.col("n_holdout")).withColumn(
        "gap", F.col("coverage") - F.lit(0.95))


def holdout_rmse_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Holdout RMSE and MAE per store and target of the per-store forecast."""
    fit = fit_orders_daily_by_store(spark, base).fit
    preds = holdout_predictions(fit)
    err = F.col("label") - F.col("prediction")
    return preds.groupBy("store_id", "target").agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.sqrt(F.avg(F.pow(err, 2))).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"))


# ------------------------------------------------------------------ series checks

def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Training/holdout assignment of every row of the daily, weekly and
    per-store daily series."""
    summary = read_summary(spark, base)
    clean = cl.clean_orders(read_order_facts(spark, base), cl.SERIES_PAYLOAD)
    null_store = F.lit(None).cast("bigint").alias("store_id")
    daily = with_holdout(sr.daily_series(summary)).select(
        F.lit("daily").alias("series"), null_store, "date", "is_holdout")
    weekly = with_holdout(sr.weekly_series(summary)).select(
        F.lit("weekly").alias("series"), null_store, "date", "is_holdout")
    per_store = with_holdout(sr.daily_series_from_orders(clean, keys=STORE), STORE).select(
        F.lit("daily_store").alias("series"), "store_id", "date", "is_holdout")
    return daily.unionByName(weekly).unionByName(per_store)


def last_observed_date(spark: SparkSession, base: str) -> DataFrame:
    """Latest date and date count of each series, overall and per store, for
    the summary and the order facts."""
    summary = read_summary(spark, base).where(F.col("date").isNotNull())
    clean = cl.clean_orders(read_order_facts(spark, base), cl.SERIES_PAYLOAD)
    null_store = F.lit(None).cast("bigint").alias("store_id")
    cols = ["source", "store_id", "last_date", "n_dates"]
    parts = [
        ft.last_dates(summary).select(F.lit("summary").alias("source"), null_store, "last_date", "n_dates"),
        ft.last_dates(summary, STORE).select(F.lit("summary").alias("source"), *cols[1:]),
        ft.last_dates(sr.daily_series_from_orders(clean)).select(
            F.lit("orders").alias("source"), null_store, "last_date", "n_dates"),
        ft.last_dates(sr.daily_series_from_orders(clean, keys=STORE), STORE).select(
            F.lit("orders").alias("source"), *cols[1:]),
    ]
    return reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])


def daily_horizon(spark: SparkSession, base: str, months: int = 6) -> DataFrame:
    """Six-month daily horizon rows, with calendar features and zero
    averages, after every series' last date."""
    origins = last_observed_date(spark, base)
    rows = ft.daily_horizon_features(origins, read_holidays(spark, base), months)
    return rows.select("source", "store_id", "date", "weekday", "is_weekend", "day_of_month",
                       "month", "year", "is_holiday", *ft.MA_COLUMNS)


def weekly_horizon(spark: SparkSession, base: str, weeks: int = 26) -> DataFrame:
    """Next 26 week labels after the whole-table and each store's weekly
    series, with weekly features and zero averages."""
    summary = read_summary(spark, base)
    whole = ft.last_dates(sr.weekly_series(summary)).withColumn("store_id", F.lit(None).cast("bigint"))
    per_store = ft.last_dates(sr.weekly_series(summary, keys=STORE), STORE)
    origins = whole.unionByName(per_store)
    rows = ft.weekly_horizon_features(origins, read_holidays(spark, base), weeks)
    return rows.select("store_id", "date", "year", "iso_week", "weekday", "is_weekend",
                       "is_holiday", *ft.MA_COLUMNS)


def required_targets_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows feeding each forecast target, for the summary and the orders."""
    summary = sr.summary_target_rows(read_summary(spark, base)).withColumn("source", F.lit("summary"))
    clean = cl.clean_orders(read_order_facts(spark, base), cl.SERIES_PAYLOAD)
    orders = sr.orders_target_rows(clean).withColumn("source", F.lit("orders"))
    both = summary.unionByName(orders)
    stacked = both.select("source", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).cast("bigint").alias("rows")) for t in TARGETS]))
        .alias("r")).select("source", "r.target", "r.rows")
    return stacked.withColumn("present", F.col("rows") > 0)


# ------------------------------------------------------------------ backtest

def rolling_origin_backtest(spark: SparkSession, base: str,
                            origins: list[_dt.date] | None = None,
                            params: dict | None = None) -> DataFrame:
    """Refit the order-based daily forecast at each origin on the rows up to
    it, forecast six months, and measure rounded-prediction error per month
    ahead on the series dates that followed."""
    clean = cl.clean_orders(read_order_facts(spark, base), cl.SERIES_PAYLOAD)
    series = cut_lineage(sr.daily_series_from_orders(clean))
    sr.require_targets(sr.series_target_rows(series), status_map=sr.ORDERS_STATUS_MAP)
    holidays = read_holidays(spark, base)
    if origins is None:
        origins = default_origins(series)
    parts = []
    for origin in origins:
        past = series.where(F.col("date") <= F.lit(origin))
        table = ft.daily_feature_table(past, holidays)
        fit = fit_series(table, ft.daily_features_for, params=params)
        future = daily_future(fit, past, holidays)
        scored = fit.score(future)
        actual = ft.fill_labels(series.where(F.col("date") > F.lit(origin)))
        joined = scored.join(actual.select("date", *[F.col(t).alias(f"{t}_actual") for t in TARGETS]),
                             "date")
        ends = F.transform(F.sequence(F.lit(1), F.lit(6)), lambda k: F.add_months(F.lit(origin), k))
        month_ahead = (F.size(F.filter(ends, lambda end: end < F.col("date"))) + 1).cast("int")
        stacked = joined.select(month_ahead.alias("horizon_month"), F.explode(F.array(*[
            F.struct(F.lit(t).alias("target"), F.col(f"{t}_pred").cast("double").alias("pred"),
                     F.col(f"{t}_actual").cast("double").alias("actual")) for t in TARGETS])).alias("e"))
        err = F.col("e.pred") - F.col("e.actual")
        parts.append(stacked.groupBy(F.col("e.target").alias("target"), "horizon_month").agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(F.pow(err, 2))).alias("rmse")).withColumn("origin", F.lit(origin)))
    return reduce(DataFrame.unionByName, parts).select(
        "origin", "target", "horizon_month", "n", "mae", "rmse")


def default_origins(series: DataFrame, count: int = 3, spacing_months: int = 6) -> list[_dt.date]:
    """Origins every ``spacing_months`` months back from six months before the
    series' last date."""
    last = series.agg(F.max("date")).first()[0]
    firsts = []
    for i in range(count, 0, -1):
        months_back = 6 + spacing_months * (i - 1)
        y, m = divmod(last.year * 12 + last.month - 1 - months_back, 12)
        firsts.append(_dt.date(y, m + 1, 1) - _dt.timedelta(days=1))
    return firsts


# ------------------------------------------------------------------ recursive

def recursive_forecast_daily(spark: SparkSession, base: str, months: int = 6,
                             generated_at: _dt.datetime | None = None,
                             params: dict | None = None, keys: Sequence[str] = ("store_id",)) -> DataFrame:
    """Six-month daily forecast of each store's summary series, day by day: each
    day's averages are taken over the previous 3 and 7 values of the sequence,
    observed or already predicted, so predictions feed the next day.

    The recursion is sequential within a series, so each series is one group
    of ``applyInPandas``: its last 7 observed rows and its horizon dates
    (a bounded group), scored with the fitted forests, which are broadcast as
    arrays.  Spark spreads the series over the cluster.  Without ``keys`` the
    whole business is one series.
    """
    run = fit_daily(read_summary(spark, base), read_holidays(spark, base), params, keys=keys)
    return with_generated_at(recursive_rows(run, months), run_timestamp(generated_at)).select(
        *keys, *FORECAST_COLUMNS)


def recursive_rows(run: SeriesRun, months: int = 6) -> DataFrame:
    """Day-by-day predictions of every series of ``run``."""
    fit, keys = run.fit, list(run.fit.keys)
    horizon = ft.daily_horizon_features(ft.last_dates(run.series, keys), run.holidays, months).drop(*ft.MA_COLUMNS)
    past = ft.series_tail(ft.fill_labels(run.series), keys, max(ft.MA_FRAMES))
    rows = horizon.withColumn("_observed", F.lit(False)).unionByName(
        past.withColumn("_observed", F.lit(True)), allowMissingColumns=True)
    if fit.store_levels is not None:
        rows = rows.join(fit.store_levels, keys, "left")
    forests = rows.sparkSession.sparkContext.broadcast({t: rf.forest_arrays(m) for t, m in fit.models.items()})
    features = {t: fit.features_for(t) for t in TARGETS}

    def recurse(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("date")
        observed = group["_observed"].astype(bool)
        values = {t: group.loc[observed, t].astype(float).tolist() for t in TARGETS}
        ahead = group[~observed]
        for row in ahead.to_dict("records"):
            for t in TARGETS:
                level = row.get(f"{t}_min")
                if level is not None and level == row[f"{t}_max"]:  # a series that never changed
                    values[t].append(level)
                    continue
                for k in ft.MA_FRAMES:
                    row[f"{t}_ma_{k}"] = np.mean(values[t][-k:])
                x = np.array([row[c] for c in features[t]], dtype=np.float64)
                values[t].append(rf.forest_mean(forests.value[t], np.nan_to_num(x)))
        predicted = {f"{t}_raw": values[t][len(values[t]) - len(ahead):] for t in TARGETS}
        return ahead[[*keys, "date"]].assign(**predicted)

    schema = ", ".join([f"`{k}` {run.series.schema[k].dataType.simpleString()}" for k in keys]
                       + ["date date"] + [f"{t}_raw double" for t in TARGETS])
    scored = rows.groupBy(*keys).applyInPandas(recurse, schema)
    return scored.select(*keys, "date", *[rf.rounded(F.col(f"{t}_raw")).alias(f"{t}_pred") for t in TARGETS])
