"""Jobs over the long status summary (date, status, orders per store).

Each job takes the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import month_start, with_daily_calendar, with_holiday_flag, \
    with_weekly_calendar
from demandcast.operators import clean as cl
from demandcast.operators import features as ft
from demandcast.operators import series as sr
from demandcast.session import fresh_work_path
from demandcast.sources.tables import read_holidays, read_summary

# -- SQL stating what some jobs return, over tables registered under their
# -- own names; tests compare the jobs with it.
DAILY_TOTAL_SQL = """
SELECT date, CAST(SUM(COALESCE(orders, 0)) AS BIGINT) AS total
FROM status_summary WHERE date IS NOT NULL GROUP BY date
"""

STATUS_PIVOT_SQL = """
SELECT date,
       CAST(SUM(CASE WHEN status = 'Entregado' THEN COALESCE(orders, 0) END) AS BIGINT) AS delivered,
       CAST(SUM(CASE WHEN status = 'Cancelado' THEN COALESCE(orders, 0) END) AS BIGINT) AS cancelled
FROM status_summary WHERE date IS NOT NULL AND status IS NOT NULL GROUP BY date
"""

DAILY_SERIES_SQL = """
SELECT date,
       CAST(SUM(COALESCE(orders, 0)) AS BIGINT) AS total,
       CAST(SUM(CASE WHEN status = 'Entregado' THEN COALESCE(orders, 0) END) AS BIGINT) AS delivered,
       CAST(SUM(CASE WHEN status = 'Cancelado' THEN COALESCE(orders, 0) END) AS BIGINT) AS cancelled
FROM status_summary WHERE date IS NOT NULL GROUP BY date
"""

DISTINCT_STATUSES_SQL = """
SELECT status, COUNT(*) AS rows, CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS orders
FROM status_summary GROUP BY status
"""

SUMMARY_CLEAN_SQL = """
SELECT date, status, orders, store_id, sheet FROM status_summary
WHERE date IS NOT NULL AND status IS NOT NULL AND orders IS NOT NULL AND orders >= 0
"""

WEEKLY_RESAMPLE_SQL = """
WITH w AS (
  SELECT status, CAST(date + ((8 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week,
         COALESCE(orders, 0) AS orders
  FROM status_summary WHERE date IS NOT NULL AND status IS NOT NULL),
b AS (SELECT status, MIN(week) AS lo, MAX(week) AS hi FROM w GROUP BY status),
spine AS (
  SELECT status, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM b),
s AS (SELECT status, week, SUM(orders) AS orders FROM w GROUP BY status, week)
SELECT spine.status, spine.week, CAST(COALESCE(s.orders, 0) AS BIGINT) AS orders
FROM spine LEFT JOIN s USING (status, week)
"""

WEEKLY_SERIES_SQL = """
WITH w AS (
  SELECT status, CAST(date + ((8 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week,
         COALESCE(orders, 0) AS orders
  FROM status_summary WHERE date IS NOT NULL AND status IS NOT NULL),
b AS (SELECT status, MIN(week) AS lo, MAX(week) AS hi FROM w GROUP BY status),
weeks AS (
  SELECT DISTINCT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM b),
p AS (
  SELECT week,
         SUM(CASE WHEN status = 'Entregado' THEN orders ELSE 0 END) AS delivered,
         SUM(CASE WHEN status = 'Cancelado' THEN orders ELSE 0 END) AS cancelled
  FROM w GROUP BY week)
SELECT weeks.week AS date,
       CAST(COALESCE(p.delivered, 0) + COALESCE(p.cancelled, 0) AS BIGINT) AS total,
       CAST(COALESCE(p.delivered, 0) AS BIGINT) AS delivered,
       CAST(COALESCE(p.cancelled, 0) AS BIGINT) AS cancelled
FROM weeks LEFT JOIN p USING (week)
"""

WEEKLY_SERIES_BY_STORE_SQL = """
WITH w AS (
  SELECT store_id, status, CAST(date + ((8 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week,
         COALESCE(orders, 0) AS orders
  FROM status_summary WHERE date IS NOT NULL AND status IS NOT NULL),
b AS (SELECT store_id, status, MIN(week) AS lo, MAX(week) AS hi FROM w GROUP BY store_id, status),
weeks AS (
  SELECT DISTINCT store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM b),
p AS (
  SELECT store_id, week,
         SUM(CASE WHEN status = 'Entregado' THEN orders ELSE 0 END) AS delivered,
         SUM(CASE WHEN status = 'Cancelado' THEN orders ELSE 0 END) AS cancelled
  FROM w GROUP BY store_id, week)
SELECT weeks.store_id, weeks.week AS date,
       CAST(COALESCE(p.delivered, 0) + COALESCE(p.cancelled, 0) AS BIGINT) AS total,
       CAST(COALESCE(p.delivered, 0) AS BIGINT) AS delivered,
       CAST(COALESCE(p.cancelled, 0) AS BIGINT) AS cancelled
FROM weeks LEFT JOIN p USING (store_id, week)
"""

CANCELLATION_RATE_WEEKLY_BY_STORE_SQL = f"""
WITH s AS ({WEEKLY_SERIES_BY_STORE_SQL})
SELECT store_id, date, total, cancelled,
       CASE WHEN total <> 0 THEN cancelled / total END AS rate
FROM s
"""

WEEKLY_GAP_FILL_SQL = """
WITH w AS (
  SELECT DISTINCT status, CAST(date + ((8 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week
  FROM status_summary WHERE date IS NOT NULL AND status IS NOT NULL),
b AS (SELECT status, MIN(week) AS lo, MAX(week) AS hi FROM w GROUP BY status),
spine AS (
  SELECT status, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM b)
SELECT status, week FROM spine
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.status = spine.status AND w.week = spine.week)
"""

DAILY_CALENDAR_FEATURES_SQL = """
SELECT d.date, CAST(isodow(d.date) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN isodow(d.date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(day(d.date) AS INTEGER) AS day_of_month, CAST(month(d.date) AS INTEGER) AS month,
       CAST(year(d.date) AS INTEGER) AS year,
       EXISTS (SELECT 1 FROM holiday_calendar h
               WHERE h.holiday_date = d.date AND h.region IS NULL) AS is_holiday
FROM (SELECT DISTINCT date FROM status_summary WHERE date IS NOT NULL) d
"""

HOLIDAY_FLAG_SQL = """
SELECT d.date, EXISTS (SELECT 1 FROM holiday_calendar h
                       WHERE h.holiday_date = d.date AND h.region IS NULL) AS is_holiday
FROM (SELECT DISTINCT date FROM status_summary WHERE date IS NOT NULL) d
"""

DAILY_MOVING_AVERAGES_SQL = """
WITH s AS (
  SELECT date,
         SUM(COALESCE(orders, 0)) AS total,
         SUM(CASE WHEN status = 'Entregado' THEN COALESCE(orders, 0) END) AS delivered,
         SUM(CASE WHEN status = 'Cancelado' THEN COALESCE(orders, 0) END) AS cancelled
  FROM status_summary WHERE date IS NOT NULL GROUP BY date)
SELECT date,
  AVG(total) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS total_ma_3,
  AVG(total) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS total_ma_7,
  AVG(delivered) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS delivered_ma_3,
  AVG(delivered) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS delivered_ma_7,
  AVG(cancelled) OVER (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS cancelled_ma_3,
  AVG(cancelled) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS cancelled_ma_7
FROM s
"""

MONTHLY_STATUS_ROLLUP_SQL = """
WITH r AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, store_id, status,
         COALESCE(orders, 0) AS orders
  FROM status_summary WHERE date IS NOT NULL)
SELECT 'status' AS level, month, store_id, status, CAST(SUM(orders) AS BIGINT) AS orders
FROM r GROUP BY month, store_id, status
UNION ALL
SELECT 'store', month, store_id, NULL, CAST(SUM(orders) AS BIGINT) FROM r GROUP BY month, store_id
UNION ALL
SELECT 'all', month, NULL, NULL, CAST(SUM(orders) AS BIGINT) FROM r GROUP BY month
"""


DAILY_FEATURE_TABLE_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
m AS (SELECT *,
  AVG(total) OVER w3 AS total_ma_3, AVG(total) OVER w7 AS total_ma_7,
  AVG(delivered) OVER w3 AS delivered_ma_3, AVG(delivered) OVER w7 AS delivered_ma_7,
  AVG(cancelled) OVER w3 AS cancelled_ma_3, AVG(cancelled) OVER w7 AS cancelled_ma_7
  FROM s WINDOW w3 AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
                w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT date, COALESCE(total, 0) AS total, COALESCE(delivered, 0) AS delivered,
       COALESCE(cancelled, 0) AS cancelled,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(day(date) AS INTEGER) AS day_of_month, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year,
       EXISTS (SELECT 1 FROM holiday_calendar h
               WHERE h.holiday_date = m.date AND h.region IS NULL) AS is_holiday,
       total_ma_3, total_ma_7, delivered_ma_3, delivered_ma_7, cancelled_ma_3, cancelled_ma_7
FROM m
"""

WEEKLY_MOVING_AVERAGES_SQL = f"""
WITH s AS ({WEEKLY_SERIES_SQL})
SELECT date,
  AVG(total) OVER w3 AS total_ma_3, AVG(total) OVER w7 AS total_ma_7,
  AVG(delivered) OVER w3 AS delivered_ma_3, AVG(delivered) OVER w7 AS delivered_ma_7,
  AVG(cancelled) OVER w3 AS cancelled_ma_3, AVG(cancelled) OVER w7 AS cancelled_ma_7
FROM s WINDOW w3 AS (ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
              w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

WEEKLY_CALENDAR_FEATURES_SQL = f"""
WITH s AS ({WEEKLY_SERIES_SQL})
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       EXISTS (SELECT 1 FROM holiday_calendar h
               WHERE h.holiday_date = s.date AND h.region IS NULL) AS is_holiday
FROM s
"""

WEEKLY_FEATURE_TABLE_SQL = f"""
WITH s AS ({WEEKLY_SERIES_SQL}), a AS ({WEEKLY_MOVING_AVERAGES_SQL}),
c AS ({WEEKLY_CALENDAR_FEATURES_SQL})
SELECT s.date, s.total, s.delivered, s.cancelled, c.year, c.iso_week, c.weekday, c.is_weekend,
       c.is_holiday, a.total_ma_3, a.total_ma_7, a.delivered_ma_3, a.delivered_ma_7,
       a.cancelled_ma_3, a.cancelled_ma_7
FROM s JOIN a USING (date) JOIN c USING (date)
"""

def _summary(spark: SparkSession, base: str) -> DataFrame:
    return read_summary(spark, base)


def daily_total(spark: SparkSession, base: str) -> DataFrame:
    """Orders per day over every status of the summary."""
    return sr.daily_total(_summary(spark, base))


def status_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Delivered and cancelled orders per day, by exact status."""
    return sr.status_pivot(_summary(spark, base))


def daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table daily series: total (all statuses), delivered, cancelled."""
    return sr.daily_series(_summary(spark, base))


def distinct_statuses(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct status text with its row and order counts."""
    return (_summary(spark, base).groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("orders"), F.lit(0).cast("bigint")).alias("orders")))


def summary_clean(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Split the summary into usable rows and a quarantine with reasons; write
    both tables and return the usable rows as written."""
    usable, quarantine = cl.split_summary(_summary(spark, base))
    out_dir = out_dir or fresh_work_path(spark, "summary_clean")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    usable.write.mode("errorifexists").parquet(f"{out_dir}/usable")
    return spark.read.parquet(f"{out_dir}/usable")


def weekly_resample(spark: SparkSession, base: str) -> DataFrame:
    """Orders per status and Tuesday-to-Monday week, empty weeks as 0."""
    return sr.weekly_resample(_summary(spark, base))


def weekly_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """Empty weeks inside each status's own range."""
    return sr.weekly_gap_fill(_summary(spark, base))


def weekly_series(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table weekly series; raises when a target status is absent."""
    summary = _summary(spark, base)
    sr.require_targets(sr.summary_target_rows(summary), status_map=sr.SUMMARY_STATUS_MAP)
    return sr.weekly_series(summary)


def weekly_series_by_store(spark: SparkSession, base: str) -> DataFrame:
    """One weekly series per store; an absent status gives zeros."""
    return sr.weekly_series(_summary(spark, base), keys=["store_id"])


def cancellation_rate_weekly_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Weekly cancelled share of delivered plus cancelled, per store."""
    weekly = sr.weekly_series(_summary(spark, base), keys=["store_id"])
    rate = F.when(F.col("total") != 0, F.col("cancelled") / F.col("total"))
    return weekly.select("store_id", "date", "total", "cancelled", rate.alias("rate"))


def monthly_status_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Monthly orders by store and status with store and overall subtotals,
    as one grouping-sets aggregate."""
    rows = (_summary(spark, base).where(F.col("date").isNotNull())
            .select(month_start(F.col("date")).alias("month"), "store_id", "status",
                    F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders")))
    rolled = rows.rollup("month", "store_id", "status").agg(
        F.sum("orders").alias("orders"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "status").when(F.col("_gid") == 1, "store")
             .when(F.col("_gid") == 3, "all"))
    return (rolled.withColumn("level", level).where(F.col("level").isNotNull())
            .select("level", "month", "store_id", "status", "orders"))


def holiday_flag(spark: SparkSession, base: str) -> DataFrame:
    """National-holiday flag of every daily series date."""
    dates = sr.daily_series(_summary(spark, base)).select("date")
    return with_holiday_flag(dates, read_holidays(spark, base))


def daily_calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar features of every daily series date."""
    dates = sr.daily_series(_summary(spark, base)).select("date")
    return with_daily_calendar(dates, read_holidays(spark, base)).select(
        "date", "weekday", "is_weekend", "day_of_month", "month", "year", "is_holiday")


def weekly_calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar features of every weekly series label."""
    weeks = sr.weekly_series(_summary(spark, base)).select("date")
    return with_weekly_calendar(weeks, read_holidays(spark, base)).select(
        "date", "year", "iso_week", "weekday", "is_weekend", "is_holiday")


def daily_moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """3- and 7-row trailing averages of each target of the daily series."""
    series = sr.daily_series(_summary(spark, base))
    return ft.with_moving_averages(series).select("date", *ft.MA_COLUMNS)


def weekly_moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """3- and 7-row trailing averages of each target of the weekly series."""
    series = sr.weekly_series(_summary(spark, base))
    return ft.with_moving_averages(series).select("date", *ft.MA_COLUMNS)


def daily_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Daily training table of the whole-table summary series."""
    series = sr.daily_series(_summary(spark, base))
    return ft.daily_feature_table(series, read_holidays(spark, base))


def weekly_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Weekly training table of the whole-table summary series."""
    series = sr.weekly_series(_summary(spark, base))
    return ft.weekly_feature_table(series, read_holidays(spark, base))
