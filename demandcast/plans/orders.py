"""Jobs over the order fact export: cleaning, order-based series and reports.

Every job starts from :func:`demandcast.operators.clean.clean_orders`, one
current valid row per order.  Reports aggregate first and only then join the
(small) store dimension or apply Python-side status folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import with_holiday_flag
from demandcast.functions.status import ORDERS_STATUS_MAP, canonicalize_aggregated
from demandcast.operators import clean as cl
from demandcast.operators import features as ft
from demandcast.operators import series as sr
from demandcast.session import fresh_work_path, small_enough_to_broadcast
from demandcast.sources.tables import read_holidays, read_order_facts, read_stores

STORE = ["store_id"]

# -- SQL stating what some jobs return, over tables registered under their
# -- own names; tests compare the jobs with it.
CLEAN_ORDERS_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
         ORDER BY updated_at DESC, loaded_at DESC, status DESC NULLS LAST,
                  store_id DESC NULLS LAST, ordered_at DESC NULLS LAST,
                  channel DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM order_facts)
SELECT order_id, store_id, CAST(ordered_at AS DATE) AS order_date, ordered_at, status, channel,
       amount, updated_at, loaded_at
FROM ranked WHERE rn = 1 AND ordered_at IS NOT NULL
  AND ordered_at >= TIMESTAMP '2000-01-01' AND ordered_at <= loaded_at
"""

DAILY_SERIES_FROM_ORDERS_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT order_date AS date, COUNT(*) AS total,
       CAST(SUM(CASE WHEN status = 'ENTREGADO' THEN 1 END) AS BIGINT) AS delivered,
       CAST(SUM(CASE WHEN status = 'CANCELADO' THEN 1 END) AS BIGINT) AS cancelled
FROM clean WHERE lower(status) IN ('entregado', 'cancelado') GROUP BY order_date
"""

DAILY_SERIES_BY_STORE_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT store_id, order_date AS date, COUNT(*) AS total,
       CAST(SUM(CASE WHEN status = 'ENTREGADO' THEN 1 END) AS BIGINT) AS delivered,
       CAST(SUM(CASE WHEN status = 'CANCELADO' THEN 1 END) AS BIGINT) AS cancelled
FROM clean WHERE lower(status) IN ('entregado', 'cancelado') GROUP BY store_id, order_date
"""

STATUS_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT order_date AS date, status, COUNT(*) AS orders
FROM clean WHERE lower(status) IN ('entregado', 'cancelado') GROUP BY order_date, status
"""

CHANNEL_MIX_DAILY_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT order_date AS date, lower(trim(channel)) AS channel, COUNT(*) AS n_orders
FROM clean GROUP BY order_date, lower(trim(channel))
"""

TOP_STORES_BY_VOLUME_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}),
c AS (SELECT store_id, COUNT(*) AS n_orders FROM clean GROUP BY store_id),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_orders DESC, store_id) AS INTEGER) AS rank,
             store_id, n_orders FROM c)
SELECT * FROM r WHERE rank <= 10
"""

MISSING_STATUS_DAYS_SQL = f"""
WITH s AS ({DAILY_SERIES_FROM_ORDERS_SQL})
SELECT date, total, CASE WHEN delivered IS NULL AND cancelled IS NULL THEN 'both'
                         WHEN delivered IS NULL THEN 'delivered' ELSE 'cancelled' END AS missing
FROM s WHERE delivered IS NULL OR cancelled IS NULL
"""


RANKED_ORDERS_SQL = """
SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
       ORDER BY updated_at DESC, loaded_at DESC, status DESC NULLS LAST,
                store_id DESC NULLS LAST, ordered_at DESC NULLS LAST,
                channel DESC NULLS LAST, amount DESC NULLS LAST) AS rn
FROM order_facts
"""

ORDER_FACTS_QUARANTINE_SQL = f"""
WITH c AS (SELECT * FROM ({RANKED_ORDERS_SQL}) WHERE rn = 1)
SELECT order_id, ordered_at, loaded_at,
       CASE WHEN ordered_at IS NULL THEN 'null_ordered_at'
            WHEN ordered_at < TIMESTAMP '2000-01-01' THEN 'before_2000' ELSE 'after_load' END AS reason
FROM c WHERE ordered_at IS NULL OR ordered_at < TIMESTAMP '2000-01-01' OR ordered_at > loaded_at
"""

SERIES_GAP_REPORT_SQL = f"""
WITH b AS ({DAILY_SERIES_BY_STORE_SQL}), o AS ({DAILY_SERIES_FROM_ORDERS_SQL}),
u AS (SELECT store_id, date FROM b UNION ALL SELECT CAST(NULL AS BIGINT), date FROM o),
g AS (SELECT store_id, date,
             date_diff('day', LAG(date) OVER (PARTITION BY store_id ORDER BY date), date) - 1 AS gap
      FROM u)
SELECT store_id, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS n_dates,
       CAST(date_diff('day', MIN(date), MAX(date)) + 1 - COUNT(*) AS BIGINT) AS missing_days,
       CAST(COALESCE(MAX(gap), 0) AS BIGINT) AS longest_gap_days
FROM g GROUP BY store_id
"""

WEEKDAY_PROFILE_BY_STORE_SQL = f"""
WITH b AS ({DAILY_SERIES_BY_STORE_SQL})
SELECT store_id, CAST(isodow(date) - 1 AS INTEGER) AS weekday, COUNT(*) AS n_days,
       AVG(COALESCE(total, 0)) AS mean_total, AVG(COALESCE(delivered, 0)) AS mean_delivered,
       AVG(COALESCE(cancelled, 0)) AS mean_cancelled
FROM b GROUP BY store_id, isodow(date)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL})
SELECT order_date AS date, COUNT(*) AS n_orders,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(ordered_at) > 86400000000) AS n_late,
       MAX((epoch_us(loaded_at) - epoch_us(ordered_at)) / 3600000000.0) AS max_lag_hours
FROM clean GROUP BY order_date
"""

HOURLY_DEMAND_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}),
c AS (SELECT CAST(isodow(ordered_at) - 1 AS INTEGER) AS weekday,
             CAST(hour(ordered_at) AS INTEGER) AS hour, COUNT(*) AS n_orders
      FROM clean GROUP BY isodow(ordered_at), hour(ordered_at))
SELECT weekday, hour, n_orders, n_orders / SUM(n_orders) OVER () AS share FROM c
"""

DUPLICATE_ROWS_REPORT_SQL = """
WITH d AS (SELECT *, COUNT(*) AS n FROM order_facts GROUP BY ALL)
SELECT order_id, CAST(SUM(n) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct,
       COUNT(DISTINCT status) AS n_statuses
FROM d GROUP BY order_id HAVING SUM(n) > 1
"""

CAPACITY_BREACH_DAYS_SQL = f"""
WITH b AS ({DAILY_SERIES_BY_STORE_SQL})
SELECT b.store_id, b.date, b.total, st.daily_capacity, b.total - st.daily_capacity AS excess
FROM b JOIN stores st ON b.store_id = st.store_id
WHERE st.daily_capacity IS NOT NULL AND b.total > st.daily_capacity
"""

REGIONAL_DAILY_SERIES_SQL = f"""
WITH b AS ({DAILY_SERIES_BY_STORE_SQL})
SELECT st.region, b.date, COUNT(*) AS n_stores,
       CAST(SUM(COALESCE(b.total, 0)) AS BIGINT) AS total,
       CAST(SUM(COALESCE(b.delivered, 0)) AS BIGINT) AS delivered,
       CAST(SUM(COALESCE(b.cancelled, 0)) AS BIGINT) AS cancelled
FROM b LEFT JOIN stores st ON b.store_id = st.store_id
GROUP BY st.region, b.date
"""

SUMMARY_VS_ORDERS_RECONCILIATION_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}),
sm AS (SELECT store_id, date,
              SUM(CASE WHEN status = 'Entregado' THEN COALESCE(orders, 0) ELSE 0 END) AS s_d,
              SUM(CASE WHEN status = 'Cancelado' THEN COALESCE(orders, 0) ELSE 0 END) AS s_c
       FROM status_summary WHERE date IS NOT NULL GROUP BY store_id, date),
oc AS (SELECT store_id, order_date AS date,
              COUNT(*) FILTER (WHERE status = 'ENTREGADO') AS o_d,
              COUNT(*) FILTER (WHERE status = 'CANCELADO') AS o_c
       FROM clean GROUP BY store_id, order_date)
SELECT COALESCE(sm.store_id, oc.store_id) AS store_id, COALESCE(sm.date, oc.date) AS date,
       CAST(COALESCE(s_d, 0) AS BIGINT) AS summary_delivered,
       CAST(COALESCE(o_d, 0) AS BIGINT) AS orders_delivered,
       CAST(COALESCE(s_d, 0) - COALESCE(o_d, 0) AS BIGINT) AS diff_delivered,
       CAST(COALESCE(s_c, 0) AS BIGINT) AS summary_cancelled,
       CAST(COALESCE(o_c, 0) AS BIGINT) AS orders_cancelled,
       CAST(COALESCE(s_c, 0) - COALESCE(o_c, 0) AS BIGINT) AS diff_cancelled
FROM sm FULL OUTER JOIN oc ON sm.store_id = oc.store_id AND sm.date = oc.date
"""

DEMAND_ANOMALY_DAYS_SQL = f"""
WITH b AS ({DAILY_SERIES_BY_STORE_SQL}),
w AS (SELECT store_id, date, total, COUNT(total) OVER f AS n,
             AVG(total) OVER f AS trailing_mean, STDDEV_POP(total) OVER f AS trailing_std
      FROM b WINDOW f AS (PARTITION BY store_id ORDER BY date
                          ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT store_id, date, total, trailing_mean, trailing_std,
       (total - trailing_mean) / trailing_std AS z
FROM w WHERE n >= 7 AND trailing_std > 0 AND ABS((total - trailing_mean) / trailing_std) > 3
"""

DAILY_FEATURES_BY_STORE_SQL = f"""
WITH s AS ({DAILY_SERIES_BY_STORE_SQL}),
m AS (SELECT *,
  AVG(total) OVER w3 AS total_ma_3, AVG(total) OVER w7 AS total_ma_7,
  AVG(delivered) OVER w3 AS delivered_ma_3, AVG(delivered) OVER w7 AS delivered_ma_7,
  AVG(cancelled) OVER w3 AS cancelled_ma_3, AVG(cancelled) OVER w7 AS cancelled_ma_7
  FROM s WINDOW w3 AS (PARTITION BY store_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
                w7 AS (PARTITION BY store_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT store_id, date, COALESCE(total, 0) AS total, COALESCE(delivered, 0) AS delivered,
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

HOLIDAY_EFFECT_BY_STORE_SQL = f"""
WITH b AS ({DAILY_SERIES_BY_STORE_SQL}),
f AS (SELECT store_id, COALESCE(total, 0) AS total,
             EXISTS (SELECT 1 FROM holiday_calendar h
                     WHERE h.holiday_date = b.date AND h.region IS NULL) AS h FROM b),
a AS (SELECT store_id, COUNT(*) FILTER (WHERE h) AS n_holiday, COUNT(*) FILTER (WHERE NOT h) AS n_other,
             AVG(total) FILTER (WHERE h) AS mean_holiday, AVG(total) FILTER (WHERE NOT h) AS mean_other
      FROM f GROUP BY store_id)
SELECT *, CASE WHEN mean_other <> 0 THEN mean_holiday / mean_other END AS ratio FROM a
"""

def clean_facts(spark: SparkSession, base: str, payload=cl.ORDER_PAYLOAD) -> DataFrame:
    return cl.clean_orders(read_order_facts(spark, base), payload)


def series_facts(spark: SparkSession, base: str) -> DataFrame:
    """Clean orders carrying only what the series need (store, order time)."""
    return clean_facts(spark, base, cl.SERIES_PAYLOAD)


def order_facts_clean(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Keep the latest version of each order, quarantine invalid ones, and
    return the clean orders as written.

    One pass writes both: ``out_dir`` (a new folder per run by default; existing
    output is never replaced) is partitioned by ``reason``, which is null for
    clean orders, so readers of one side never open files of the other."""
    tagged = cl.tagged_orders(read_order_facts(spark, base))
    out_dir = out_dir or fresh_work_path(spark, "order_facts_clean")
    tagged.write.mode("errorifexists").partitionBy("reason").parquet(out_dir)
    written = spark.read.schema(tagged.schema).parquet(out_dir)
    return written.where(F.col("reason").isNull()).select(*cl.ORDER_COLUMNS)


def order_facts_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose current row has a missing or impossible order time."""
    return cl.quarantined_orders(read_order_facts(spark, base))


def status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clean delivered/cancelled orders per day and raw status."""
    return sr.status_counts(series_facts(spark, base))


def daily_series_from_orders(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table daily series from clean order facts."""
    return sr.daily_series_from_orders(series_facts(spark, base))


def daily_series_by_store(spark: SparkSession, base: str) -> DataFrame:
    """One daily series per store from clean order facts."""
    return sr.daily_series_from_orders(series_facts(spark, base), keys=STORE)


def daily_features_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Daily training table of every store series; windows never cross stores."""
    series = sr.daily_series_from_orders(series_facts(spark, base), keys=STORE)
    return ft.daily_feature_table(series, read_holidays(spark, base), keys=STORE)


def channel_mix_daily(spark: SparkSession, base: str) -> DataFrame:
    """Clean orders per day and channel (trimmed, lower-cased)."""
    clean = clean_facts(spark, base)
    return clean.groupBy(F.col("order_date").alias("date"),
                         F.lower(F.trim("channel")).alias("channel")) \
        .agg(F.count(F.lit(1)).alias("n_orders"))


def status_mix_daily(spark: SparkSession, base: str) -> DataFrame:
    """Share of each canonical status among the clean orders of a day.

    Counts are taken per raw spelling first, so the status folding runs once
    per (day, spelling), not once per order.
    """
    clean = series_facts(spark, base)
    per_spelling = clean.groupBy(F.col("order_date").alias("date"), "status") \
        .agg(F.count(F.lit(1)).alias("n"))
    folded = canonicalize_aggregated(per_spelling, "status", "canonical")
    per_status = folded.groupBy("date", F.col("canonical").alias("status")) \
        .agg(F.sum("n").alias("n_orders"))
    day = Window.partitionBy("date")
    return per_status.withColumn("share", F.col("n_orders") / F.sum("n_orders").over(day))


def delivered_amount_daily(spark: SparkSession, base: str) -> DataFrame:
    """Amount of delivered orders per store and day; refunds (negative) and
    missing amounts counted apart."""
    clean = clean_facts(spark, base)
    amount = F.col("amount")
    per_spelling = clean.groupBy("store_id", F.col("order_date").alias("date"), "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(amount >= 0, amount)).alias("amount"),
        F.count(F.when(amount < 0, 1)).alias("n_negative"),
        F.count(F.when(amount.isNull(), 1)).alias("n_missing"))
    folded = canonicalize_aggregated(per_spelling, "status", "canonical")
    delivered = folded.where(F.col("canonical") == "ENTREGADO")
    return delivered.groupBy("store_id", "date").agg(
        F.sum("n").alias("n_delivered"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.sum("n_negative").alias("n_negative"),
        F.sum("n_missing").alias("n_missing"))


def _join_stores(df: DataFrame, stores: DataFrame, how: str) -> DataFrame:
    if small_enough_to_broadcast(stores):
        stores = F.broadcast(stores)
    return df.join(stores, "store_id", how)


def capacity_breach_days(spark: SparkSession, base: str) -> DataFrame:
    """Store days whose order total exceeded the stated daily capacity."""
    series = sr.daily_series_from_orders(series_facts(spark, base), keys=STORE)
    stores = read_stores(spark, base).where(F.col("daily_capacity").isNotNull()) \
        .select("store_id", "daily_capacity")
    joined = _join_stores(series, stores, "inner")
    return (joined.where(F.col("total") > F.col("daily_capacity"))
            .select("store_id", "date", "total", "daily_capacity",
                    (F.col("total") - F.col("daily_capacity")).alias("excess")))


def regional_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Per-store daily series rolled up to regions (unknown region: null)."""
    series = sr.daily_series_from_orders(series_facts(spark, base), keys=STORE)
    stores = read_stores(spark, base).select("store_id", "region")
    joined = _join_stores(series, stores, "left")
    zero = F.lit(0).cast("bigint")
    return joined.groupBy("region", "date").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.sum(F.coalesce("total", zero)).alias("total"),
        F.sum(F.coalesce("delivered", zero)).alias("delivered"),
        F.sum(F.coalesce("cancelled", zero)).alias("cancelled"))


def top_stores_by_volume(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` stores with the most clean orders; ties to the smaller id."""
    counts = series_facts(spark, base).groupBy("store_id").agg(F.count(F.lit(1)).alias("n_orders"))
    top = counts.orderBy(F.desc("n_orders"), F.asc("store_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n_orders"), F.asc("store_id"))).cast("int"))
    return ranked.select("rank", "store_id", "n_orders")


def hourly_demand_profile(spark: SparkSession, base: str) -> DataFrame:
    """Clean orders per weekday and hour of the stored local order time."""
    clean = series_facts(spark, base)
    counts = clean.groupBy(F.weekday("ordered_at").alias("weekday"),
                           F.hour("ordered_at").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n_orders"))
    # At most 7 x 24 rows: one window over all of them is cheap.
    return counts.withColumn("share", F.col("n_orders") / F.sum("n_orders").over(Window.partitionBy()))


def _hours_between(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(3_600_000_000.0)


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per order day: orders, orders loaded more than 24 hours after they were
    placed, and the largest load lag in hours."""
    clean = series_facts(spark, base)
    lag = _hours_between("ordered_at", "loaded_at")
    return clean.groupBy(F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(lag > 24, 1)).alias("n_late"),
        F.max(lag).alias("max_lag_hours"))


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Orders with more than one raw row: raw rows, distinct rows, statuses.

    The facts are partitioned once by order_id; both aggregates reuse that
    partitioning.
    """
    facts = read_order_facts(spark, base)
    cols = facts.columns
    distinct_rows = facts.repartition("order_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    report = distinct_rows.groupBy("order_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.countDistinct("status").alias("n_statuses"))
    return report.where(F.col("n_rows") > 1)


def missing_status_days(spark: SparkSession, base: str) -> DataFrame:
    """Days of the order series lacking delivered or cancelled orders."""
    series = sr.daily_series_from_orders(series_facts(spark, base))
    d, c = F.col("delivered").isNull(), F.col("cancelled").isNull()
    missing = F.when(d & c, "both").when(d, "delivered").otherwise("cancelled")
    return series.where(d | c).select("date", "total", missing.alias("missing"))


def _gap_report(series: DataFrame, keys: list[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("date")
    gaps = series.select(*keys, "date",
                         (F.datediff("date", F.lag("date").over(order)) - 1).alias("gap"))
    return gaps.groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap_days")) \
        .withColumn("missing_days", (F.datediff("last_date", "first_date") + 1 - F.col("n_dates"))
                    .cast("bigint"))


def series_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Span, missing days and longest gap of the overall and per-store series."""
    clean = series_facts(spark, base)
    overall = _gap_report(sr.daily_series_from_orders(clean), []) \
        .withColumn("store_id", F.lit(None).cast("bigint"))
    per_store = _gap_report(sr.daily_series_from_orders(clean, keys=STORE), STORE)
    cols = ["store_id", "first_date", "last_date", "n_dates", "missing_days", "longest_gap_days"]
    return overall.select(*cols).unionByName(per_store.select(*cols))


def weekday_profile_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Average daily orders per weekday and store over the store's series days."""
    series = sr.daily_series_from_orders(series_facts(spark, base), keys=STORE)
    zero = F.lit(0).cast("bigint")
    return series.groupBy("store_id", F.weekday("date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.coalesce("total", zero)).alias("mean_total"),
        F.avg(F.coalesce("delivered", zero)).alias("mean_delivered"),
        F.avg(F.coalesce("cancelled", zero)).alias("mean_cancelled"))


def holiday_effect_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Average daily orders on national holidays against other days, per store."""
    series = sr.daily_series_from_orders(series_facts(spark, base), keys=STORE)
    flagged = with_holiday_flag(series, read_holidays(spark, base))
    h = F.col("is_holiday")
    total = F.coalesce("total", F.lit(0).cast("bigint"))
    out = flagged.groupBy("store_id").agg(
        F.count(F.when(h, 1)).alias("n_holiday"),
        F.count(F.when(~h, 1)).alias("n_other"),
        F.avg(F.when(h, total)).alias("mean_holiday"),
        F.avg(F.when(~h, total)).alias("mean_other"))
    ratio = F.when(F.col("mean_other") != 0, F.col("mean_holiday") / F.col("mean_other"))
    return out.withColumn("ratio", ratio)


def demand_anomaly_days(spark: SparkSession, base: str, frame_rows: int = 28,
                        min_rows: int = 7, threshold: float = 3.0) -> DataFrame:
    """Store days more than ``threshold`` standard deviations away from the
    store's previous ``frame_rows`` series rows."""
    series = sr.daily_series_from_orders(series_facts(spark, base), keys=STORE)
    frame = Window.partitionBy("store_id").orderBy("date").rowsBetween(-frame_rows, -1)
    total = F.col("total").cast("double")
    stats = series.select("store_id", "date", "total",
                          F.count(total).over(frame).alias("_n"),
                          F.avg(total).over(frame).alias("trailing_mean"),
                          F.stddev_pop(total).over(frame).alias("trailing_std"))
    z = (F.col("total") - F.col("trailing_mean")) / F.col("trailing_std")
    return (stats.where((F.col("_n") >= min_rows) & (F.col("trailing_std") > 0))
            .withColumn("z", z).where(F.abs("z") > threshold)
            .select("store_id", "date", "total", "trailing_mean", "trailing_std", "z"))


def approx_daily_total_quantiles_by_store(spark: SparkSession, base: str,
                                          accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily totals per store
    (rank error about ``1 / accuracy``), with the exact day count."""
    series = sr.daily_series_from_orders(series_facts(spark, base), keys=STORE)
    q = F.percentile_approx("total", [0.1, 0.5, 0.9], accuracy)
    out = series.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_days"), q.alias("_q"))
    return out.select("store_id", "n_days", *[F.col("_q")[i].cast("bigint").alias(n)
                                              for i, n in enumerate(["p10", "p50", "p90"])])


def summary_vs_orders_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Delivered and cancelled orders per store and day: summary against clean
    order facts, absent values 0, differences summary minus orders."""
    from demandcast.sources.tables import read_summary
    summary = read_summary(spark, base).where(F.col("date").isNotNull())
    zero = F.lit(0).cast("bigint")
    orders0 = F.coalesce("orders", zero)
    s = summary.groupBy("store_id", "date").agg(
        F.sum(F.when(F.col("status") == "Entregado", orders0).otherwise(zero)).alias("summary_delivered"),
        F.sum(F.when(F.col("status") == "Cancelado", orders0).otherwise(zero)).alias("summary_cancelled"))
    delivered, cancelled = (next(k for k, v in ORDERS_STATUS_MAP.items() if v == t)
                            for t in ("delivered", "cancelled"))
    o = series_facts(spark, base).groupBy("store_id", F.col("order_date").alias("date")).agg(
        F.count(F.when(F.col("status") == delivered, 1)).alias("orders_delivered"),
        F.count(F.when(F.col("status") == cancelled, 1)).alias("orders_cancelled"))
    j = s.join(o, ["store_id", "date"], "full_outer")
    cols = {c: F.coalesce(c, zero) for c in
            ("summary_delivered", "orders_delivered", "summary_cancelled", "orders_cancelled")}
    j = j.withColumns(cols)
    return j.select("store_id", "date", "summary_delivered", "orders_delivered",
                    (F.col("summary_delivered") - F.col("orders_delivered")).alias("diff_delivered"),
                    "summary_cancelled", "orders_cancelled",
                    (F.col("summary_cancelled") - F.col("orders_cancelled")).alias("diff_cancelled"))
