"""Jobs for planning shifts and couriers: forecasts by the hour, and orders in hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.status import add_canonical, spelling_lookup
from demandcast.operators import clean as cl
from demandcast.plans.events import EVENT_DEDUP_SQL
from demandcast.plans.orders import CLEAN_ORDERS_SQL
from demandcast.plans.published import LATEST_PUBLISHED_SQL, latest_rows
from demandcast.session import cut_lineage, small_enough_to_broadcast
from demandcast.sources.tables import read_order_events, read_order_facts, read_published

CLOSING = ("ENTREGADO", "CANCELADO", "RECHAZADO", "DEVUELTO")
HOUR = 3_600_000_000  # microseconds
EPOCH = "1970-01-01 00:00:00"

FORECAST_HOURLY_BY_STORE_SQL = f"""
WITH latest AS ({LATEST_PUBLISHED_SQL}), clean AS ({CLEAN_ORDERS_SQL}),
f AS (SELECT store_id, forecast_date, CAST(total_pred AS HUGEINT) AS total, isodow(forecast_date) AS day
      FROM latest WHERE store_id IS NOT NULL AND total_pred >= 0),
n AS (SELECT store_id, isodow(order_date) AS day, hour(ordered_at) AS hour, COUNT(*) AS n FROM clean GROUP BY ALL),
own AS (SELECT store_id, day, SUM(n) AS total FROM n GROUP BY ALL),
every AS (SELECT day, hour, SUM(n) AS n FROM n GROUP BY ALL),
w AS (SELECT f.*, CAST(h AS INTEGER) AS hour,
             CASE WHEN own.total IS NOT NULL THEN COALESCE(n.n, 0)
                  WHEN f.day IN (SELECT day FROM every) THEN COALESCE(every.n, 0) ELSE 1 END AS w
      FROM f CROSS JOIN range(24) r(h) LEFT JOIN own USING (store_id, day)
      LEFT JOIN n ON n.store_id = f.store_id AND n.day = f.day AND n.hour = h
      LEFT JOIN every ON every.day = f.day AND every.hour = h),
p AS (SELECT *, SUM(w) OVER d AS parts FROM w WINDOW d AS (PARTITION BY store_id, forecast_date)),
s AS (SELECT *, total * w // parts AS down, total * w % parts AS rest FROM p)
SELECT store_id, forecast_date, hour, CAST(down + CASE WHEN
         ROW_NUMBER() OVER (PARTITION BY store_id, forecast_date ORDER BY rest DESC, hour)
         <= total - SUM(down) OVER (PARTITION BY store_id, forecast_date) THEN 1 ELSE 0 END AS BIGINT) AS orders_pred
FROM s
"""

# ``canonical`` is a function of the SQL engine: demandcast.functions.status.canonical_text.
OPEN_ORDERS_HOURLY_SQL = f"""
WITH e AS (SELECT *, canonical(status) AS c FROM ({EVENT_DEDUP_SQL})),
o AS (SELECT order_id, store_id, event_ts AS opened FROM e WHERE c = 'CREADO'
      QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY event_ts, event_id) = 1),
x AS (SELECT o.order_id, o.store_id, opened,
             MIN(event_ts) FILTER (WHERE c IN ('ENTREGADO', 'CANCELADO', 'RECHAZADO', 'DEVUELTO')) AS closed,
             MIN(event_ts) FILTER (WHERE c = 'EN_CAMINO') AS left_at
      FROM o JOIN e ON e.order_id = o.order_id AND event_ts >= opened GROUP BY ALL),
y AS (SELECT *, LEAST(COALESCE(closed, opened + INTERVAL 24 HOUR), opened + INTERVAL 24 HOUR) AS until FROM x),
h AS (SELECT *, date_trunc('hour', opened) + INTERVAL 1 HOUR * CAST(k AS INTEGER) AS open_at FROM y, range(26) r(k))
SELECT store_id, open_at, COUNT(*) AS n_open, COUNT(*) FILTER (WHERE left_at <= open_at) AS n_on_the_way,
       MAX(epoch_us(open_at) - epoch_us(opened)) / 60000000.0 AS oldest_minutes
FROM h WHERE opened <= open_at AND open_at < until GROUP BY store_id, open_at
"""


def hour_weights(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Orders of each hour of the day (a map of at most 24 hours) per ``keys``."""
    hours = counts.groupBy(*keys, "hour").agg(F.sum("n").alias("n"))
    return hours.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias(name))


def shares_of(total: Column, weights: Column) -> Column:
    """Split a whole number by an array of weights into whole numbers with the same sum.
    Each part is rounded down; the largest remainders get one more, earlier ones first."""
    exact = "decimal(38,0)"
    parts = F.aggregate(weights, F.lit(0).cast("long"), lambda a, w: a + w).cast(exact)

    def part(w: Column, i: Column) -> Column:
        product = total.cast("decimal(19,0)") * w.cast("decimal(19,0)")
        rest = F.pmod(product, parts).cast(exact)
        return F.struct((-rest).alias("rest"), i.alias("at"), ((product - rest) / parts).cast("long").alias("down"))

    split = F.transform(weights, part)
    down = F.aggregate(split, F.lit(0).cast("long"), lambda a, x: a + x["down"])
    return F.transform(F.array_sort(split), lambda x, rank: F.struct(
        x["at"].alias("hour"), (x["down"] + F.when(rank < total - down, 1).otherwise(0)).alias("orders_pred")))


def forecast_hourly_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Each store's newest published daily forecast, spread over the hours of the day as
    the store's orders of that weekday are.  A store without orders on a weekday follows
    all stores together.  The 24 values of a day add up to its forecast."""
    rows = latest_rows(read_published(spark, base)).where("store_id IS NOT NULL AND total_pred >= 0").select(
        "store_id", "forecast_date", "total_pred", F.weekday("forecast_date").alias("day"))
    clean = cl.clean_orders(read_order_facts(spark, base), cl.SERIES_PAYLOAD)
    counts = cut_lineage(clean.groupBy("store_id", F.weekday("order_date").alias("day"),
                                       F.hour("ordered_at").alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    own = hour_weights(counts, ["store_id", "day"], "own")
    own = F.broadcast(own) if small_enough_to_broadcast(own) else own
    rows = rows.join(own, ["store_id", "day"], "left").join(
        F.broadcast(hour_weights(counts, ["day"], "every")), "day", "left")  # seven rows
    known = F.coalesce("own", "every")
    weights = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.when(known.isNull(), F.lit(1).cast("long")).otherwise(
        F.coalesce(F.try_element_at(known, h), F.lit(0).cast("long"))))
    return rows.withColumn("weights", weights).select(
        "store_id", "forecast_date", F.inline(shares_of(F.col("total_pred"), F.col("weights"))))


def open_orders_hourly(spark: SparkSession, base: str, longest_hours: int = 24) -> DataFrame:
    """Orders that each store had open at every full hour, how many of them were on the
    way, and the age of the oldest in minutes.

    An order is open from its creation to its first closing event, at most
    ``longest_hours``, since some orders never report their end.  It adds one row for each
    full hour of that time, and these are counted before they are shuffled.
    """
    log = cl.dedup_events(read_order_events(spark, base), source=False)
    log = add_canonical(log, spelling_lookup(read_order_events(spark, base).select("status")), "status", "canonical")
    at = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("event_ts"))
    log = log.select("order_id", "store_id", "event_id", "canonical", at.alias("at")).where(
        F.col("canonical").isin("CREADO", "EN_CAMINO", *CLOSING))
    created = F.when(F.col("canonical") == "CREADO", F.struct("at", "event_id", "store_id"))
    log = log.withColumn("opened", F.min(created).over(Window.partitionBy("order_id"))).where("at >= opened.at")
    limit = F.col("opened.at") + longest_hours * HOUR
    # The window has sorted the rows by order.  With a struct among its values, the
    # aggregate reads them in that order and holds one order at a time.
    orders = log.groupBy("order_id").agg(
        F.min("opened").alias("opened"),
        F.min(F.when(F.col("canonical").isin(*CLOSING), F.col("at"))).alias("closed"),
        F.min(F.when(F.col("canonical") == "EN_CAMINO", F.col("at"))).alias("left"))
    orders = orders.select(F.col("opened.store_id").alias("store_id"), F.col("opened.at").alias("opened"), "left",
                           F.least("closed", limit).alias("closed"))
    first, last = F.ceil(F.col("opened") / HOUR), F.ceil(F.col("closed") / HOUR) - 1
    hours = orders.where(first <= last).withColumn("hour", F.explode(F.sequence(first, last)))
    counts = hours.groupBy("store_id", "hour").agg(
        F.count(F.lit(1)).alias("n_open"), F.count_if(F.col("left") <= F.col("hour") * HOUR).alias("n_on_the_way"),
        F.min("opened").alias("oldest"))
    return counts.select(
        "store_id", F.timestamp_add("HOUR", F.col("hour").cast("int"), F.lit(EPOCH).cast("timestamp_ntz")).alias("open_at"),
        "n_open", "n_on_the_way", ((F.col("hour") * HOUR - F.col("oldest")) / 60_000_000).alias("oldest_minutes"))
