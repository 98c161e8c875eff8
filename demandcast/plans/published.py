"""Jobs over the published forecast table: latest predictions, run checks,
accuracy against realised orders and revisions between runs.

The table has few runs, so a run is a hot key: every per-run aggregate here is
a partial (map-side) aggregate, and nothing is repartitioned by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast import TARGETS
from demandcast.functions.status import ORDERS_KEPT_LOWER, ORDERS_STATUS_MAP, lower_in
from demandcast.operators import clean as cl
from demandcast.operators import series as sr
from demandcast.plans.orders import DAILY_SERIES_BY_STORE_SQL
from demandcast.session import cut_lineage
from demandcast.sources.tables import read_order_facts, read_published

PUBLISHED_COLUMNS = ("run_id", "store_id", "forecast_date", "total_pred", "delivered_pred",
                     "cancelled_pred", "generated_at")
KEY = ("store_id", "forecast_date")

LATEST_PUBLISHED_SQL = """
WITH d AS (SELECT DISTINCT * FROM published_forecasts),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id, forecast_date
        ORDER BY generated_at DESC, run_id DESC, total_pred DESC NULLS LAST,
                 delivered_pred DESC NULLS LAST, cancelled_pred DESC NULLS LAST) AS rn FROM d)
SELECT run_id, store_id, forecast_date, total_pred, delivered_pred, cancelled_pred, generated_at
FROM r WHERE rn = 1
"""

INCOMPLETE_RUNS_SQL = """
WITH per_run AS (
  SELECT run_id, MIN(generated_at) AS generated_at, COUNT(*) AS n_rows,
         COUNT(DISTINCT store_id) + MAX(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END) AS n_stores,
         COUNT(*) FILTER (WHERE total_pred IS NULL OR delivered_pred IS NULL
                          OR cancelled_pred IS NULL) AS n_null_preds
  FROM published_forecasts GROUP BY run_id),
dist AS (SELECT run_id, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM published_forecasts)
         GROUP BY run_id)
SELECT p.run_id, p.generated_at, p.n_rows, p.n_rows - d.n_distinct AS n_repeats,
       CAST(p.n_stores AS BIGINT) AS n_stores,
       CAST(MAX(p.n_stores) OVER () AS BIGINT) AS expected_stores, p.n_null_preds,
       p.n_stores = MAX(p.n_stores) OVER () AND p.n_null_preds = 0 AS complete
FROM per_run p JOIN dist d USING (run_id)
"""


RESOLVED_RUNS_SQL = """
SELECT run_id, store_id, forecast_date, MAX(total_pred) AS total_pred,
       MAX(generated_at) AS generated_at
FROM published_forecasts WHERE total_pred IS NOT NULL
GROUP BY run_id, store_id, forecast_date
"""

FORECAST_ACCURACY_BY_HORIZON_SQL = f"""
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
         ORDER BY updated_at DESC, loaded_at DESC, status DESC NULLS LAST,
                  store_id DESC NULLS LAST, ordered_at DESC NULLS LAST) AS rn
  FROM order_facts),
clean AS (SELECT store_id, CAST(ordered_at AS DATE) AS order_date, status FROM ranked
          WHERE rn = 1 AND ordered_at IS NOT NULL AND ordered_at >= TIMESTAMP '2000-01-01'
            AND ordered_at <= loaded_at),
kept AS (SELECT * FROM clean WHERE lower(status) IN ('entregado', 'cancelado')),
actual AS (SELECT store_id, order_date AS date, COUNT(*) AS total FROM kept GROUP BY store_id, order_date
           UNION ALL
           SELECT CAST(NULL AS BIGINT), order_date, COUNT(*) FROM kept GROUP BY order_date),
f AS (SELECT *, date_diff('day', CAST(generated_at AS DATE), forecast_date) AS horizon_days
      FROM ({RESOLVED_RUNS_SQL})),
e AS (SELECT f.run_id, CAST((f.horizon_days - 1) // 7 + 1 AS INTEGER) AS horizon_week,
             f.total_pred - COALESCE(a.total, 0) AS err, COALESCE(a.total, 0) AS act
      FROM f LEFT JOIN actual a
        ON a.store_id IS NOT DISTINCT FROM f.store_id AND a.date = f.forecast_date
      WHERE f.horizon_days >= 1 AND f.forecast_date <= (SELECT MAX(order_date) FROM clean))
SELECT run_id, horizon_week, COUNT(*) AS n, AVG(ABS(err)) AS mae, AVG(err) AS bias,
       CASE WHEN SUM(act) <> 0 THEN SUM(ABS(err)) / SUM(act) END AS wape
FROM e GROUP BY run_id, horizon_week
"""

FORECAST_REVISION_SQL = f"""
WITH f AS ({RESOLVED_RUNS_SQL}),
r AS (SELECT *, LAG(run_id) OVER w AS prev_run_id, LAG(total_pred) OVER w AS prev_total
      FROM f WINDOW w AS (PARTITION BY store_id, forecast_date ORDER BY generated_at, run_id))
SELECT run_id, store_id, forecast_date, prev_run_id, prev_total, total_pred AS total,
       total_pred - prev_total AS revision
FROM r WHERE prev_run_id IS NOT NULL
"""

FORECAST_ACCURACY_BY_STORE_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
         ORDER BY updated_at DESC, loaded_at DESC, status DESC NULLS LAST,
                  store_id DESC NULLS LAST, ordered_at DESC NULLS LAST) AS rn
  FROM order_facts),
clean AS (SELECT store_id, CAST(ordered_at AS DATE) AS order_date, status FROM ranked
          WHERE rn = 1 AND ordered_at IS NOT NULL AND ordered_at >= TIMESTAMP '2000-01-01'
            AND ordered_at <= loaded_at),
kept AS (SELECT * FROM clean WHERE lower(status) IN ('entregado', 'cancelado')),
actual AS (
  SELECT store_id, order_date AS date, COUNT(*) AS total,
         COUNT(*) FILTER (WHERE status = 'ENTREGADO') AS delivered,
         COUNT(*) FILTER (WHERE status = 'CANCELADO') AS cancelled
  FROM kept GROUP BY store_id, order_date
  UNION ALL
  SELECT CAST(NULL AS BIGINT), order_date, COUNT(*), COUNT(*) FILTER (WHERE status = 'ENTREGADO'),
         COUNT(*) FILTER (WHERE status = 'CANCELADO')
  FROM kept GROUP BY order_date),
f AS (SELECT run_id, store_id, forecast_date,
             arg_max(delivered_pred, struct_pack(t := total_pred, d := delivered_pred,
                     c := cancelled_pred)) AS delivered_pred,
             arg_max(cancelled_pred, struct_pack(t := total_pred, d := delivered_pred,
                     c := cancelled_pred)) AS cancelled_pred,
             MAX(total_pred) AS total_pred, MAX(generated_at) AS generated_at
      FROM published_forecasts WHERE total_pred IS NOT NULL
      GROUP BY run_id, store_id, forecast_date),
e AS (SELECT f.*, COALESCE(a.total, 0) AS ta, COALESCE(a.delivered, 0) AS da,
             COALESCE(a.cancelled, 0) AS ca
      FROM f LEFT JOIN actual a
        ON a.store_id IS NOT DISTINCT FROM f.store_id AND a.date = f.forecast_date
      WHERE date_diff('day', CAST(f.generated_at AS DATE), f.forecast_date) >= 1
        AND f.forecast_date <= (SELECT MAX(order_date) FROM clean)),
u AS (SELECT store_id, 'total' AS target, total_pred - ta AS err FROM e
      UNION ALL SELECT store_id, 'delivered', delivered_pred - da FROM e
      WHERE delivered_pred IS NOT NULL
      UNION ALL SELECT store_id, 'cancelled', cancelled_pred - ca FROM e
      WHERE cancelled_pred IS NOT NULL)
SELECT store_id, target, COUNT(*) AS n, AVG(ABS(err)) AS mae, AVG(err) AS bias
FROM u GROUP BY store_id, target
"""

SERIES_KNOWN_AT_RUNS_SQL = f"""
WITH runs AS (SELECT run_id, MIN(generated_at) AS known_at FROM published_forecasts GROUP BY run_id),
seen AS (
  SELECT run_id, o.*, ROW_NUMBER() OVER (PARTITION BY run_id, order_id
         ORDER BY updated_at DESC, loaded_at DESC, status DESC NULLS LAST,
                  store_id DESC NULLS LAST, ordered_at DESC NULLS LAST) AS rn
  FROM runs JOIN order_facts o ON o.loaded_at <= known_at),
known AS (
  SELECT run_id, store_id, CAST(ordered_at AS DATE) AS date, COUNT(*) AS total,
         COUNT(*) FILTER (WHERE status = 'ENTREGADO') AS delivered,
         COUNT(*) FILTER (WHERE status = 'CANCELADO') AS cancelled
  FROM seen WHERE rn = 1 AND ordered_at >= TIMESTAMP '2000-01-01' AND ordered_at <= loaded_at
    AND lower(status) IN ('entregado', 'cancelado')
  GROUP BY run_id, store_id, CAST(ordered_at AS DATE)),
final AS (SELECT run_id, s.* FROM runs JOIN ({DAILY_SERIES_BY_STORE_SQL}) s ON s.date <= CAST(known_at AS DATE)),
sides AS (
  SELECT run_id, store_id, date, total AS kt, delivered AS kd, cancelled AS kc, 0 AS ft, 0 AS fd, 0 AS fc FROM known
  UNION ALL
  SELECT run_id, store_id, date, 0, 0, 0, total, delivered, cancelled FROM final)
SELECT run_id, known_at, store_id, date,
       CAST(SUM(kt) AS BIGINT) AS known_total, CAST(SUM(kd) AS BIGINT) AS known_delivered,
       CAST(SUM(kc) AS BIGINT) AS known_cancelled, CAST(SUM(ft) AS BIGINT) AS final_total,
       CAST(COALESCE(SUM(fd), 0) AS BIGINT) AS final_delivered,
       CAST(COALESCE(SUM(fc), 0) AS BIGINT) AS final_cancelled
FROM sides JOIN runs USING (run_id) GROUP BY run_id, known_at, store_id, date
"""


RECENT_DEMAND_NOWCAST_SQL = """
WITH runs AS (SELECT run_id, MIN(generated_at) AS known_at FROM published_forecasts GROUP BY run_id),
everything AS (SELECT -1 AS run_id, TIMESTAMP '9999-01-01' AS known_at UNION ALL FROM runs),
seen AS (
  SELECT run_id, known_at, o.*, MIN(loaded_at) OVER (PARTITION BY run_id, order_id) AS arrived_at,
         ROW_NUMBER() OVER (PARTITION BY run_id, order_id
         ORDER BY updated_at DESC, loaded_at DESC, status DESC NULLS LAST,
                  store_id DESC NULLS LAST, ordered_at DESC NULLS LAST) AS rn
  FROM everything JOIN order_facts o ON o.loaded_at <= known_at),
orders AS (
  SELECT run_id, known_at, store_id, CAST(ordered_at AS DATE) AS date,
         epoch_us(arrived_at) - epoch_us(CAST(CAST(ordered_at AS DATE) AS TIMESTAMP)) AS delay
  FROM seen WHERE rn = 1 AND ordered_at >= TIMESTAMP '2000-01-01' AND ordered_at <= loaded_at),
days AS (SELECT run_id, known_at, CAST(known_at AS DATE) - CAST(k AS INTEGER) AS date
         FROM runs, range(1, 61) r(k)),
shares AS (
  SELECT d.run_id, d.date, AVG(CASE WHEN delay <= epoch_us(d.known_at) - epoch_us(CAST(d.date AS TIMESTAMP))
                               THEN 1.0 ELSE 0.0 END) AS arrived_share
  FROM days d JOIN orders o ON o.run_id = d.run_id AND o.date < CAST(d.known_at AS DATE) - 60
  GROUP BY d.run_id, d.date),
sides AS (
  SELECT d.run_id, d.known_at, store_id, date, 1 AS known, 0 AS final FROM days d JOIN orders o USING (run_id, date)
  UNION ALL
  SELECT d.run_id, d.known_at, store_id, date, 0, 1 FROM days d JOIN orders o USING (date) WHERE o.run_id = -1)
SELECT run_id, known_at, store_id, date, CAST(SUM(known) AS BIGINT) AS known_orders, ANY_VALUE(arrived_share) AS arrived_share,
       CASE WHEN ANY_VALUE(arrived_share) > 0 THEN SUM(known) / ANY_VALUE(arrived_share) END AS estimated_orders,
       CAST(SUM(final) AS BIGINT) AS final_orders
FROM sides LEFT JOIN shares USING (run_id, date) GROUP BY run_id, known_at, store_id, date
"""


def latest_rows(published: DataFrame) -> DataFrame:
    """Newest row per (store_id, forecast_date): latest generated_at, then the
    larger run_id, then the larger total_pred; exact repeats count once."""
    best = F.max(F.struct("generated_at", "run_id", "total_pred", "delivered_pred",
                          "cancelled_pred")).alias("b")
    return (published.groupBy(*KEY).agg(best)
            .select("b.run_id", *KEY, "b.total_pred", "b.delivered_pred", "b.cancelled_pred",
                    "b.generated_at"))


def latest_published_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The published table reduced to the newest prediction per store and date."""
    return latest_rows(read_published(spark, base))


def incomplete_runs_report(spark: SparkSession, base: str) -> DataFrame:
    """Per run: rows, repeated rows, stores, rows with a missing prediction,
    and whether the run is complete."""
    published = read_published(spark, base)
    distinct_rows = published.groupBy(*PUBLISHED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    null_pred = (F.col("total_pred").isNull() | F.col("delivered_pred").isNull()
                 | F.col("cancelled_pred").isNull())
    per_run = distinct_rows.groupBy("run_id").agg(
        F.min("generated_at").alias("generated_at"),
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        (F.countDistinct("store_id") + F.max(F.col("store_id").isNull().cast("int"))).cast("bigint")
        .alias("n_stores"),
        F.sum(F.when(null_pred, F.col("copies")).otherwise(0)).cast("bigint").alias("n_null_preds"))
    # One row per run: a window over all runs is small.
    every_run = Window.partitionBy()
    out = per_run.withColumns({
        "n_repeats": F.col("n_rows") - F.col("_distinct"),
        "expected_stores": F.max("n_stores").over(every_run),
    })
    complete = (F.col("n_stores") == F.col("expected_stores")) & (F.col("n_null_preds") == 0)
    return out.withColumn("complete", complete).select(
        "run_id", "generated_at", "n_rows", "n_repeats", "n_stores", "expected_stores",
        "n_null_preds", "complete")


def resolved_runs(published: DataFrame) -> DataFrame:
    """One row per (run_id, store_id, forecast_date): exact repeats once,
    differing rows resolved to the larger total_pred; null totals skipped."""
    rows = published.where(F.col("total_pred").isNotNull())
    best = F.max(F.struct("total_pred", "delivered_pred", "cancelled_pred", "generated_at")).alias("b")
    return (rows.groupBy("run_id", *KEY).agg(best)
            .select("run_id", *KEY, "b.total_pred", "b.delivered_pred", "b.cancelled_pred",
                    "b.generated_at"))


def realised_series(spark: SparkSession, base: str) -> tuple[DataFrame, object]:
    """Actual daily totals: per store, plus the whole table under a null
    store_id; and the latest clean order date."""
    clean = cl.clean_orders(read_order_facts(spark, base), cl.SERIES_PAYLOAD)
    kept = lower_in(F.col("status"), ORDERS_KEPT_LOWER)
    # One row per store and day, saved once: the totals and the last date both
    # come from it, so the facts are read a single time.
    days = cut_lineage(clean.groupBy("store_id", F.col("order_date").alias("date")).agg(
        F.count_if(kept).alias("total"),
        *[F.count_if(F.col("status") == status).alias(target) for status, target in ORDERS_STATUS_MAP.items()]))
    overall = days.groupBy("date").agg(*[F.sum(t).alias(t) for t in TARGETS]) \
        .withColumn("store_id", F.lit(None).cast("bigint"))
    # Orders without a store only count towards the whole table.
    actual = days.where(F.col("store_id").isNotNull()).unionByName(overall)
    return actual, days.agg(F.max("date")).first()[0]


def run_times(published: DataFrame) -> tuple[DataFrame, Column, int]:
    """When each run was made (run_id, known_at), the distinct times as an array
    column, and their number.  There are few runs; those without a generation time
    are left out."""
    runs = (published.groupBy("run_id").agg(F.min("generated_at").alias("known_at"))
            .where(F.col("known_at").isNotNull()))
    times = sorted({r["known_at"] for r in runs.collect()})
    moments = F.array(*[F.lit(str(t)).cast("timestamp_ntz") for t in times]).cast("array<timestamp_ntz>")
    return runs, moments, len(times)


def valid_versions(facts: DataFrame, moments: Column, n_moments: int) -> DataFrame:
    """The versions of each order as they were known at ``moments``: ``first`` is the
    number of the first moment that knew a version, ``next`` that of the first that knew
    a newer one (null for the current version).  Only valid versions are returned, with
    ``arrived_at``, the load time of the order's earliest row.

    Every fact row is assigned to the first moment that could see it, and an order keeps
    one version per moment at which it changed, so the facts are shuffled once.
    """
    seen_from = F.when(F.col("loaded_at").isNull(), n_moments).otherwise(
        F.size(F.filter(moments, lambda t: t < F.col("loaded_at"))))
    newest = F.max(F.struct("updated_at", "loaded_at", "status", "store_id", "ordered_at")).alias("r")
    versions = facts.groupBy("order_id", seen_from.alias("first")).agg(newest, F.min("loaded_at").alias("arrived_at"))
    order = Window.partitionBy("order_id").orderBy("first")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    versions = versions.select("first", F.lead("first").over(order).alias("next"), F.max("r").over(so_far).alias("r"),
                               F.min("arrived_at").over(so_far).alias("arrived_at"))
    return versions.select("first", "next", "arrived_at", "r.*").where(
        cl.invalid_order_reason().isNull()).withColumn("order_date", F.to_date("ordered_at"))


def known_at_moment() -> Column:
    """Whether a version (first, next) was the current one at ``moment``."""
    return (F.col("moment") >= F.col("first")) & (F.col("next").isNull() | (F.col("moment") < F.col("next")))


def daily_series_known_at_runs(spark: SparkSession, base: str) -> DataFrame:
    """Each store's daily series as known when each published run was made
    (``known_*``), beside today's values (``final_*``) up to the day of the run,
    so that late data is not taken for forecast error.  Only daily counts are
    repeated per run."""
    runs, moments, n_moments = run_times(read_published(spark, base))
    counts = sr.daily_series_from_orders(valid_versions(read_order_facts(spark, base), moments, n_moments),
                                         keys=["store_id", "first", "next"])
    each = counts.select("*", F.posexplode(moments).alias("moment", "known_at"))
    known = known_at_moment()
    final = F.col("next").isNull() & (F.col("date") <= F.to_date("known_at"))
    zero = F.lit(0).cast("bigint")
    sides = {"known": known, "final": final}
    series = each.where(known | final).groupBy("known_at", "store_id", "date").agg(*[
        F.sum(F.when(side, F.coalesce(t, zero)).otherwise(zero)).alias(f"{name}_{t}")
        for name, side in sides.items() for t in TARGETS])
    return series.join(F.broadcast(runs), "known_at").select(
        "run_id", "known_at", "store_id", "date", *[f"{name}_{t}" for name in sides for t in TARGETS])


def recent_demand_nowcast(spark: SparkSession, base: str, recent_days: int = 60) -> DataFrame:
    """Orders of the days before each published run as known then, and how many there
    would be once late exports have arrived.

    Older orders tell how long exports take.  The share of them that arrived within the
    time that had passed since a recent day is the share of that day's orders that can be
    known.  ``final_orders`` is what the day shows today.
    """
    runs, moments, n_moments = run_times(read_published(spark, base))
    versions = valid_versions(read_order_facts(spark, base), moments, n_moments)
    day = 86_400_000_000
    delay = F.timestamp_diff("MICROSECOND", F.col("order_date").cast("timestamp_ntz"), F.col("arrived_at"))
    # Orders of one store and day that took equally many whole days differ only in the rest of the delay.
    orders = cut_lineage(versions.groupBy("first", "next", "store_id", "order_date", delay.alias("delay")).agg(
        F.count(F.lit(1)).alias("n")))
    each = orders.select("*", F.posexplode(moments).alias("moment", "known_at")).withColumn(
        "days_ago", F.datediff(F.to_date("known_at"), "order_date"))
    since_midnight = F.timestamp_diff("MICROSECOND", F.to_date("known_at").cast("timestamp_ntz"), F.col("known_at"))
    # The latest recent day by which an order as slow as this one would have arrived.
    enough = F.greatest(F.lit(1), F.ceil((F.col("delay") - since_midnight) / day)).cast("int")
    older = each.where(known_at_moment() & (F.col("days_ago") > recent_days)).groupBy(
        "known_at", F.least(enough, F.lit(recent_days + 1)).alias("enough")).agg(F.sum("n").alias("n"))
    ages = older.select("known_at").distinct().select("known_at", F.explode(
        F.sequence(F.lit(1), F.lit(recent_days))).alias("days_ago"))
    shares = ages.join(older, "known_at").groupBy("known_at", "days_ago").agg(
        (F.sum(F.when(F.col("enough") <= F.col("days_ago"), F.col("n")).otherwise(0)) / F.sum("n")).alias("arrived_share"))
    recent = each.where(F.col("days_ago").between(1, recent_days) & (known_at_moment() | F.col("next").isNull()))
    counts = recent.groupBy("known_at", "store_id", F.col("order_date").alias("date"), "days_ago").agg(
        F.sum(F.when(known_at_moment(), F.col("n")).otherwise(0)).alias("known_orders"),
        F.sum(F.when(F.col("next").isNull(), F.col("n")).otherwise(0)).alias("final_orders"))
    return (counts.join(shares, ["known_at", "days_ago"], "left").join(F.broadcast(runs), "known_at")
            .withColumn("estimated_orders", F.when(F.col("arrived_share") > 0, F.col("known_orders") / F.col("arrived_share")))
            .select("run_id", "known_at", "store_id", "date", "known_orders", "arrived_share", "estimated_orders",
                    "final_orders"))


def evaluated_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Resolved forecast rows joined to realised orders (absent days 0), on
    evaluable dates, with their horizon in days and weeks."""
    forecasts = resolved_runs(read_published(spark, base))
    actual, last_date = realised_series(spark, base)
    horizon = F.datediff("forecast_date", F.to_date("generated_at"))
    forecasts = (forecasts.withColumn("horizon_days", horizon)
                 .where((F.col("horizon_days") >= 1) & (F.col("forecast_date") <= F.lit(last_date))))
    a = actual.select(F.col("store_id").alias("_store"), F.col("date").alias("_date"),
                      *[F.col(t).alias(f"{t}_actual") for t in TARGETS])
    cond = forecasts["store_id"].eqNullSafe(a["_store"]) & (forecasts["forecast_date"] == a["_date"])
    joined = forecasts.join(a, cond, "left").drop("_store", "_date")
    zero = F.lit(0).cast("bigint")
    return joined.withColumns({f"{t}_actual": F.coalesce(f"{t}_actual", zero) for t in TARGETS}) \
        .withColumn("horizon_week", (F.floor((F.col("horizon_days") - 1) / 7) + 1).cast("int"))


def forecast_accuracy_by_horizon(spark: SparkSession, base: str) -> DataFrame:
    """Error of published total predictions per run and weeks ahead."""
    ev = evaluated_forecasts(spark, base)
    err = F.col("total_pred") - F.col("total_actual")
    out = ev.groupBy("run_id", "horizon_week").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.sum(F.abs(err)).alias("_abs"),
        F.sum("total_actual").alias("_act"))
    wape = F.when(F.col("_act") != 0, F.col("_abs") / F.col("_act"))
    return out.withColumn("wape", wape).select("run_id", "horizon_week", "n", "mae", "bias", "wape")


def forecast_accuracy_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Error of published predictions per store and target over all runs."""
    ev = evaluated_forecasts(spark, base)
    stacked = ev.select("store_id", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"{t}_pred").alias("pred"),
                 F.col(f"{t}_actual").alias("actual")) for t in TARGETS])).alias("e"))
    rows = stacked.where(F.col("e.pred").isNotNull())
    err = F.col("e.pred") - F.col("e.actual")
    return rows.groupBy("store_id", F.col("e.target").alias("target")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))


def forecast_revision_between_runs(spark: SparkSession, base: str) -> DataFrame:
    """Change of the total prediction of a store and date from the previous
    run that predicted it."""
    runs = resolved_runs(read_published(spark, base))
    order = Window.partitionBy(*KEY).orderBy("generated_at", "run_id")
    with_prev = runs.select("run_id", *KEY, "total_pred",
                            F.lag("run_id").over(order).alias("prev_run_id"),
                            F.lag("total_pred").over(order).alias("prev_total"))
    return (with_prev.where(F.col("prev_run_id").isNotNull())
            .select("run_id", *KEY, "prev_run_id", "prev_total", F.col("total_pred").alias("total"),
                    (F.col("total_pred") - F.col("prev_total")).alias("revision")))


def merge_forecast_run(existing: DataFrame, new_run: DataFrame) -> DataFrame:
    """Merge a new forecast run into the published table by (store_id,
    forecast_date): the newest generated_at wins, then the larger run_id.
    Merging the same run twice gives the same table."""
    cols = list(PUBLISHED_COLUMNS)
    return latest_rows(existing.select(*cols).unionByName(new_run.select(*cols)))


def forecast_reconciled_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Newest store forecasts, scaled so that the stores of a day add up to the
    company-wide forecast (the rows without a store).

    Each value is scaled and rounded down; the stores with the largest remainders
    get one more each until the sum is right, smaller store_id first.  Days without a
    company-wide value, or whose stores add up to nothing, stay as published.
    """
    rows = latest_rows(read_published(spark, base))
    whole = rows.where(F.col("store_id").isNull()).select(
        "forecast_date", *[F.col(f"{t}_pred").alias(f"{t}_whole") for t in TARGETS])
    rows = rows.where(F.col("store_id").isNotNull()).join(whole, "forecast_date", "left")
    day = Window.partitionBy("forecast_date")
    exact = "decimal(38,0)"
    for t in TARGETS:
        value, total, parts = F.col(f"{t}_pred"), F.col(f"{t}_whole"), F.col("_parts")
        scales = value.isNotNull() & total.isNotNull() & (parts > 0)
        rows = rows.withColumn("_parts", F.sum(value).over(day))
        product = value.cast("decimal(19,0)") * total.cast("decimal(19,0)")
        rows = rows.withColumn("_left", F.when(scales, F.pmod(product, parts.cast(exact))).cast(exact))
        rows = rows.withColumn("_down", F.when(scales, ((product - F.col("_left")) / parts).cast("long")))
        place = F.row_number().over(day.orderBy(F.col("_left").desc_nulls_last(), "store_id"))
        rows = rows.withColumn("_place", place).withColumn("_missing", total - F.sum("_down").over(day))
        more = (F.col("_place") <= F.col("_missing")).cast("long")
        rows = rows.withColumn(f"{t}_pred", F.when(scales, F.col("_down") + more).otherwise(value))
    return rows.select("store_id", "forecast_date", *[f"{t}_pred" for t in TARGETS])
