"""Forecast jobs: fit one forest per target on a series' feature table, score
its history and horizon, and report holdout error and ensemble intervals.

A :class:`ForecastFit` holds the feature table (with the holdout split,
materialised once in the shared checkpoint folder) and the fitted models, so
the forecast and every evaluation output of a run share one set of models.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast import TARGETS
from demandcast.operators import forest as rf
from demandcast.operators.features import (
    MA_COLUMNS, daily_horizon_features, last_dates, weekly_horizon_features)
from demandcast.operators.split import with_holdout
from demandcast.session import checkpoint_root, cut_lineage, small_enough_to_broadcast

PRED_COLUMNS = tuple(f"{t}_pred" for t in TARGETS)
# Session setting: least number of partitions that hold the training rows.  Trees
# draw their samples per partition, so the models depend on this number and on
# nothing else of the cluster.
TRAINING_PARTITIONS = "spark.demandcast.trainingPartitions"
DEFAULT_TRAINING_PARTITIONS = 4
# More training rows than this for each partition get more partitions.  At every tree
# level a task reads about 1.5 kB for each of its rows: what each of 100 trees drew.
# Each partition also shuffles about 60 MB of tree statistics for each forest.
ROWS_A_PARTITION = 150_000


def run_timestamp(generated_at: _dt.datetime | None = None) -> _dt.datetime:
    """The one generation time of a run (taken once, injectable)."""
    return generated_at or _dt.datetime.now().replace(microsecond=0)


def training_partitions(train: DataFrame) -> int:
    """Partitions of the training rows, by their number and the session's setting."""
    least = int(train.sparkSession.conf.get(TRAINING_PARTITIONS, str(DEFAULT_TRAINING_PARTITIONS)))
    return max(least, -(-train.count() // ROWS_A_PARTITION))


def store_level_col(target: str) -> str:
    return f"{target}_store_level"


@dataclass
class ForecastFit:
    """A fitted forecast: feature table with split, and one model per target."""

    table: DataFrame
    models: dict
    features_for: Callable[[str], list[str]]
    keys: list[str] = field(default_factory=list)
    store_levels: DataFrame | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``<t>_raw`` (unrounded) and ``<t>_pred`` (rounded) columns."""
        if self.store_levels is not None:
            levels = self.store_levels
            if small_enough_to_broadcast(levels):
                levels = F.broadcast(levels)
            df = df.join(levels, list(self.keys), "left")
        scored = rf.predict(df, self.models, self.features_for)
        if self.store_levels is not None:
            # A series whose training labels are all equal predicts that value.
            scored = scored.withColumns({
                f"{t}_raw": F.when(F.col(f"{t}_min") == F.col(f"{t}_max"), F.col(f"{t}_min"))
                .otherwise(F.col(f"{t}_raw")) for t in self.models})
        return scored.withColumns({f"{t}_pred": rf.rounded(F.col(f"{t}_raw")) for t in self.models})

    def holdout_rows(self) -> DataFrame:
        return self.table.where(F.col("is_holdout"))


def pooled_features(base: Callable[[str], list[str]]) -> Callable[[str], list[str]]:
    """Features of a model pooled over many series: the base features plus the
    series' own mean training label, so a series is scored from its own rows."""
    return lambda t: [*base(t), store_level_col(t)]


def fit_series(table: DataFrame, features_for: Callable[[str], list[str]],
               keys: Sequence[str] = (), params: dict | None = None,
               targets: Sequence[str] = TARGETS) -> ForecastFit:
    """Split ``table`` per series, materialise it, and fit one forest per target.

    With ``keys``, one model per target is pooled over all series, with each
    series' mean training label as an extra feature.
    """
    keys = list(keys)
    checkpoint_root(table.sparkSession)
    split = cut_lineage(with_holdout(table, keys))
    train = split.where(~F.col("is_holdout"))
    partitions = training_partitions(train)
    levels = None
    feats = features_for
    if keys:
        stats = []
        for t in targets:
            label = F.col(t).cast("double")
            known = F.when(~F.col("is_holdout"), label)
            # A series without training rows has no level; if it never had a
            # count of the target either, it predicts 0.
            none = F.when(F.max(label) == 0, F.lit(0.0))
            stats += [F.avg(known).alias(store_level_col(t)),
                      F.coalesce(F.min(known), none).alias(f"{t}_min"),
                      F.coalesce(F.max(known), none).alias(f"{t}_max")]
        levels = cut_lineage(split.groupBy(*keys).agg(*stats))
        feats = pooled_features(features_for)
        b = levels if not small_enough_to_broadcast(levels) else F.broadcast(levels)
        train = train.join(b.select(*keys, *[store_level_col(t) for t in targets]), keys, "left")
    # Last of all, so that neither the join nor the cluster changes which rows
    # share a partition, or their order.
    train = train.repartition(partitions, *keys, "date").sortWithinPartitions(*keys, "date")
    models = rf.fit_forests(train, targets, feats, params)
    return ForecastFit(split, models, feats, keys, levels)


def history_and_future(fit: ForecastFit, future: DataFrame) -> DataFrame:
    """Fitted history plus horizon rows, one prediction column per target.

    Both sets of rows carry the same feature columns, so they are scored in
    one pass over the models.
    """
    keys = fit.keys
    features = sorted({c for t in fit.models for c in fit.features_for(t)}
                      - {store_level_col(t) for t in fit.models})
    rows = fit.table.select(*keys, "date", *features).unionByName(
        future.select(*keys, "date", *features))
    return fit.score(rows).select(*keys, "date", *PRED_COLUMNS)


def with_generated_at(df: DataFrame, generated_at: _dt.datetime, ntz: bool = False) -> DataFrame:
    ts = F.lit(generated_at)
    return df.withColumn("generated_at", ts.cast("timestamp_ntz") if ntz else ts.cast("timestamp"))


def daily_future(fit: ForecastFit, series: DataFrame, holidays: DataFrame,
                 months: int = 6, future_fill: str = "zero") -> DataFrame:
    rows = daily_horizon_features(last_dates(series, fit.keys), holidays, months)
    return _fill_future(fit, rows, future_fill)


def weekly_future(fit: ForecastFit, series: DataFrame, holidays: DataFrame,
                  weeks: int = 26, future_fill: str = "zero") -> DataFrame:
    rows = weekly_horizon_features(last_dates(series, fit.keys), holidays, weeks)
    return _fill_future(fit, rows, future_fill)


def _fill_future(fit: ForecastFit, rows: DataFrame, future_fill: str) -> DataFrame:
    """Future averages: ``"zero"`` feeds 0 (the averages of unobserved days);
    ``"last"`` carries each series' last observed averages forward."""
    if future_fill == "zero":
        return rows
    if future_fill != "last":
        raise ValueError(f"unknown future_fill: {future_fill}")
    keys = list(fit.keys) or ["_series"]
    table, rows = fit.table, rows.drop(*MA_COLUMNS)
    if not fit.keys:
        table, rows = table.withColumn("_series", F.lit(0)), rows.withColumn("_series", F.lit(0))
    latest = table.groupBy(*keys).agg(F.max_by(F.struct(*MA_COLUMNS), F.col("date")).alias("_last"))
    joined = rows.join(latest, keys, "left")
    filled = joined.withColumns({c: F.coalesce(F.col(f"_last.{c}"), F.lit(0.0)) for c in MA_COLUMNS})
    return filled.drop("_last", "_series")


def holdout_tree_predictions(fit: ForecastFit) -> DataFrame:
    """(target, keys, date, holdout_rank, actual, tree_preds) for held-out rows."""
    rows = fit.holdout_rows()
    if fit.store_levels is not None:
        rows = rows.join(fit.store_levels, fit.keys, "left")

    parts = []
    for target, model in fit.models.items():
        scored = rf.tree_predictions(rows, target, model, fit.features_for(target),
                                     row_key=[*fit.keys, "date"])
        parts.append(scored.select(
            F.lit(target).alias("target"), *fit.keys, "date", "holdout_rank",
            F.col(target).cast("double").alias("actual"), "tree_preds"))
    return reduce(DataFrame.unionByName, parts)


def holdout_report(fit: ForecastFit) -> DataFrame:
    """Prediction (tree mean, unrounded), ensemble interval and actual value
    of every held-out row, per target."""
    trees = holdout_tree_predictions(fit)
    return trees.select(
        "target", *fit.keys, "date", "holdout_rank",
        rf.array_mean(F.col("tree_preds")).alias("prediction"),
        rf.array_percentile(F.col("tree_preds"), rf.INTERVAL_LOWER_Q).alias("lower"),
        rf.array_percentile(F.col("tree_preds"), rf.INTERVAL_UPPER_Q).alias("upper"),
        "actual")


def holdout_predictions(fit: ForecastFit) -> DataFrame:
    """Unrounded forest prediction and filled label of every held-out row."""
    scored = fit.score(fit.holdout_rows())
    parts = [scored.select(F.lit(t).alias("target"), *fit.keys, "date",
                           F.col(f"{t}_raw").alias("prediction"),
                           F.col(t).cast("double").alias("label"))
             for t in fit.models]
    return reduce(DataFrame.unionByName, parts)


def training_means(fit: ForecastFit) -> DataFrame:
    """Mean training label per target (the baseline predictor)."""
    train = fit.table.where(~F.col("is_holdout"))
    return train.agg(*[F.avg(F.col(t).cast("double")).alias(t) for t in fit.models])

