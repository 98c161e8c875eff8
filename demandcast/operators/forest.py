"""Random-forest regression with MLlib: fit, score, per-tree predictions and
ensemble intervals.

One forest per target.  Features with missing values (an average over an
all-null frame) are fed as 0.  Predictions are published rounded half to even.
The ensemble interval is the spread of the individual trees' predictions,
linearly interpolated percentiles, computed with built-in array functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Forest settings: 100 trees, seed 42, every feature considered at each split.
# Depth and bins are bounded by MLlib; they are exposed for tuning.  Node ids
# are cached between tree levels (checkpointed to the shared checkpoint folder)
# so trees are not re-sent to executors at every level.
FOREST_PARAMS = {
    "numTrees": 100,
    "seed": 42,
    "featureSubsetStrategy": "all",
    "maxDepth": 10,
    "maxBins": 64,
    "minInstancesPerNode": 1,
    "subsamplingRate": 1.0,
    "bootstrap": True,
    "maxMemoryInMB": 256,
    "cacheNodeIds": True,
    "checkpointInterval": 10,
}

INTERVAL_LOWER_Q = 0.025
INTERVAL_UPPER_Q = 0.975


def vector_col(target: str) -> str:
    return f"_features_{target}"


def assemble(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Add the feature vector of ``target``'s model; nulls are fed as 0."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_in_{target}_{c}")
              for c in features]
    with_inputs = df.select("*", *filled)
    assembler = VectorAssembler(inputCols=[f"_in_{target}_{c}" for c in features],
                                outputCol=vector_col(target))
    out = assembler.transform(with_inputs)
    return out.drop(*[f"_in_{target}_{c}" for c in features])


def fit_forest(train: DataFrame, target: str, features: Sequence[str],
               params: dict | None = None) -> RandomForestRegressionModel:
    """Fit one forest for ``target`` (label cast to double)."""
    settings = {**FOREST_PARAMS, **(params or {})}
    data = assemble(train, target, features).select(
        F.col(vector_col(target)), F.col(target).cast("double").alias("_label"))
    forest = RandomForestRegressor(featuresCol=vector_col(target), labelCol="_label",
                                   predictionCol="_prediction", **settings)
    return forest.fit(data)


def fit_forests(train: DataFrame, targets: Sequence[str],
                features_for: Callable[[str], list[str]],
                params: dict | None = None) -> dict[str, RandomForestRegressionModel]:
    """One forest per target over the same (materialised) training rows.

    The fits are independent, so they are submitted together from driver
    threads and share the cluster instead of running one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        futures = {t: pool.submit(fit_forest, train, t, features_for(t), params) for t in targets}
        return {t: futures[t].result() for t in targets}


def predict(df: DataFrame, models: dict[str, RandomForestRegressionModel],
            features_for: Callable[[str], list[str]], suffix: str = "_raw") -> DataFrame:
    """Add ``<target><suffix>``: the unrounded forest mean of each target."""
    out = df
    for target, model in models.items():
        out = assemble(out, target, features_for(target))
        scorer = model.copy().setFeaturesCol(vector_col(target)) \
            .setPredictionCol(f"{target}{suffix}")
        out = scorer.transform(out).drop(vector_col(target))
    return out


def rounded(col: Column) -> Column:
    """Round half to even and cast to an integer (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(col, 0).cast("bigint")


def leaf_values(model: RandomForestRegressionModel) -> list[tuple[int, list[float]]]:
    """(tree, leaf predictions) of every tree of the forest.

    Leaves are listed left to right, the numbering of the model's ``leafCol``
    output; the values are read from the model's printed description, which
    lists them in that order with full precision.
    """
    trees: list[tuple[int, list[float]]] = []
    for line in model.toDebugString.splitlines():
        text = line.strip()
        if text.startswith("Tree "):
            trees.append((len(trees), []))
        elif text.startswith("Predict: "):
            trees[-1][1].append(float(text[len("Predict: "):]))
    return trees


def tree_predictions(df: DataFrame, target: str, model: RandomForestRegressionModel,
                     features: Sequence[str], row_key: Sequence[str],
                     out_col: str = "tree_preds") -> DataFrame:
    """Add ``out_col``: every tree's prediction, in the forest's tree order.

    One forest transform yields each row's leaf in every tree; a table of one
    row per tree holding its leaf values (bounded by the model's size, and
    broadcast) turns leaves into predictions.  ``row_key`` must identify a row
    of ``df``.
    """
    spark = df.sparkSession
    scorer = model.copy().setFeaturesCol(vector_col(target)).setLeafCol("_leaves") \
        .setPredictionCol("_forest")
    leaves = scorer.transform(assemble(df, target, features)).select(
        *row_key, F.posexplode(vector_to_array("_leaves")).alias("_tree", "_leaf"))
    table = spark.createDataFrame(leaf_values(model), "_tree int, _values array<double>")
    joined = leaves.join(F.broadcast(table), "_tree").select(
        *row_key, "_tree", F.element_at("_values", F.col("_leaf").cast("int") + 1).alias("_value"))
    # Exactly one value per tree is gathered for each row.
    per_row = joined.groupBy(*row_key).agg(
        F.array_sort(F.collect_list(F.struct("_tree", "_value"))).alias("_pairs"))
    preds = per_row.select(*row_key, F.transform("_pairs", lambda p: p["_value"]).alias(out_col))
    return df.join(preds, list(row_key))


def array_percentile(values: Column, q: float) -> Column:
    """Linearly interpolated q-percentile of a numeric array (position
    ``(n - 1) q`` of the sorted values)."""
    s = F.array_sort(values)
    n = F.size(s)
    pos = (n - 1).cast("double") * F.lit(q)
    lo = F.floor(pos)
    frac = pos - lo
    v_lo = F.element_at(s, (lo + 1).cast("int"))
    v_hi = F.element_at(s, F.least(lo + 2, n).cast("int"))
    return v_lo + frac * (v_hi - v_lo)


def array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def forest_arrays(model: RandomForestRegressionModel) -> dict:
    """The forest as padded numpy arrays (trees x nodes): split feature,
    threshold, left and right child, leaf value; a node whose left child is
    -1 is a leaf.  Read from the model's printed description (continuous
    splits only: a row goes left when ``feature <= threshold``).

    Used to score inside tasks where a sequential recursion needs the model.
    """
    import numpy as np

    lines = [ln.strip() for ln in model.toDebugString.splitlines()]
    trees, pos = [], 0
    while pos < len(lines):
        if not lines[pos].startswith("Tree "):
            pos += 1
            continue
        nodes: list[list] = []

        def parse(i: int) -> tuple[int, int]:
            idx = len(nodes)
            text = lines[i]
            if text.startswith("Predict: "):
                nodes.append([-1, 0.0, -1, -1, float(text[len("Predict: "):])])
                return idx, i + 1
            if not text.startswith("If (feature ") or " <= " not in text:
                raise ValueError(f"unsupported split: {text}")
            feature, threshold = text[len("If (feature "):-1].split(" <= ")
            nodes.append([int(feature), float(threshold), -1, -1, 0.0])
            left, nxt = parse(i + 1)
            right, nxt = parse(nxt + 1)  # skip the "Else" line
            nodes[idx][2], nodes[idx][3] = left, right
            return idx, nxt

        _, pos = parse(pos + 1)
        trees.append(nodes)
    width = max(len(t) for t in trees)
    out = {k: np.full((len(trees), width), fill, dtype=dt) for k, fill, dt in (
        ("feature", 0, np.int32), ("threshold", 0.0, np.float64), ("left", -1, np.int32),
        ("right", -1, np.int32), ("value", 0.0, np.float64))}
    for t, nodes in enumerate(trees):
        arr = np.array(nodes, dtype=np.float64)
        out["feature"][t, :len(nodes)] = np.maximum(arr[:, 0], 0).astype(np.int32)
        out["threshold"][t, :len(nodes)] = arr[:, 1]
        out["left"][t, :len(nodes)] = arr[:, 2].astype(np.int32)
        out["right"][t, :len(nodes)] = arr[:, 3].astype(np.int32)
        out["value"][t, :len(nodes)] = arr[:, 4]
    return out


def forest_mean(arrays: dict, x) -> float:
    """Mean of the trees' predictions for one feature vector ``x``."""
    import numpy as np

    trees = np.arange(arrays["left"].shape[0])
    node = np.zeros(len(trees), dtype=np.int32)
    while True:
        left = arrays["left"][trees, node]
        inner = left >= 0
        if not inner.any():
            return float(arrays["value"][trees, node].mean())
        go_left = x[arrays["feature"][trees, node]] <= arrays["threshold"][trees, node]
        node = np.where(inner, np.where(go_left, left, arrays["right"][trees, node]), node)
