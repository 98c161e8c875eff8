"""Status spellings: exact status maps and the canonical form of a status.

Source systems write the same status in many ways (``Entregado``,
`` ENTREGADO``, ``Entregádo``, full-width letters, ``En camino``).  The
canonical form folds them: Unicode compatibility decomposition (NFKD), combining
marks dropped, white space trimmed at both ends, inner white-space runs turned
into ``_``, upper case.

The canonical form is computed once per *distinct* spelling (a small
dictionary), in an Arrow-batched pandas UDF, and joined back to the data, so
the per-row hot path never leaves the JVM.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.session import cut_lineage, small_enough_to_broadcast

# Status texts of the status summary sheets that feed each target column
# (exact, case-sensitive match).
SUMMARY_STATUS_MAP = {"Entregado": "delivered", "Cancelado": "cancelled"}

# Status texts of the order fact table that feed each target column
# (exact, case-sensitive match).
ORDERS_STATUS_MAP = {"ENTREGADO": "delivered", "CANCELADO": "cancelled"}

# Lower-cased statuses that an order-based series keeps (untrimmed).
ORDERS_KEPT_LOWER = ("entregado", "cancelado")

_INNER_SPACE = re.compile(r"\s+")


def canonical_text(raw: str | None) -> str | None:
    """Canonical form of one status spelling; ``None`` stays ``None``."""
    if raw is None:
        return None
    decomposed = unicodedata.normalize("NFKD", raw)
    no_marks = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _INNER_SPACE.sub("_", no_marks.strip()).upper()


def _canonical_batch(raw: pd.Series) -> pd.Series:
    return raw.map(canonical_text, na_action="ignore")


def canonical_status_udf(raw) -> Column:
    """Canonical form of a string column, one Arrow batch at a time."""
    return F.pandas_udf(_canonical_batch, "string")(raw)


def spelling_lookup(*status_columns: DataFrame) -> DataFrame:
    """Dictionary (raw_status, canonical) over the distinct spellings of one or
    more single-column frames, broadcast when a count shows it is small."""
    spellings = None
    for frame in status_columns:
        one = frame.select(F.col(frame.columns[0]).alias("raw_status")).distinct()
        spellings = one if spellings is None else spellings.unionByName(one)
    # Saved, so that the size check and the join do not read the tables again.
    dictionary = cut_lineage(spellings.distinct().withColumn("canonical", canonical_status_udf("raw_status")))
    return F.broadcast(dictionary) if small_enough_to_broadcast(dictionary) else dictionary


def add_canonical(df: DataFrame, lookup: DataFrame, status_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = canonical form of ``status_col`` through ``lookup``."""
    renamed = lookup.select(F.col("raw_status").alias(f"_raw_{out_col}"),
                            F.col("canonical").alias(out_col))
    joined = df.join(renamed, df[status_col].eqNullSafe(renamed[f"_raw_{out_col}"]), "left")
    return joined.drop(f"_raw_{out_col}")


def canonicalize_aggregated(df: DataFrame, status_col: str = "status",
                            out_col: str = "canonical") -> DataFrame:
    """Canonical form for an already aggregated (small per key) frame.

    Use after a ``groupBy`` that kept the raw spelling as a key: the UDF then
    runs once per group instead of once per input row.
    """
    return df.withColumn(out_col, canonical_status_udf(F.col(status_col)))


def lower_in(col: Column, values) -> Column:
    """``lower(col)`` is one of ``values`` (no trimming, exact otherwise)."""
    return F.lower(col).isin(list(values))
