"""The share of documents that models never learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents are dealt into four folds by the CRC-32 of their id as text; this fold is for measuring only.
FOLDS, HELD_OUT_FOLD = 4, 2


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the held-out fold (false for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def bounded_sample(rows: DataFrame, size: int, seed: int = 11) -> DataFrame:
    """At most ``size`` rows, picked by a hash of ``doc_id``: the same rows on every run."""
    return rows.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(size)
