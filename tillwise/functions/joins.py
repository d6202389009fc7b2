"""Join helpers that keep the physical plan safe at scale.

* :func:`broadcast_if_small` broadcasts a side only after counting it; above
  the limit the side is joined with Spark's regular shuffle strategies.
* :func:`skew_safe_join` joins many fact rows to one-row-per-key entity
  profiles when a few keys (the walk-in account, say) hold a large share of
  the rows: the hot keys go through a broadcast hash join, the rest through a
  shuffle join, so no single reducer receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Master tables (products, stores) are bounded; anything above this is shuffled.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check runs a count over ``df`` (reading at most ``max_rows + 1`` rows),
    so call it on dimension tables, not on fact rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def skew_safe_join(
    facts: DataFrame,
    profile: DataFrame,
    key: str,
    key_counts: DataFrame,
    how: str = "left",
    hot_share: float = 0.001,
) -> DataFrame:
    """Join ``facts`` to ``profile`` (one row per ``key``) splitting hot keys.

    ``key_counts`` holds ``key`` and ``rows`` (fact rows per key), normally a
    by-product of building ``profile``. Keys holding at least ``hot_share`` of
    all fact rows are hot; there are at most ``1 / hot_share`` of them, so
    their profile rows are a bounded broadcast. Hot fact rows are joined
    map-side against that broadcast; the remaining rows go through a regular
    shuffle join, where every key holds under ``hot_share`` of the rows. Rows
    without a key match nothing and are not joined at all.
    """
    if how not in ("left", "inner"):
        raise ValueError("skew_safe_join supports 'left' and 'inner' joins")
    total = key_counts.agg(F.sum("rows").alias("_total"))
    hot_keys = (
        key_counts.filter(F.col(key).isNotNull())
        .crossJoin(F.broadcast(total))
        .filter(F.col("rows") >= F.col("_total") * F.lit(hot_share))
        .select(key)
    )
    hot_profile = profile.join(F.broadcast(hot_keys), key, "left_semi")
    keyed = facts.filter(F.col(key).isNotNull())
    hot_rows = keyed.join(F.broadcast(hot_keys), key, "left_semi")
    cold_rows = keyed.join(F.broadcast(hot_keys), key, "left_anti")
    out_cols = facts.columns + [c for c in profile.columns if c != key]
    hot = hot_rows.join(F.broadcast(hot_profile), key, how)
    cold = cold_rows.join(profile, key, how)
    joined = hot.select(out_cols).unionByName(cold.select(out_cols))
    if how == "inner":
        return joined
    attributes = [F.lit(None).cast(f.dataType).alias(f.name) for f in profile.schema if f.name != key]
    return joined.unionByName(facts.filter(F.col(key).isNull()).select("*", *attributes))
