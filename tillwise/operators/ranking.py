"""Exact global ordering at scale: positions, tiles, average ranks and quantiles.

A window ordered over the whole table (`Window.orderBy(x)`) moves every row into one
task. Here the table is range-partitioned on the sort key instead, each partition
numbers its own rows, and partition offsets (one small number per partition) are
added back. The partitioned table is checkpointed so that the range boundaries and
row numbers stay fixed even if a lost executor forces recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import maybe_broadcast
from tillwise.session import checkpoint_root, saved

PART = "_rk_part"
LOCAL = "_rk_local"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_prefix(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    out: str = "_before",
    weight: str | None = None,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add `out`: total weight of the rows that sort strictly before each row.

    `order_cols` must order rows uniquely (add an id as the last key). Without `weight`
    every row weighs 1, so `out` is the 0-based position. Returns the frame and the
    total weight. Only one number per partition reaches the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.repartitionByRange(_partitions(df, num_partitions), *order_cols).sortWithinPartitions(*order_cols)
    ranged = ranged.withColumn(PART, F.spark_partition_id())
    if weight is None:
        # Row number inside the partition: the generated id carries the partition in its upper bits.
        ranged = ranged.withColumn(
            LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(PART).cast("long"), 33)
        )
        w_col = F.lit(1).cast("long")
    else:
        w_col = F.col(weight)
    ranged = saved(ranged)
    if weight is not None:
        within = Window.partitionBy(PART).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
        ranged = ranged.withColumn(LOCAL, F.coalesce(F.sum(w_col).over(within), F.lit(0)))
    totals = ranged.groupBy(PART).agg(F.sum(w_col).alias("_t")).collect()
    running, rows = 0, []
    for r in sorted(totals, key=lambda r: r[PART]):
        rows.append((r[PART], running))
        running += r["_t"] or 0
    integral = all(isinstance(o, int) for _, o in rows)
    rows = rows if integral else [(p, float(o)) for p, o in rows]
    offsets = spark.createDataFrame(rows or [(0, 0)], f"{PART} int, _off {'long' if integral else 'double'}")
    result = ranged.join(F.broadcast(offsets), PART, "left").withColumn(
        out, F.coalesce(F.col("_off"), F.lit(0)) + F.col(LOCAL)
    )
    return result.drop(PART, LOCAL, "_off"), running


def tile_of_position(pos: Column, n: int, buckets: int) -> Column:
    """Tile 1..buckets of a 0-based position among n rows; sizes differ by at most one, larger first."""
    q, r = divmod(n, buckets)
    big = r * (q + 1)
    first = (pos / F.lit(q + 1)).cast("long") + 1
    if q == 0:
        return first.cast("int")
    rest = F.lit(r) + ((pos - F.lit(big)) / F.lit(q)).cast("long") + 1
    return F.when(pos < big, first).otherwise(rest).cast("int")


def with_tiles(
    df: DataFrame, value: str, tiebreak: Sequence[str | Column], buckets: int, out: str
) -> tuple[DataFrame, int]:
    """Cut rows sorted by (value, tiebreak...) into `buckets` consecutive tiles numbered from 1."""
    positioned, n = ordered_prefix(df, [value, *tiebreak], out="_tile_pos")
    return positioned.withColumn(out, tile_of_position(F.col("_tile_pos"), n, buckets)).drop("_tile_pos"), n


def tile_of_group_position(pos: Column, n: Column, buckets: int) -> Column:
    """`tile_of_position` with the group size as a column: tile 1..buckets of a 0-based
    position among the n rows of its group."""
    b = F.lit(buckets)
    q = F.floor(n / b).cast("long")
    r = (n - q * b).cast("long")
    big = r * (q + 1)
    first = F.floor(pos / (q + 1)).cast("long") + 1
    rest = r + F.floor(F.try_divide(pos - big, q)).cast("long") + 1
    return F.when(pos < big, first).otherwise(rest).cast("int")


def with_group_tiles(
    df: DataFrame, groups: Sequence[str], value: str, tiebreak: Sequence[str | Column], buckets: int, out: str
) -> DataFrame:
    """Cut each group's rows, sorted by (value, tiebreak...), into `buckets` tiles numbered from 1.

    One global order on (groups, value, tiebreak); a group's tile positions are its global
    positions minus the group's first position. The per-group start and size table has one
    row per group and is joined back after a size check.
    """
    keys = list(groups)
    positioned, _ = ordered_prefix(df, [*keys, value, *tiebreak], out="_tile_pos")
    spans = positioned.groupBy(*keys).agg(F.min("_tile_pos").alias("_g_start"), F.count(F.lit(1)).alias("_g_n"))
    joined = positioned.join(maybe_broadcast(spans), keys)
    tile = tile_of_group_position(F.col("_tile_pos") - F.col("_g_start"), F.col("_g_n"), buckets)
    return joined.withColumn(out, tile).drop("_tile_pos", "_g_start", "_g_n")


def with_many_tiles(
    df: DataFrame,
    measures: dict[str, str],
    keys: Sequence[str],
    tiebreak: Sequence[str],
    buckets: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Tiles of several measures at once: `measures` maps each output column to the measure
    it tiles; rows sort by (measure, tiebreak...) within each group of `groups`.

    The measures are stacked into one narrow table of (keys, measure index, value) and
    ordered in a single global sort, instead of one sort per measure; the tiles are then
    gathered back per row by `keys` (unique per row) and joined on. Values are compared as
    doubles, exact for integer measures below 2**53.
    """
    needed = list(dict.fromkeys([*keys, *groups, *tiebreak]))
    parts = [
        df.select(*needed, F.lit(i).alias("_m"), F.col(value).cast("double").alias("_v"))
        for i, value in enumerate(measures.values())
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    tiled = with_group_tiles(stacked, [*groups, "_m"], "_v", tiebreak, buckets, "_t")
    wide = tiled.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_m") == i, F.col("_t"))).alias(out) for i, out in enumerate(measures)]
    )
    return df.join(wide, list(keys))


def value_ranks(df: DataFrame, value: str, out: str) -> DataFrame:
    """One row per distinct non-null value of `value`: its average rank (ties share the mean rank)
    and the size of its tie group (`_ties`)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    prefixed, _ = ordered_prefix(counts, [value], out="_below", weight="_ties")
    return prefixed.select(
        value, "_ties", (F.col("_below") + (F.col("_ties") + F.lit(1.0)) / F.lit(2.0)).alias(out)
    )


def with_average_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Attach the average rank of `value` to every row (rank 1 = smallest)."""
    ranks = value_ranks(df, value, out).drop("_ties")
    return df.join(ranks, value, "left")


def group_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact quantiles of `value` per group with linear interpolation (position 1 + p(n-1)).

    Nulls are ignored. Works from (group, value) counts laid out in one global order, so a
    group with very many rows is spread over many tasks rather than buffered in one.
    """
    keys = list(group_cols)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    prefixed, total = ordered_prefix(counts, [*keys, value], out="_b", weight="_c")
    if keys:
        spans = prefixed.groupBy(*keys).agg(F.min("_b").alias("_start"), F.sum("_c").alias("_n"))
        runs = prefixed.join(spans, keys)
    else:
        runs = prefixed.withColumn("_start", F.lit(0.0)).withColumn("_n", F.lit(float(total)))
    aggs = []
    start = F.col("_b") - F.col("_start")
    for p, name in zip(probs, names):
        h = (F.col("_n") - F.lit(1.0)) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.ceil(h)
        covers_lo = (start <= lo) & (lo < start + F.col("_c"))
        covers_hi = (start <= hi) & (hi < start + F.col("_c"))
        runs = runs.withColumn(f"_lo_{name}", F.when(covers_lo, F.col(value))).withColumn(
            f"_hi_{name}", F.when(covers_hi, F.col(value))
        ).withColumn(f"_fr_{name}", h - lo)
        aggs += [
            F.max(f"_lo_{name}").alias(f"_lo_{name}"),
            F.max(f"_hi_{name}").alias(f"_hi_{name}"),
            F.max(f"_fr_{name}").alias(f"_fr_{name}"),
        ]
    picked = runs.groupBy(*keys).agg(*aggs)
    return picked.select(
        *keys,
        *[
            (F.col(f"_lo_{n}") + F.col(f"_fr_{n}") * (F.col(f"_hi_{n}") - F.col(f"_lo_{n}"))).alias(n)
            for n in names
        ],
    )


def quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of a column over the whole table (linear interpolation), as numbers."""
    names = [f"q{i}" for i in range(len(probs))]
    row = group_quantiles(df, [], value, probs, names).collect()
    if not row:
        return [None] * len(probs)
    return [row[0][n] for n in names]
