"""Order-dependent values over a whole table without moving it into one task.

A window with no partition (global row numbers, a running maximum in arrival order) would
send every row to a single task. Instead the order key is cut into contiguous blocks at
approximate quantiles (a small sample summary, like Spark's own range partitioning), each
block is processed by its own task, and what a block needs from the blocks before it (a
count or a maximum) is computed on the per-block summary, which has one row per block and
is therefore safe to broadcast.

Groups of very many rows ("hot" groups) are found with a cheap count and split off on the
scan, so that ordinary groups keep the simple one-task-per-group plan.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoweave.session import written


#: A group with more rows is hot. Its own size decides, whatever the size of the table, so what
#: one task handles stays bounded.
HOT_MIN_ROWS = 100_000


def hot_groups(rows: DataFrame, group: str = "person_id", min_rows: int | None = None) -> DataFrame:
    """The values of ``group`` with more than ``min_rows`` rows, written once.

    ``rows`` needs only the group column (a one-column scan); counts combine on the map side.
    """
    least = HOT_MIN_ROWS if min_rows is None else min_rows
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    return written(sizes.where(F.col("_n") > F.lit(int(least))).select(group))


def split_hot(rows: DataFrame, group: str = "person_id", hot: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` of ordinary groups, and rows of hot groups (None when there are none).

    The split is a semi and an anti join straight on ``rows``, so it sits on the scan, before any
    per-row work; with no hot group it costs one small aggregation.
    """
    hot = hot_groups(rows.select(group), group) if hot is None else hot
    if hot.isEmpty():
        return rows, None
    return rows.join(hot, group, "left_anti"), rows.join(hot, group, "left_semi")


def split_hot_groups(
    keyed: DataFrame, group: str, lead: str, lead_rows: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``keyed`` on its hot values of ``group``, a struct whose field ``lead`` is coarser.

    A group can only be hot if its ``lead`` value is, so the cheap, map-side-combined count
    of ``lead`` (over ``lead_rows`` if given, e.g. one column of the source table) comes
    first; usually nothing is hot and the check ends there. Only the rows of hot ``lead``
    values are then counted per whole group.
    """
    leads = hot_groups((keyed if lead_rows is None else lead_rows).select(lead), lead)
    if leads.isEmpty():
        return keyed, None
    return split_hot(keyed, group, hot_groups(keyed.join(leads, lead, "left_semi").select(group), group))


def _block_count(df: DataFrame, n_blocks: int | None) -> int:
    if n_blocks:
        return max(1, int(n_blocks))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_blocks(df: DataFrame, order_col: str, n_blocks: int | None = None) -> DataFrame:
    """``df`` with ``_blk``: contiguous ranges of ``order_col`` of roughly equal row counts."""
    n = _block_count(df, n_blocks)
    keyed = df.withColumn("_order_key", F.col(order_col).cast("double"))
    probs = [i / n for i in range(1, n)]
    bounds = keyed.approxQuantile("_order_key", probs, 1.0 / (4 * n)) if probs else []
    splits = [float("-inf")] + sorted(set(b for b in bounds if b is not None)) + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_order_key", outputCol="_blk", handleInvalid="keep")
    return bucketizer.transform(keyed).drop("_order_key")


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, n_blocks: int | None = None
) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` among rows earlier in ``order_col``.

    NULL values are ignored; the first row (and rows with no earlier value) get NULL.
    """
    b = with_blocks(df, order_col, n_blocks)
    per_block = b.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("_blk", F.max("_bmax").over(before).alias("_carry"))
    inner = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        b.join(F.broadcast(carry), "_blk", "left")
        .withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(inner)))
        .drop("_blk", "_carry")
    )


def global_position(df: DataFrame, order_col: str, out_col: str = "position", n_blocks: int | None = None) -> DataFrame:
    """Adds the 1-based position of each row in ascending ``order_col`` (ties by arrival)."""
    b = with_blocks(df, order_col, n_blocks)
    per_block = b.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("_blk").orderBy(order_col)
    return (
        b.join(F.broadcast(offsets), "_blk", "left")
        .withColumn(out_col, (F.col("_offset") + F.row_number().over(inner)).cast("bigint"))
        .drop("_blk", "_offset")
    )


def numbered_within(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    number_col: str = "row_number",
    size_col: str | None = None,
    lead_rows: DataFrame | None = None,
) -> DataFrame:
    """Adds ``number_col``: 1, 2, ... within each group in ascending ``order_col`` (and the
    group's row count as ``size_col``).

    Ordinary groups use a window partitioned by the group. A hot group (see :func:`hot_groups`)
    is instead cut into contiguous ranges of ``order_col``: each range is numbered on its own task and shifted
    by the counts of the ranges before it, taken from a table of one row per (group, range).
    ``lead_rows`` may give a cheaper frame holding the first group column for the check.
    """
    keyed = df.withColumn("_g", F.struct(*[F.col(c) for c in group_cols]))
    cold, hot = split_hot_groups(keyed, "_g", group_cols[0], lead_rows)
    w = Window.partitionBy("_g").orderBy(order_col)
    cold = cold.withColumn(number_col, F.row_number().over(w))
    if size_col:
        cold = cold.withColumn(size_col, F.count(F.lit(1)).over(Window.partitionBy("_g")).cast("int"))
    if hot is None:
        return cold.drop("_g")
    blocks = with_blocks(hot, order_col)
    per_block = blocks.groupBy("_g", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "_g",
        "_blk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy("_g")).cast("int").alias("_size"),
    )
    inner = Window.partitionBy("_g", "_blk").orderBy(order_col)
    numbered = blocks.join(offsets, ["_g", "_blk"]).withColumn(
        number_col, (F.col("_offset") + F.row_number().over(inner)).cast("int")
    )
    if size_col:
        numbered = numbered.withColumn(size_col, F.col("_size"))
    numbered = numbered.drop("_blk", "_offset", "_size")
    return cold.unionByName(numbered).drop("_g")
