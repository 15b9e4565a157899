"""Ordered, per-unit sequence operators that stay balanced when one unit is huge.

A plain ``Window.partitionBy(unit)`` puts every row of a unit into one task.
One reporting unit (an umbrella of minor fields) can hold a large share of all
returns, so these operators never window over a whole unit:

* ``positions_within`` ranks rows inside each key with a range-partitioned
  sort: a hot key spreads over many partitions, each numbers its rows locally,
  and a small table of per-partition counts gives every partition its offset.
* ``positions_by_size`` numbers ordinary keys whole inside one task and cuts
  large ones, so that rows are shuffled once and not sampled first.
* ``running_sums`` and ``breach_runs`` cut each key's ordered axis into blocks
  of ``block_rows`` positions, scan inside each (key, block) with a window,
  and add the totals of earlier blocks from a small per-block table.
"""

from __future__ import annotations

from typing import Optional, Sequence, Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodassure.operators.sizing import broadcast_if_small
from prodassure.sources.workspace import new_run_folder, write_and_read

# Positions per scan block; a key longer than this is scanned by several tasks.
BLOCK_ROWS = 1 << 16
# Rows up to which one task numbers a whole key.
WHOLE_KEY_ROWS = 1_000_000


def positions_within(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    out: str = "t_month",
    num_partitions: Optional[int] = None,
    path: Optional[str] = None,
    keep: Optional[Sequence[str]] = None,
) -> DataFrame:
    """Add ``out``: the zero-based position of each row within its ``key`` in ``order``.

    ``order`` must be a total order up to rows that are identical, so the
    result does not depend on partitioning. The sorted rows are written to
    ``path`` (a fresh run folder by default) before the offsets are joined,
    which fixes the partition-local sequence numbers. Only ``key`` and the
    columns ``keep`` (all by default) are written; others are shuffled only
    where ``order`` needs them.
    """
    spark = df.sparkSession
    ordering = [F.col(key).asc(), *order]
    # Without a fixed count, adaptive execution sizes the range partitions; coalescing keeps
    # them contiguous, so partition ids still follow the order.
    ranged = df.repartitionByRange(num_partitions, *ordering) if num_partitions else df.repartitionByRange(*ordering)
    columns = ["*"] if keep is None else [key, *keep]
    numbered = ranged.sortWithinPartitions(*ordering).select(
        *columns, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq")
    )
    folder = path or new_run_folder(spark, "positions")
    numbered = write_and_read(numbered, f"{folder}/rows")
    stats = numbered.groupBy(key, "_part").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        key, "_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    stats = broadcast_if_small(write_and_read(stats, f"{folder}/offsets"))
    return (
        numbered.join(stats, [key, "_part"])
        .withColumn(out, (F.col("_before") + F.col("_seq") - F.col("_first")).cast("long"))
        .drop("_part", "_seq", "_first", "_before")
    )


def positions_by_size(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    cut: Column,
    out: str,
    path: str,
    keep: Optional[Sequence[str]] = None,
    whole_key_rows: int = WHOLE_KEY_ROWS,
    sizes: Optional[DataFrame] = None,
) -> DataFrame:
    """The positions of ``positions_within``, from one shuffle of the rows; they are written to ``path``.

    A key of at most ``whole_key_rows`` rows is numbered whole by one task. A
    larger one is cut at every value of ``cut``, a number that is never null
    and never falls along ``order``; its parts are numbered side by side and
    get their offsets from a small table. Large keys are few: there is at most
    one for every ``whole_key_rows`` rows. ``sizes`` (``key``, count) may give
    the rows of each key where there is a cheaper way to count them; it decides
    only how the work is split.
    """
    sizes = df.groupBy(key).count() if sizes is None else sizes
    large = [row[key] for row in sizes.where(F.col("count") > whole_key_rows).dropna().collect()]
    columns = df.columns if keep is None else [key, *keep]
    part = F.when(F.col(key).isin(large), cut) if large else F.lit(None).cast("long")
    # Sorting by the hash first compares numbers, not names with equal beginnings.
    within = Window.partitionBy(F.xxhash64(key, "_cut"), key, "_cut").orderBy(*order)
    numbered = df.withColumn("_cut", part.cast("long")).select(
        *columns, "_cut", (F.row_number().over(within) - 1).cast("long").alias(out))
    if not large:
        return write_and_read(numbered.drop("_cut"), f"{path}/rows")
    numbered = write_and_read(numbered, f"{path}/rows")
    parts = numbered.where("_cut is not null").groupBy(key, "_cut").count()
    earlier = Window.partitionBy(key).orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    parts = write_and_read(parts.select(key, "_cut", F.sum("count").over(earlier).alias("_before")), f"{path}/offsets")
    return (
        numbered.join(broadcast_if_small(parts), ["_cut", key], "left")
        .withColumn(out, F.col(out) + F.coalesce("_before", F.lit(0)))
        .select(*columns, out)
    )


Keys = Union[str, Sequence[str]]


def _keys(key: Keys) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _block(order_col: str, block_rows: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_rows)).cast("long")


def blocked_scan(
    df: DataFrame,
    key: Keys,
    order_col: str,
    sums: dict[str, Column],
    run: Optional[tuple[Column, Column]] = None,
    run_col: str = "run_length",
    seq_col: str = "breach_seq",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Running sums and, optionally, consecutive-run lengths in one blocked scan.

    ``sums``: output name -> value; nulls are skipped and a running sum is
    null until its first non-null value. ``run``: (flag, present). Rows that
    are not present neither extend nor break a run; for a present flagged row
    ``run_col`` is one more than the run at the previous present row, else 0.
    ``seq_col`` counts flagged present rows so far (inclusive).

    With B the running count of flagged rows, a flagged row's run is B minus
    B at the last present unflagged row before it, a running maximum of B over
    those rows; sums and maxima both compose block by block, so each block
    needs only the totals of the blocks before it. Totals are taken for keys
    of more than one block alone: few rows for many positions, so they travel
    with the tasks and the rows are shuffled once.
    """
    names = list(sums)
    key = _keys(key)
    d = df.withColumn("_blk", _block(order_col, block_rows))
    for i, name in enumerate(names):
        d = d.withColumn(f"_v{i}", sums[name])
    if run is not None:
        flag, present = run
        d = d.withColumn("_f", F.coalesce(flag & present, F.lit(False))).withColumn(
            "_nb", F.coalesce(present & ~flag, F.lit(False))
        )
    upto = (
        Window.partitionBy(*key, "_blk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = [F.sum(f"_v{i}").over(upto).alias(f"_l{i}") for i in range(len(names))]
    if run is not None:
        local.append(F.sum(F.col("_f").cast("long")).over(upto).alias("_b"))

    def scanned(rows: DataFrame) -> DataFrame:
        rows = rows.select("*", *local)
        return rows if run is None else rows.withColumn("_m", F.max(F.when(F.col("_nb"), F.col("_b"))).over(upto))

    long_keys = d.where(F.col("_blk") > 0).select(*key).distinct()
    of_long_keys = scanned(d.join(F.broadcast(long_keys), key, "left_semi"))
    d = scanned(d)
    block_aggs = [F.sum(f"_v{i}").alias(f"_t{i}") for i in range(len(names))]
    if run is not None:
        block_aggs += [
            F.sum(F.col("_f").cast("long")).alias("_bt"),
            F.max(F.when(F.col("_nb"), F.col("_b"))).alias("_mb"),
        ]
    blocks = of_long_keys.groupBy(*key, "_blk").agg(*block_aggs)
    earlier = Window.partitionBy(*key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.sum(f"_t{i}").over(earlier).alias(f"_o{i}") for i in range(len(names))]
    if run is not None:
        blocks = blocks.withColumn("_ob", F.coalesce(F.sum("_bt").over(earlier), F.lit(0)))
        blocks = blocks.withColumn("_mg", F.col("_ob") + F.col("_mb"))
        offsets += ["_ob", F.max("_mg").over(earlier).alias("_mp")]
    blocks = blocks.select(*key, "_blk", *offsets)
    out = d.join(F.broadcast(blocks), [*key, "_blk"], "left")
    for i, name in enumerate(names):
        local_sum, offset = F.col(f"_l{i}"), F.col(f"_o{i}")
        out = out.withColumn(
            name,
            F.when(local_sum.isNull() & offset.isNull(), F.lit(None)).otherwise(
                F.coalesce(local_sum, F.lit(0)) + F.coalesce(offset, F.lit(0))
            ),
        )
    temps = ["_blk"] + [f"_{p}{i}" for p in "vlo" for i in range(len(names))]
    if run is not None:
        before = F.coalesce("_ob", F.lit(0))
        b_global = before + F.col("_b")
        last_unflagged = F.greatest(F.col("_mp"), before + F.col("_m"))
        out = out.withColumn(
            run_col,
            F.when(F.col("_f"), b_global - F.coalesce(last_unflagged, F.lit(0))).otherwise(F.lit(0)).cast("long"),
        ).withColumn(seq_col, b_global.cast("long"))
        temps += ["_f", "_nb", "_b", "_m", "_ob", "_mp"]
    return out.drop(*temps)


def running_sums(
    df: DataFrame,
    key: Keys,
    order_col: str,
    sums: dict[str, Column],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add one running sum per entry of ``sums`` along ``order_col`` within ``key``.

    Nulls are skipped; a running sum is null until its first non-null value.
    ``order_col`` must be a non-negative integer position.
    """
    return blocked_scan(df, key, order_col, sums, block_rows=block_rows)


def breach_runs(
    df: DataFrame,
    key: Keys,
    order_col: str,
    flag: Column,
    block_rows: int = BLOCK_ROWS,
    run_col: str = "run_length",
    seq_col: str = "breach_seq",
) -> DataFrame:
    """Consecutive-run length of a boolean ``flag`` along ``order_col`` within ``key``.

    ``run_col`` is 0 where the flag is false, else one more than the previous
    row's run. ``seq_col`` counts flagged rows so far (inclusive), so it numbers
    the flagged rows 1, 2, ... in order. Rows not present in ``df`` do not
    break a run: filter them out first to let a run continue across them.
    """
    return blocked_scan(df, key, order_col, {}, run=(flag, F.lit(True)), run_col=run_col, seq_col=seq_col,
                        block_rows=block_rows)
