"""Positions of rows inside large ordered groups, computed without one task per group.

A window partitioned by machine sorts a machine's entire history in a single
task.  ``position_in_group`` gets the same ``row_number`` in two bounded
steps: row counts per (group, time bucket) give every bucket its offset (a
small aggregate plus a window over buckets), and ``row_number`` inside each
bucket adds the local position.  Everything that needs "the previous row" or
"runs of consecutive rows" then joins on positions instead of using ``lag``
over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_LAST_BUCKET = 9_223_372_036_854_775_807  # rows without a time sort after every bucket

BLOCK = "_block"
BLOCK_SECONDS = 6 * 3600    # runs of readings are found within blocks of this length, then joined


def null_safe_keys(keys: Sequence[str]) -> list[Column]:
    """Non-null stand-ins for possibly NULL string keys: (value or '', is NULL) per key."""
    out = []
    for k in keys:
        out.append(F.coalesce(F.col(k), F.lit("")).alias(f"_k_{k}"))
        out.append(F.col(k).isNull().alias(f"_n_{k}"))
    return out


def key_names(keys: Sequence[str]) -> list[str]:
    return [n for k in keys for n in (f"_k_{k}", f"_n_{k}")]


def split_hot(df: DataFrame, keys: Sequence[str], time_col: str, bucket_seconds: int = 3600,
              hot_rows: int = 1 << 22, sizes: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tags rows of groups holding more than ``hot_rows`` rows.

    ``sizes`` may give, per group (the ``keys`` columns plus ``count``), an
    upper bound on its rows, such as raw row counts that need no parsing;
    without it the rows of ``df`` are counted.  Returns (rows with null-safe
    keys, ``_bk`` and ``_hot``; row counts per (group, time bucket) of hot
    groups; the hot groups).  The hot list has at most rows / ``hot_rows``
    entries, a bound that makes broadcasting it safe.
    """
    micros = bucket_seconds * 1_000_000
    keyed = df.select(
        "*", *null_safe_keys(keys),
        F.coalesce(F.floor(F.unix_micros(F.col(time_col)) / F.lit(micros)), F.lit(_LAST_BUCKET)).alias("_bk"),
    )
    group = key_names(keys)
    # Group sizes need only the key columns, so this pass skips the time parsing.
    counted = df.groupBy(*null_safe_keys(keys)).count() if sizes is None else (
        sizes.groupBy(*null_safe_keys(keys)).agg(F.sum("count").alias("count")))
    hot = counted.where(F.col("count") > hot_rows).select(*group, F.lit(True).alias("_hot"))
    # Bucket counts only for hot groups; empty (and skipped at run time) when none is hot.
    counts = keyed.join(F.broadcast(hot), on=group, how="left_semi").groupBy(*group, "_bk").count()
    return keyed.join(F.broadcast(hot), on=group, how="left"), counts, hot


def hot_positions(hot_rows_df: DataFrame, counts: DataFrame, hot: DataFrame, keys: Sequence[str],
                  order: Sequence[Column], position: str) -> DataFrame:
    """Positions inside hot groups: bucket offsets from the counts plus ``row_number`` per bucket."""
    group = key_names(keys)
    bucketed = group + ["_bk"]
    earlier = Window.partitionBy(*group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *bucketed, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    local = Window.partitionBy(*bucketed).orderBy(*order)
    return (
        hot_rows_df.join(offsets, on=bucketed, how="inner")
        .withColumn(position, F.col("_start") + F.row_number().over(local) - 1)
        .drop("_start")
    )


def position_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], time_col: str,
                      position: str = "_idx", bucket_seconds: int = 3600,
                      hot_rows: int = 1 << 22, sizes: DataFrame | None = None) -> DataFrame:
    """Adds ``position`` (0-based) of each row within its ``keys`` group in ``order``.

    ``order`` must start with ``time_col`` ascending (NULL last), so that time
    buckets are contiguous ranges of the order.  Groups of at most ``hot_rows``
    rows are numbered by one ``row_number`` window per group; hot groups by
    ``hot_positions``.  Also adds the null-safe key columns ``key_names(keys)``.
    """
    tagged, counts, hot = split_hot(df, keys, time_col, bucket_seconds, hot_rows, sizes)
    group = key_names(keys)
    whole = Window.partitionBy(*group).orderBy(*order)
    small = tagged.where(F.col("_hot").isNull()).withColumn(position, F.row_number().over(whole) - 1)
    big = hot_positions(tagged.where(F.col("_hot").isNotNull()), counts, hot, keys, order, position)
    return small.unionByName(big).drop("_hot", "_bk")


def drop_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.drop(*key_names(keys))


def with_previous(df: DataFrame, keys: Sequence[str], position: str, columns: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Adds the previous row's ``columns`` (by position within the group) via an equi-join
    on (group, position) instead of a whole-group ``lag``."""
    group = key_names(keys)
    prev = df.select(*group, (F.col(position) + 1).alias(position),
                     *[F.col(c).alias(prefix + c) for c in columns])
    return df.join(prev, on=group + [position], how="left")


def previous_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], time_col: str,
                      columns: Sequence[str], prefix: str = "prev_", bucket_seconds: int = 3600,
                      hot_rows: int = 1 << 22, sizes: DataFrame | None = None) -> DataFrame:
    """Adds the previous row's ``columns`` within each group: ``lag`` for ordinary groups,
    a join on positions for hot ones (``sizes`` as in ``split_hot``)."""
    tagged, counts, hot = split_hot(df, keys, time_col, bucket_seconds, hot_rows, sizes)
    group = key_names(keys)
    w = Window.partitionBy(*group).orderBy(*order)
    small = tagged.where(F.col("_hot").isNull()).select(
        *df.columns, *[F.lag(c).over(w).alias(prefix + c) for c in columns])
    numbered = hot_positions(tagged.where(F.col("_hot").isNotNull()), counts, hot, keys, order, "_pos")
    big = with_previous(numbered, keys, "_pos", columns, prefix).select(
        *df.columns, *[prefix + c for c in columns])
    return small.unionByName(big)


def label_runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], time_col: str, value: str,
               run: str = "_run", bucket_seconds: int = 3600, hot_rows: int = 1 << 22,
               sizes: DataFrame | None = None) -> DataFrame:
    """Adds ``run`` so that a maximal stretch of consecutive rows (in ``order``) of a group
    with equal ``value`` (a string; NULL equals NULL) is identified by (group, value, run).

    Ordinary groups mark value changes with ``lag`` and count them with a running sum.
    Hot groups use positions: the row's position in its group minus its position
    among the group's rows with the same value is constant along a stretch.
    ``sizes`` is as in ``split_hot``.
    """
    tagged, counts, hot = split_hot(df, keys, time_col, bucket_seconds, hot_rows, sizes)
    group = key_names(keys)
    w = Window.partitionBy(*group).orderBy(*order)
    v = F.col(value)
    changed = (~F.coalesce(v.eqNullSafe(F.lag(v).over(w)), F.lit(False))).cast("long")
    small = (
        tagged.where(F.col("_hot").isNull()).withColumn("_chg", changed)
        .withColumn(run, F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .select(*df.columns, run)
    )
    numbered = hot_positions(tagged.where(F.col("_hot").isNotNull()), counts, hot, keys, order, "_pi")
    by_value = position_in_group(numbered.drop("_hot", "_bk", *group), list(keys) + [value], order, time_col,
                                 "_ps", bucket_seconds, hot_rows)
    big = by_value.withColumn(run, F.col("_pi") - F.col("_ps")).select(*df.columns, run)
    return small.unionByName(big)


def time_block(ts: Column) -> Column:
    """Number of the block of time that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(BLOCK_SECONDS * 1_000_000))


def mark_pieces(rows: DataFrame, value: str, **in_block: Callable[[WindowSpec], Column]) -> DataFrame:
    """Numbers the runs of equal ``value`` within each machine and block of time (``_piece``).

    ``rows`` have one row per machine_id and reading_timestamp.  If they hold ``BLOCK`` and are distributed by it and
    the machine, they are not moved again.  ``_edge`` marks the first and the last piece of a block: only these can be
    part of a longer run.  ``in_block`` adds columns computed over a block in order of time.
    """
    blocked = rows if BLOCK in rows.columns else rows.withColumn(BLOCK, time_block(F.col("reading_timestamp")))
    in_time = Window.partitionBy(BLOCK, "machine_id").orderBy("reading_timestamp")
    begins = F.lag("reading_timestamp").over(in_time).isNull() | ~F.col(value).eqNullSafe(F.lag(value).over(in_time))
    begun = blocked.select("*", begins.cast("int").alias("_begins"), *(column(in_time).alias(c) for c, column in in_block.items()))
    everything = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = begun.select("*", F.sum("_begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("_piece"),
                            F.sum("_begins").over(everything).alias("_pieces"))
    return numbered.withColumn("_edge", (F.col("_piece") == 1) | (F.col("_piece") == F.col("_pieces"))).drop("_begins", "_pieces")


def in_machine_order() -> WindowSpec:
    """Pieces in order of time: those at the edges of blocks by machine, each other one within its block."""
    return Window.partitionBy("machine_id", "_home").orderBy(BLOCK, "_piece")


def join_pieces(pieces: DataFrame, value: str) -> DataFrame:
    """Adds ``_home`` and ``_run``, which with machine_id identify the run that a piece belongs to.

    ``pieces`` are aggregates of ``mark_pieces`` rows, one or more per piece.  Pieces that are not at an edge may be
    left out.  No task gathers more of a machine than two pieces per block.
    """
    order = in_machine_order()
    block, piece = F.lag(BLOCK).over(order), F.lag("_piece").over(order)
    same = (block == F.col(BLOCK)) & (piece == F.col("_piece"))
    goes_on = (block != F.col(BLOCK)) & F.col(value).eqNullSafe(F.lag(value).over(order))
    placed = pieces.withColumn("_home", F.when(~F.col("_edge"), F.col(BLOCK)))
    return placed.withColumn("_new", (~F.coalesce(same | goes_on, F.lit(False))).cast("int")).withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def rank_desc_within(df: DataFrame, group: str, value: str, rank: str = "rank", width: float = 0.25) -> DataFrame:
    """``rank`` of each row within ``group`` by ``value`` descending (NULL last, ties share a
    rank and the next rank skips), without gathering a group in one task.

    Values fall into buckets of fixed ``width``.  A row's rank is the number of rows of its group
    in higher buckets plus its rank inside its own, so the result does not depend on how rows
    are partitioned.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(value) / width))
    counts = bucketed.groupBy(F.col(group).alias("_g"), F.col("_bucket").alias("_b")).count()
    higher = Window.partitionBy("_g").orderBy(F.col("_b").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_g", "_b", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(group, "_bucket").orderBy(F.col(value).desc_nulls_last())
    ranked = bucketed.withColumn("_inside", F.rank().over(inside))
    joined = ranked.join(offsets, ranked[group].eqNullSafe(offsets["_g"]) & ranked["_bucket"].eqNullSafe(offsets["_b"]))
    return joined.withColumn(rank, (F.col("_off") + F.col("_inside")).cast("int")).select(
        *[ranked[c] for c in df.columns], rank)
