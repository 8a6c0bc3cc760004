"""Event-time windows and windowed aggregation.

Windows are epoch-aligned and half-open, ``[start, end)``, and are named by
their exclusive end in epoch milliseconds (``window_end_ms``).  A sliding window
of size S and slide D puts each row in S/D windows.

Batch input uses exact BIGINT arithmetic on epoch milliseconds: a row at ``ms``
lies in the slide-long pane ending at ``ms - pmod(ms, D) + D`` and in the S/D
windows ending there and at the following pane ends, enumerated with
``explode(sequence(...))``.  Grouping on a BIGINT end is cheaper than on a
window struct, and the aggregation runs partial-then-final, so a hot key costs
one row per task and window rather than one per event.

Streaming input uses ``F.window``: its struct carries the watermark, which is
what lets the state store evict a window once the watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventlens.functions.time import window_end_ms

#: Length of a stretch of time, in window sizes.  About one row in six has windows in two stretches.
STRETCH_SIZES = 6

#: A function that aggregates a column, and the column.
Aggregate = tuple[Callable[[str | Column], Column], str | Column]

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(duration: str) -> int | None:
    """Seconds in a simple duration such as ``"5 minutes"`` or ``"600 seconds"`` (None if not simple)."""
    parts = duration.strip().split()
    if len(parts) != 2 or not parts[0].isdigit():
        return None
    unit = parts[1].lower().rstrip("s")
    return int(parts[0]) * _UNIT_SECONDS[unit] if unit in _UNIT_SECONDS else None


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _millis(df: DataFrame, time_col: str | Column) -> Column:
    """A time column as epoch milliseconds; a BIGINT column has them already."""
    c = _as_col(time_col)
    return c if isinstance(df.select(c).schema[0].dataType, LongType) else F.unix_millis(c)


def pane_end_ms(ms: Column, slide_ms: int) -> Column:
    """Exclusive end of the ``slide_ms``-long epoch-aligned pane holding ``ms``; null beyond 64 bits."""
    slide = F.lit(slide_ms).cast("bigint")
    return F.try_add(F.try_subtract(ms, F.pmod(ms, slide)), slide)


def window_ends_ms(first: Column, size_ms: int, slide_ms: int) -> Column:
    """ARRAY of the ends (epoch ms) of every sliding window that holds the pane ending at ``first``."""
    return F.sequence(first, F.try_add(first, F.lit(size_ms - slide_ms).cast("bigint")), F.lit(slide_ms).cast("bigint"))


def _integer_windows(df: DataFrame, size: str, slide: str | None) -> tuple[int, int] | None:
    """(size_ms, slide_ms) when the batch integer form applies, else None."""
    if df.isStreaming:
        return None
    size_s = duration_seconds(size)
    slide_s = duration_seconds(slide) if slide else size_s
    if not size_s or not slide_s or size_s % slide_s:
        return None
    return size_s * 1000, slide_s * 1000


def windowed_agg(df: DataFrame, time_col: str | Column, keys: Sequence[str | Column],
                 aggs: Sequence[Column], size: str, slide: str | None = None) -> DataFrame:
    """Aggregate per (window, keys); the result leads with ``window_end_ms`` (exclusive end, ms).

    ``time_col`` is a TIMESTAMP or, in batch, epoch milliseconds as BIGINT, which hold any time; rows
    whose windows 64 bits can't hold are left out.  On a stream, or for windows whose slide does not
    divide their size, it must be a TIMESTAMP, and the result also carries the ``window`` struct as
    its last column.
    """
    tcol = _as_col(time_col)
    sizes = _integer_windows(df, size, slide)
    if sizes is not None:
        size_ms, slide_ms = sizes
        if size_ms == slide_ms:
            end = pane_end_ms(_millis(df, tcol), size_ms)
            return df.where(end.isNotNull()).groupBy(end.alias("window_end_ms"), *keys).agg(*aggs)
        ends = window_ends_ms(pane_end_ms(_millis(df, tcol), slide_ms), size_ms, slide_ms)
        expanded = df.withColumn("window_end_ms", F.explode(ends))
        return expanded.groupBy("window_end_ms", *keys).agg(*aggs)
    if not df.isStreaming:
        tcol = F.timestamp_millis(_millis(df, tcol))
    w = F.window(tcol, size, slide) if slide and slide != size else F.window(tcol, size)
    grouped = df.groupBy(w.alias("window"), *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c != "window"]
    return grouped.select(window_end_ms("window").alias("window_end_ms"), *rest, "window")


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _agg_by_stretch(df: DataFrame, ms: Column, keys: Sequence[str], aggs: Mapping[str, Aggregate],
                    size_ms: int, slide_ms: int) -> DataFrame:
    """``sliding_agg`` with a single shuffle, by keys and stretch of time.

    Each row goes to every stretch in which one of its windows ends, so a stretch's windows are complete.
    """
    def stretch(end: Column) -> Column:
        return F.call_function("div", end, F.lit(STRETCH_SIZES * size_ms).cast("bigint"))

    first_end = pane_end_ms(ms, slide_ms)
    last_end = F.try_add(first_end, F.lit(size_ms - slide_ms).cast("bigint"))
    rows = (df.withColumn("_stretch", F.explode(F.sequence(stretch(first_end), stretch(last_end))))
            .repartition(2 * _shuffle_partitions(df), *keys, "_stretch"))  # twice as many tasks, as rows grow in them
    panes = (rows.groupBy(*keys, first_end.alias("_pane_end"), "_stretch")
             .agg(*[how(value).alias(name) for name, (how, value) in aggs.items()]))
    return (panes.withColumn("window_end_ms", F.explode(window_ends_ms(F.col("_pane_end"), size_ms, slide_ms)))
            .where(stretch(F.col("window_end_ms")) == F.col("_stretch"))
            .groupBy(*keys, "window_end_ms", "_stretch")
            .agg(*[how(name).alias(name) for name, (how, _) in aggs.items()])
            .select("window_end_ms", *keys, *aggs))


def sliding_agg(df: DataFrame, time_col: str | Column, keys: Sequence[str], aggs: Mapping[str, Aggregate],
                size: str, slide: str, by_stretch: bool = False) -> DataFrame:
    """Mergeable aggregates per sliding window and keys: ``window_end_ms, *keys`` and the names of ``aggs``.

    Each aggregate is a function that also merges its own results (``F.sum``, ``F.min``, ``F.max``), with
    its input.  When the slide divides the size, rows are first aggregated per tumbling pane of one slide
    and the panes then per window ("No pane, no gain", Li et al., SIGMOD Record 2005).  Panes are brought
    together by key before they fan out into the size / slide windows that hold them, so the copies are
    never shuffled, and a key with many events costs one row per pane.  Otherwise the windows are
    expanded directly from the rows.

    Where most keys have one row per pane, panes save nothing before a shuffle.  With ``by_stretch``, rows
    are shuffled once instead, by keys and stretch of time, which also spreads a busy key over many tasks.
    """
    tcol = _as_col(time_col)
    sizes = _integer_windows(df, size, slide)
    if sizes is None:
        return windowed_agg(df, tcol, list(keys), [how(value).alias(name) for name, (how, value) in aggs.items()],
                            size, slide).drop("window")
    size_ms, slide_ms = sizes
    if by_stretch:
        return _agg_by_stretch(df, _millis(df, tcol), keys, aggs, size_ms, slide_ms)
    panes = (df.groupBy(pane_end_ms(_millis(df, tcol), slide_ms).alias("_pane_end"), *keys)
             .agg(*[how(value).alias(name) for name, (how, value) in aggs.items()]))
    ends = window_ends_ms(F.col("_pane_end"), size_ms, slide_ms)
    # a fixed number: adaptive execution would merge these small partitions, which are about to grow
    return (panes.repartition(_shuffle_partitions(df), *keys).withColumn("window_end_ms", F.explode(ends))
            .groupBy("window_end_ms", *keys).agg(*[how(name).alias(name) for name, (how, _) in aggs.items()]))


def sliding_counts(df: DataFrame, time_col: str | Column, keys: Sequence[str], size: str, slide: str,
                   name: str = "count", weight: str | None = None) -> DataFrame:
    """Rows (or sums of ``weight``) per sliding window and keys: ``window_end_ms, *keys, name``."""
    value = F.lit(1).cast("bigint") if weight is None else F.col(weight)
    return sliding_agg(df, time_col, keys, {name: (F.sum, value)}, size, slide)
