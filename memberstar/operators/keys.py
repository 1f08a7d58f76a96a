"""Dense, gap-free surrogate keys that follow a sort order, computed in parallel.

A global ``row_number()`` window runs in a single task, and
``monotonically_increasing_id`` alone leaves gaps between partitions. Here the
rows are range-sorted, each row records its partition and position in that
partition, and the result is written to shared storage, so those positions are
fixed and survive lost executors. A per-partition count (one row per partition, so its
size is bounded by the partition count rather than the data) is prefix-summed
and broadcast; a row's key is its partition's offset plus its position.

Several counters can be numbered in one pass: for example every staged row gets
a row id, while only valid rows get a person id and only rejected rows a reject
id, each dense in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberstar.sources.scratch import write_scratch

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_MID = "_ms_mid"
_PID = "_ms_pid"


def _partition_of(mid: Column) -> Column:
    return F.shiftright(mid, _POSITION_BITS)


def _position_of(mid: Column) -> Column:
    return mid.bitwiseAND(F.lit(_POSITION_MASK))


def _first(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _place(name: str) -> str:
    """The column with a row's position among those that the counter ``name`` numbers; NULL in other rows."""
    return f"_ms_at_{name}"


def sorted_checkpoint(
    df: DataFrame,
    order_by: Sequence[str | Column],
    after_sort: Callable[[DataFrame], DataFrame] | None = None,
    counters: dict[str, Column | None] | None = None,
) -> DataFrame:
    """Range-sort ``df``, stamp each row with its partition position, and write it to shared storage.

    The order must be total (unique sort key) for the numbering to be repeatable.
    ``after_sort`` may add or replace row-wise columns (no filters, no shuffles) in the
    sorted, partition-parallel stage, so costly per-row work runs once, after the
    shuffle, on every partition, and the shuffle carries only the input columns.
    Conditions in ``counters`` (as for :func:`number_rows`) mark rows that are also
    counted among themselves: an id that only they draw.
    """
    ordered = df.orderBy(*order_by)
    if after_sort is not None:
        ordered = after_sort(ordered)
    own = {_place(n): F.when(cond, _position_of(F.monotonically_increasing_id()))
           for n, cond in (counters or {}).items() if cond is not None}
    return write_scratch(ordered.withColumns({_MID: F.monotonically_increasing_id(), **own}), "sorted-rows")


def _offsets(ck: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Per partition, the number of earlier rows each counter has seen.

    The result has one row per partition of ``ck``. It is collected once and
    rebuilt as a local table, so the several outputs numbered from one
    checkpoint do not each recount it.
    """
    aggs = [F.count(_place(name) if _place(name) in ck.columns else F.lit(1)).alias(name) for name in counters]
    per_partition = ck.groupBy(_partition_of(F.col(_MID)).alias(_PID)).agg(*aggs)
    # One row per partition: the window below sees at most that many rows.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        _PID, *[F.coalesce(F.sum(name).over(before), F.lit(0)).cast("bigint").alias(f"_ms_off_{name}") for name in counters]
    )
    rows = offsets.collect()
    return ck.sparkSession.createDataFrame(rows, offsets.schema)


def number_rows(
    ck: DataFrame,
    counters: dict[str, Column | None],
    start: dict[str, int | Column] | None = None,
) -> dict[str, DataFrame]:
    """Number the rows of :func:`sorted_checkpoint` for each counter.

    ``counters`` maps an output column to the condition of the rows it numbers
    (None: every row); conditions must have been given to :func:`sorted_checkpoint`
    too. Returns, per counter, the matching rows with that column
    added, starting at ``start[name]`` (default 1; a Column such as a scalar
    subquery is allowed); every output also carries the unconditional counters.
    """
    start = start or {}
    offsets = F.broadcast(_offsets(ck, list(counters)))
    everyone = [n for n, cond in counters.items() if cond is None]
    out = {}
    for name, cond in counters.items():
        rows = ck if cond is None else ck.filter(F.col(_place(name)).isNotNull())
        rows = rows.withColumn(_PID, _partition_of(F.col(_MID))).join(offsets, _PID)
        keys = {n: F.col(f"_ms_off_{n}") + _position_of(F.col(_MID)) + _first(start.get(n, 1)) for n in everyone}
        if cond is not None:
            keys[name] = F.col(f"_ms_off_{name}") + F.col(_place(name)) + _first(start.get(name, 1))
        keyed = rows.withColumns({n: k.cast("bigint") for n, k in keys.items()})
        helper = [c for c in keyed.columns if c.startswith("_ms_")]
        out[name] = keyed.drop(*helper)
    return out


def assign_dense_keys(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int | Column = 1,
) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order_by`` (which must be a total order)."""
    ck = sorted_checkpoint(df, order_by)
    return number_rows(ck, {name: None}, {name: start})[name]
