"""Window calculations that stay parallel when the keys are heavily skewed.

Each calculation runs its window within slices (see ``skew.slice_hot_keys``) and then applies a carry value from the
key's other slices. This shuffles the rows once. The carry values come from an aggregate with one row per slice of
a hot key, which is small enough to broadcast at any data size.

The input is read more than once, so it should be a scan or a materialized table. ``order`` names non-null columns
that together uniquely identify a row within its key. With no ``keys``, all rows form one sequence.
"""

import operator
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tillwatch.functions.numbers import nearest_rank
from tillwatch.functions.predicates import all_not_null
from tillwatch.operators.skew import (
    SLICE_COLUMN,
    bounded_sample,
    find_hot_keys,
    slice_hot_keys,
)
from tillwatch.scratch import materialize

_CARRY_COLUMN = "_inherited"


class Delta(NamedTuple):
    """A row's contribution to its key's totals, effective from time ``at``. Ignored if ``at`` is null."""

    at: Column
    values: Mapping[str, Column | int]


class TrailingTotalsSpec(NamedTuple):
    """Each row's contributions to the totals for its ``keys``, indexed by a fixed delay from its event time."""

    keys: Sequence[str]
    values_by_delay: Mapping[int, Mapping[str, Column | int]]
    maxima: Collection[str] = ()


def with_positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key and the key's ``group_size``."""
    sliced_df, hot_df = slice_hot_keys(df, keys, order)
    slice_sizes_df = hot_df.groupBy(*keys, SLICE_COLUMN).agg(count("*").alias("size"))
    offset = F.sum("size").over(_preceding_slices_window(keys))
    size = F.sum("size").over(_all_slices_window(keys))
    carry_df = slice_sizes_df.withColumn(
        _CARRY_COLUMN, struct(offset.alias("offset"), size.alias("size"))
    )
    window = _slice_window(keys, order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_df = sliced_df.withColumns(
        {
            "position": row_number().over(window),
            "group_size": count("*").over(full_window),
        }
    )
    merge_exprs = {
        "position": col("position") + coalesce(col(_CARRY_COLUMN)["offset"], lit(0)),
        "group_size": coalesce(col(_CARRY_COLUMN)["size"], "group_size"),
    }
    return _apply_carry(partial_df, carry_df, keys, merge_exprs)


def percentile(column: str, percent: int) -> Column:
    """Aggregate the output of ``with_positions`` to the exact nearest-rank percentile of the ordered column."""
    return F.max(
        when(col("position") == nearest_rank(col("group_size"), percent), col(column))
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct with the ``columns`` of the key's preceding row; null for its first row."""
    sliced_df, hot_df = slice_hot_keys(df, keys, order)
    values = struct(*columns)
    last_rows_df = hot_df.groupBy(*keys, SLICE_COLUMN).agg(
        max_by(values, struct(*order)).alias("last")
    )
    carry_df = last_rows_df.withColumn(
        _CARRY_COLUMN, last("last").over(_preceding_slices_window(keys))
    )
    partial_df = sliced_df.withColumn(
        "previous", lag(values).over(_slice_window(keys, order))
    )
    return _apply_carry(
        partial_df, carry_df, keys, {"previous": coalesce("previous", _CARRY_COLUMN)}
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
    *,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Replace columns with their running sum or maximum up to and including each row. An empty sum is 0."""
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    sliced_df, hot_df = slice_hot_keys(df, keys, order, sample)
    totals_df = hot_df.groupBy(*keys, SLICE_COLUMN).agg(
        *[agg(name).alias(name) for name, agg in agg_funcs.items()]
    )
    carry_exprs = [
        agg(name).over(_preceding_slices_window(keys)).alias(name)
        for name, agg in agg_funcs.items()
    ]
    running_window = _slice_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = sliced_df.withColumns(
        {name: agg(name).over(running_window) for name, agg in agg_funcs.items()}
    )
    merge_exprs = {
        name: coalesce(name, lit(0)) + coalesce(col(_CARRY_COLUMN)[name], lit(0))
        for name in sums
    }
    merge_exprs |= {name: greatest(name, col(_CARRY_COLUMN)[name]) for name in maxima}
    return _apply_carry(
        partial_df,
        totals_df.withColumn(_CARRY_COLUMN, struct(*carry_exprs)),
        keys,
        merge_exprs,
    )


def with_totals_as_of(
    df: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    deltas: Sequence[Delta],
    *,
    maxima: Collection[str] = (),
    row_id: str = "transaction_id",
) -> DataFrame:
    """Add point-in-time totals of all deltas for the row's key that take effect at or before ``as_of``.

    Times are integers. Values are summed, except those named in ``maxima``. A trailing window is expressed as one
    delta that adds a value and a later one that subtracts it, so the cost doesn't grow with the number of rows in
    the window. A row with a null key contributes nothing; a row with a null key or ``as_of`` gets null totals.
    """
    value_columns = list(
        dict.fromkeys(name for delta in deltas for name in delta.values)
    )
    payload_columns = [name for name in df.columns if name not in keys]
    has_key = all_not_null(*keys)

    def build_event(
        event_time: Column, payload: Column | None, values: Mapping[str, Column | int]
    ) -> Column:
        fields = [lit(values.get(name)).alias(name) for name in value_columns]
        return struct(event_time.alias("_at"), lit(payload).alias("_row"), *fields)

    def explode_events(source_df: DataFrame) -> DataFrame:
        read_event = build_event(coalesce(as_of, lit(0)), struct(*payload_columns), {})
        delta_events = [
            build_event(when(has_key, delta.at), None, delta.values) for delta in deltas
        ]
        return (
            source_df.select(
                *keys,
                F.hash(row_id).alias("_tie"),
                inline(array(read_event, *delta_events)),
            )
            .filter(all_not_null("_at"))
            .withColumn("_reads", all_not_null("_row"))
        )

    totals_df = with_running_aggregates(
        explode_events(df),
        keys,
        order=["_at", "_reads", "_tie"],
        sums=[name for name in value_columns if name not in maxima],
        maxima=[name for name in value_columns if name in maxima],
        sample=explode_events(bounded_sample(df, fan_out=len(deltas) + 1)),
    )
    restored_df = totals_df.filter("_reads").select(*keys, "_row.*", *value_columns)
    return restored_df.select(
        *df.columns,
        *[
            when(has_key & as_of.isNotNull(), col(name)).alias(name)
            for name in value_columns
        ],
    )


def with_trailing_totals(
    df: DataFrame,
    event_time: Column,
    *specs: TrailingTotalsSpec,
    row_id: str = "transaction_id",
) -> DataFrame:
    """Add totals like ``with_totals_as_of``, for deltas at a fixed, possibly negative, delay from ``event_time``.

    These totals use window frames, so each row is shuffled once, with no extra copy per delta. Deltas are exploded
    into rows only for hot keys, whose frames would cross slices. Later specs must include the keys of the first,
    and reuse its shuffle.
    """
    (hot_keys,) = find_hot_keys(df, specs[0].keys)
    non_hot_df = df.filter(~hot_keys.matches)
    hot_df = df.filter(hot_keys.matches)
    for spec in specs:
        non_hot_df = _with_window_totals(non_hot_df, event_time, spec)
    if not hot_keys.hashes:
        return non_hot_df
    for keys, values_by_delay, maxima in specs:
        deltas = [
            Delta(event_time + delay, values)
            for delay, values in values_by_delay.items()
        ]
        hot_df = with_totals_as_of(
            materialize(hot_df), keys, event_time, deltas, maxima=maxima, row_id=row_id
        )
    return non_hot_df.unionByName(hot_df)


def _with_window_totals(
    df: DataFrame, event_time: Column, spec: TrailingTotalsSpec
) -> DataFrame:
    window = Window.partitionBy(*spec.keys).orderBy("_at")
    partials = defaultdict(list)
    for delay, values in spec.values_by_delay.items():
        frame = window.rangeBetween(Window.unboundedPreceding, -delay)
        for name, value in values.items():
            valid_value = when(all_not_null("_at"), value)
            partial = (
                F.max(valid_value).over(frame)
                if name in spec.maxima
                else coalesce(F.sum(valid_value).over(frame), lit(0))
            )
            partials[name].append(partial)
    totals = {
        name: reduce(greatest if name in spec.maxima else operator.add, partials[name])
        for name in partials
    }
    output_exprs = {
        name: when(all_not_null(*spec.keys, "_at"), total)
        for name, total in totals.items()
    }
    return df.withColumn("_at", event_time).withColumns(output_exprs).drop("_at")


def _slice_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)


def _all_slices_window(keys: Sequence[str]) -> WindowSpec:
    return _preceding_slices_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over earlier slices, one row each. Without keys, Spark's single-partition warning is harmless."""
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_carry(
    partial_df: DataFrame,
    carry_df: DataFrame,
    keys: Sequence[str],
    merge_exprs: dict[str, Column],
) -> DataFrame:
    """Join each row to its slice's carry value and combine the two using ``merge_exprs``."""
    lookup_df = carry_df.select(
        struct(*keys, SLICE_COLUMN).alias("_owner"), _CARRY_COLUMN
    )
    same_slice = [col(SLICE_COLUMN) == col("_owner")[SLICE_COLUMN]]
    same_key = [col(key).eqNullSafe(col("_owner")[key]) for key in keys]
    joined_df = partial_df.join(broadcast(lookup_df), same_slice + same_key, "left")
    return joined_df.withColumns(merge_exprs).drop(
        SLICE_COLUMN, "_owner", _CARRY_COLUMN
    )
