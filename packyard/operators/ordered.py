"""Exact, skew-resistant window functions for groups of any size.

A standard window sends each group to one task, and adaptive query execution cannot split it. This
module samples a bounded number of rows from the whole input and uses them as range boundaries that
split their groups into slices. A group with a third of all rows gets a third of the boundaries;
most small groups get none. Windows then run per slice, and cross-slice aggregates are supplied by
a broadcast whose size is bounded by the number of boundaries.

Sampling is hash-based, so a retried task picks the same boundaries. The input is read more than
once: it must be deterministic, and should be materialized if it is expensive to compute. `order`
lists ascending sort keys, nulls first, that together uniquely identify a row within its group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lead,
    lit,
    sort_array,
    struct,
)

from packyard.functions.values import ColumnOrName
from packyard.operators.joins import null_safe_join

BOUNDARIES_PER_PARTITION = 8
MAX_BOUNDARIES = 2**16 - 1

# Only rows in the top 1/64 of the hash range are boundary candidates, which keeps sampling cheap.
_CANDIDATE_HASH_THRESHOLD = 2**63 - 2**58
_TEMP_COLUMNS = ("_place", "_cuts", "_slice")


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **amounts: ColumnOrName,
) -> DataFrame:
    """For each amount, add its cumulative sum as `name` and its group total as `name_total`.

    The cumulative sum includes the current row. Null amounts are treated as 0.
    """
    filled = {name: coalesce(amount, lit(0)) for name, amount in amounts.items()}
    return _running_aggregate(
        _assign_slices(rows, keys, order), keys, filled, F.sum, _add_nullable
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add the 1-based row number within each group as `name` and the group size as `name_total`."""
    return running_totals(rows, keys, order, **{name: lit(1)})


def add_row_numbers_and_sort(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add the 1-based row number within each group as `name`, and sort by `keys` and `order`.

    The boundaries here split the globally sorted table, so they double as range partition bounds:
    the single shuffle needs no extra sampling pass, and the other columns are read only once.
    """
    num_partitions = _get_shuffle_partitions(rows)
    num_boundaries = _num_boundaries(rows)
    keyed_df = rows.withColumn(
        "_place", struct(struct(*keys).alias("owner"), struct(*order).alias("within"))
    )
    boundaries = _sample_boundaries(keyed_df, []).agg(
        sort_array(collect_list("_place"))
    )
    sliced_df = _add_slice_index(keyed_df.withColumn("_cuts", boundaries.scalar()))

    split_groups = sliced_df.filter(
        "get(_cuts, _slice - 1).owner = _place.owner OR get(_cuts, _slice).owner = _place.owner"
    )
    offsets = _aggregate_across_slices(split_groups, keys, {"rows": lit(1)}, F.sum)
    partitioned_df = (
        sliced_df.select(*rows.columns, "_slice")
        .withColumn(
            "_range", expr(f"int(_slice * {num_partitions}L DIV {num_boundaries + 1})")
        )
        .repartitionById(num_partitions, "_range")
    )
    slice_window = Window.partitionBy("_range", *keys, "_slice").orderBy(*order)
    numbered_df = partitioned_df.withColumn("_own", F.row_number().over(slice_window))
    return (
        null_safe_join(numbered_df, offsets, [*keys, "_slice"], "left")
        .sortWithinPartitions("_range", *keys, "_slice", *order)
        .select(*rows.columns, expr("coalesce(_earlier_rows, 0) + _own").alias(name))
    )


def take_top_fraction(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    denominator: int,
) -> DataFrame:
    """Return the first 1/`denominator` of each group, rounded up, numbered as in `add_row_numbers`.

    Slice row counts identify the slices that start past the cutoff, which are pruned before the
    shuffle.
    """
    sliced_df = _assign_slices(rows, keys, order)
    offsets = _aggregate_across_slices(
        sliced_df.filter("_cuts IS NOT NULL"), keys, {"rows": lit(1)}, F.sum
    )
    pruned_df = null_safe_join(
        sliced_df.drop("_cuts"), offsets, [*keys, "_slice"], "left"
    ).filter(f"_earlier_rows IS NULL OR _earlier_rows * {denominator} < _overall_rows")
    slice_window = _slice_window(keys)
    row_number = expr("coalesce(_earlier_rows, 0)") + F.row_number().over(slice_window)
    group_size = coalesce(
        "_overall_rows", count("*").over(_with_unbounded_frame(slice_window))
    )
    return pruned_df.select(
        *rows.columns, row_number.alias(name), group_size.alias(f"{name}_total")
    ).filter(f"({name} - 1) * {denominator} < {name}_total")


def running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **values: ColumnOrName,
) -> DataFrame:
    """For each value, add its running maximum, including the current row, as `name`."""
    result_df = _running_aggregate(
        _assign_slices(rows, keys, order), keys, values, F.max, greatest
    )
    return result_df.drop(*(f"{name}_total" for name in values))


def add_next_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add `name`, a struct of the next row's `order` columns; null for the last row of a group.

    Each boundary is the first row of its slice, so the last row of a slice takes its lead value
    from the next boundary.
    """
    sliced_df = _assign_slices(rows, keys, order).selectExpr(
        "*", "get(_cuts, _slice) AS _next_cut"
    )
    next_in_slice = lead("_place").over(_slice_window(keys))
    return sliced_df.withColumn(name, coalesce(next_in_slice, "_next_cut")).drop(
        "_next_cut", *_TEMP_COLUMNS
    )


def weighted_median(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute the exact `median` and the number of `observations` per group.

    `counts` has one row per distinct value in each group. The median of an even number of
    observations is the mean of the middle two.
    """

    def value_at(position: str) -> str:
        return f"min(IF(_seen >= {position}, {value}, NULL))"

    lower = value_at("(_seen_total + 1) DIV 2")
    upper = value_at("_seen_total DIV 2 + 1")
    return (
        running_totals(counts, keys, [value], _seen=weight)
        .groupBy(*keys)
        .agg(
            expr(f"({lower} + {upper}) * 0.5 AS median"),
            F.sum(weight).alias("observations"),
        )
    )


def _add_nullable(earlier: Column, own: Column) -> Column:
    return coalesce(earlier + own, own)


def _running_aggregate(
    sliced_df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, ColumnOrName],
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running `aggregate` per slice and `combine` it with that of all preceding slices."""
    slice_window = _slice_window(keys)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    slice_cols, combined_cols = [], []
    for name, value in values.items():
        slice_cols += [
            aggregate(value).over(running_window).alias(f"_own_{name}"),
            aggregate(value)
            .over(_with_unbounded_frame(slice_window))
            .alias(f"_whole_{name}"),
        ]
        combined_cols += [
            combine(col(f"_earlier_{name}"), col(f"_own_{name}")).alias(name),
            expr(f"coalesce(_overall_{name}, _whole_{name}) AS {name}_total"),
        ]
    cross_slice_df = _aggregate_across_slices(
        sliced_df.filter("_cuts IS NOT NULL"), keys, values, aggregate
    )
    rows = sliced_df.drop("_cuts")
    joined_df = null_safe_join(
        rows.select("*", *slice_cols), cross_slice_df, [*keys, "_slice"], "left"
    )
    return joined_df.select(*rows.drop(*_TEMP_COLUMNS).columns, *combined_cols)


def _aggregate_across_slices(
    split_groups: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, ColumnOrName],
    aggregate: Callable[[ColumnOrName], Column],
) -> DataFrame:
    """Aggregate each value over preceding slices (`_earlier_*`) and the whole group (`_overall_*`).

    Returns one row per slice. Each boundary produces at most two slices, which bounds the size of
    the broadcast.
    """
    per_slice = split_groups.groupBy(*keys, "_slice").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    agg_cols = []
    for name in values:
        # Cast back: each nested sum widens a decimal's precision, until Spark reduces its scale.
        original_type = per_slice.schema[name].dataType
        agg_cols += [
            aggregate(name)
            .over(preceding_window)
            .cast(original_type)
            .alias(f"_earlier_{name}"),
            aggregate(name)
            .over(_with_unbounded_frame(group_window))
            .alias(f"_overall_{name}"),
        ]
    return broadcast(per_slice.select(*keys, "_slice", *agg_cols))


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the sort key (`_place`), the group's boundaries (`_cuts`) and the `_slice` index."""
    keyed_df = rows.withColumn("_place", struct(*order))
    boundaries = (
        _sample_boundaries(keyed_df, keys)
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(_place)) _cuts"))
    )
    return _add_slice_index(
        null_safe_join(keyed_df, broadcast(boundaries), keys, "left")
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _num_boundaries(rows: DataFrame) -> int:
    return min(
        BOUNDARIES_PER_PARTITION * _get_shuffle_partitions(rows) - 1, MAX_BOUNDARIES
    )


def _sample_boundaries(keyed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample boundary rows by hash and return their group keys and sort key (`_place`)."""
    boundary_cols = ", ".join([*keys, "_place"])
    return (
        keyed_df.selectExpr(f"xxhash64({boundary_cols}) AS _hash", *keys, "_place")
        .filter(f"_hash >= {_CANDIDATE_HASH_THRESHOLD}")
        .groupBy(expr(f"pmod(_hash, {_num_boundaries(keyed_df)})"))
        .agg(expr(f"min(struct(_hash, {boundary_cols})) AS _drawn"))
        .selectExpr("_drawn.*")
    )


def _add_slice_index(keyed_df: DataFrame) -> DataFrame:
    """Add `_slice`, the number of boundaries in the sorted `_cuts` array at or before `_place`."""
    sliced_df = keyed_df.withColumn("_slice", lit(0))

    # Unrolled binary search, one projection per step, so that it stays in whole-stage codegen.
    for bit in reversed(range(_num_boundaries(keyed_df).bit_length())):
        step = 2**bit
        next_index = (
            f"_slice + IF(get(_cuts, _slice + {step - 1}) <= _place, {step}, 0)"
        )
        sliced_df = sliced_df.withColumn("_slice", expr(next_index))

    # The optimizer traces join keys back through projections, doubling this expression at every
    # search step. It does not look through generators, so explode acts as an optimization barrier.
    return sliced_df.withColumn("_slice", expr("explode(array(_slice))"))


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy("_place")


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
