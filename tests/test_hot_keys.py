"""Tests that joins and windows stay correct and balanced when one key has a third of the rows."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lead,
    lit,
    spark_partition_id,
    udf,
)

from packyard.operators import joins, ordered
from packyard.plans.mart import queries as mart
from packyard.sources.layout import Layout, clustered_layout
from tests.support import (
    assert_same_rows,
    make_pack,
    piece,
    get_query_plan,
    make_literal_df,
    values,
)

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on key 1 and a third on a null key.

    The session is configured so that Spark treats this small dataset like a large one.
    """
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id DIV 9 END AS key",
        "IF(id % 11 = 0, NULL, pmod(hash(id), 5)) AS day",
        "IF(id % 7 = 0, NULL, id % 13 - 4) AS amount",
    )


def get_max_task_share(df):
    """Return the largest fraction of rows produced by a single task."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_plain_join_to_aggregate_remains_skewed(skewed):
    assert (
        get_max_task_share(skewed.join(skewed.groupBy("key").count(), "key", "left"))
        > 0.3
    )


def test_lookup_distributes_hot_and_null_keys(skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = joins.lookup(skewed, counts_df, "key", row_id="id")
    assert get_max_task_share(joined_df) < 0.1
    assert_same_rows(
        joined_df.toArrow(),
        skewed.join(counts_df, "key", "left").select(joined_df.columns).toArrow(),
    )


def test_null_safe_join_distributes_hot_keys_and_matches_nulls(skewed):
    joined_df = joins.null_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert get_max_task_share(joined_df) < 0.1
    assert values(joined_df.filter("key IS NULL").select("count").distinct()) == [
        (NUM_ROWS // 3,)
    ]


def test_broadcast_hint_is_added_only_for_small_tables(spark):
    def is_broadcast(size):
        joined_df = spark.range(size).join(spark.range(size), "id", "left")
        return "Hint" in get_query_plan(joins.broadcast_if_small(joined_df), "extended")

    assert is_broadcast(50_000) and not is_broadcast(10**9)


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize("folders", [[], ["key"]])
def test_clustered_layout_splits_hot_key_across_files(skewed, folders, stored):
    assert (
        get_max_task_share(clustered_layout(skewed, folders, ["key", "id"], stored))
        < 0.1
    )


def test_layout_write_evaluates_input_once(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: call_count.add(1) or value % 3, "long")
    Layout(["key"], sort_by=["id"]).write(
        spark.range(90).withColumn("key", counting_udf("id")), f"{tmp_path}/t"
    )
    assert call_count.value == 90


@pytest.mark.parametrize("query", [mart.purchase_material_products])
def test_pack_with_a_third_of_all_pieces_is_distributed_across_tasks(
    spark, skewed, extracts, query
):
    source = extracts(
        product=[make_pack(n) for n in range(4001)],
        product_piece=[piece(0)] * 2000 + [piece(n) for n in range(1, 4001)],
    )
    df = query(spark, source)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(product_id#\d+L, share", get_query_plan(df)
            )
        )
        <= 3
    )
    assert get_max_task_share(df) < 0.1
    mixed_condition = (
        "is_mixed_length = 1" if "is_mixed_length" in df.columns else "product_id = 0"
    )
    assert tuple(df.selectExpr("count(*)", f"count_if({mixed_condition})").first()) == (
        6000,
        2000,
    )


def test_running_totals_match_native_window(skewed):
    actual_df = ordered.running_totals(
        skewed, ["key"], ["day", "id"], n=lit(1), sum="amount"
    )
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy("day", "id")
    amount_sum = F.sum(coalesce("amount", lit(0)))
    expected_df = skewed.withColumns(
        {
            "n": count("*").over(running_window),
            "n_total": count("*").over(key_window),
            "sum": amount_sum.over(running_window),
            "sum_total": amount_sum.over(key_window),
        }
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    assert get_max_task_share(actual_df) < 0.1 < 0.3 < get_max_task_share(expected_df)


def test_add_row_numbers_and_sort_returns_sorted_rows(skewed):
    numbered_df = ordered.add_row_numbers_and_sort(
        skewed, ["key"], ["day", "id"], "n"
    ).select("id", "n")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("day", "id"))
    expected_df = (
        skewed.withColumn("n", row_number).orderBy("key", "n").select("id", "n")
    )
    assert numbered_df.collect() == expected_df.collect()
    assert get_max_task_share(numbered_df) < 0.1
    assert "rangepartitioning" not in get_query_plan(numbered_df)


@pytest.mark.parametrize("size", [0, 2])
def test_row_numbering_handles_input_too_small_to_split(skewed, size):
    numbered_df = ordered.add_row_numbers_and_sort(
        skewed.filter(f"id < {size}"), ["key"], ["id"], "n"
    )
    assert values(numbered_df, "n") == [(1,)] * size


def test_row_numbering_handles_large_shuffle_partition_count(skewed, configure):
    configure({"spark.sql.shuffle.partitions": "20000"})
    numbered_df = ordered.add_row_numbers(skewed, ["key"], ["id"], "n")
    configure({"spark.sql.shuffle.partitions": "8"})
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert values(numbered_df, "id", "n") == values(skewed.select("id", row_number))


def test_running_max_matches_native_window(skewed):
    value = expr("IF(id % 5000 = 0, id, NULL)")
    actual_df = ordered.running_max(skewed, ["key"], ["id"], top=value)
    expected_df = skewed.withColumn(
        "top", F.max(value).over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_add_next_row_matches_lead_across_slice_boundaries(skewed):
    actual_df = ordered.add_next_row(skewed, ["key"], ["day", "id"], "next").select(
        "id", "next.id"
    )
    next_id = lead("id").over(Window.partitionBy("key").orderBy("day", "id"))
    assert values(actual_df) == values(skewed.select("id", next_id))
    assert get_max_task_share(actual_df.toDF("id", "next")) < 0.1


def test_weighted_median_averages_two_middle_values(spark):
    counts_df = make_literal_df(
        spark,
        "key, price, lines",
        "1, 1.01, 2",
        "1, 1.02, 1",
        "1, 9, 1",
        "2, 1, 1",
        "2, 5, 2",
    )
    medians_df = ordered.weighted_median(counts_df, ["key"], "price", "lines")
    assert values(medians_df) == [(1, Decimal("1.015"), 4), (2, 5, 3)]


@pytest.mark.parametrize("one_in", [1, 3, 50])
def test_take_top_fraction_matches_native_window(skewed, one_in):
    key_window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "n": count("*").over(key_window.orderBy("day", "id")),
            "n_total": count("*").over(key_window),
        }
    ).filter(f"n <= ceil(n_total / {one_in})")
    actual_df = ordered.take_top_fraction(skewed, ["key"], ["day", "id"], "n", one_in)
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_take_top_fraction_prunes_slices_before_shuffle(skewed):
    plan = get_query_plan(ordered.take_top_fraction(skewed, ["key"], ["id"], "n", 50))
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "Filter (isnull(_earlier_rows"
    )
