import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_first,
    explode,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from railgauge.operators import ordering
from railgauge.operators.lookups import broadcast_if_small
from railgauge.operators.ordering import (
    with_row_number,
    build_row_number_sql,
    rank_within,
    top_row_per_key,
)
from tests.support import assert_same_rows, get_shuffled_columns, to_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one line and a third share one score."""
    return spark.range(20_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN concat('\"ก\\\\', id % 5) END AS line",
        "IF(id % 11 = 0, NULL, id % 4 = 0) AS flag",
        "CASE WHEN id % 3 = 0 THEN 2.5D WHEN id % 5 > 0 THEN (hash(id) % 900) / 7 END AS score",
        "CAST(hash(id, 1) % 50 / 3 AS decimal(38,12)) AS amount",
        "date_add(DATE '1500-01-01', int(id % 3) * 100000) AS day",
    )


def test_row_numbers_match_global_sort(skewed):
    sort_columns = ["day", "line", "id"]
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.orderBy(*sort_columns)).cast("long") + 2**40 - 1
    )
    assert_same_rows(
        with_row_number(skewed, sort_columns, "n", first=2**40), expected_df
    )


def test_row_numbers_are_consecutive_with_tied_sort_keys(skewed):
    assert to_sorted_tuples(with_row_number(skewed, ["line"], "n"), "n") == [
        (n,) for n in range(1, 20_001)
    ]


@pytest.mark.parametrize(
    ("range_rows", "most_bounds"), [(1, 1), (1, 1_000), (50, 2**16 - 1), (10**9, 7)]
)
def test_sql_row_numbers_match_global_sort_for_any_range_partitioning(
    skewed, range_rows, most_bounds
):
    sort_columns = ["day", "line", "score", "id"]
    expected_df = skewed.select(
        row_number().over(Window.orderBy(*sort_columns)).cast("long"), "*"
    )
    query = build_row_number_sql(
        "SELECT * FROM {rows}", sort_columns, "n", range_rows, most_bounds
    )
    assert_same_rows(skewed.sparkSession.sql(query, rows=skewed), expected_df)


@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_sql_row_numbers_are_consecutive_with_tied_sort_keys(skewed, size):
    query = build_row_number_sql("SELECT * FROM {rows}", ["line"], "n", range_rows=1)
    numbered_df = skewed.sparkSession.sql(query, rows=skewed.filter(col("id") < size))
    assert to_sorted_tuples(numbered_df, "n") == [(n,) for n in range(1, size + 1)]


def test_row_numbering_spreads_hot_key_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(skewed, ["line", "id"], "n").withColumn(
        "task", spark_partition_id()
    )
    partition_counts_df = numbered_df.groupBy("task").agg(
        count_if((col("line") == "hot") & (col("n") > 0)).alias("hot")
    )
    assert max(row.hot for row in partition_counts_df.collect()) < 10_000


@pytest.mark.parametrize("most_window_rows", [70, 3_000, 1_000_000])
def test_ranks_match_window_rank(skewed, most_window_rows):
    rank_columns = {"by_score": "score", "by_amount": "amount"}
    window = Window.partitionBy("line", "flag")
    expected_df = skewed.withColumns(
        {
            name: rank().over(window.orderBy(desc_nulls_first(by)))
            for name, by in rank_columns.items()
        }
    )
    assert_same_rows(
        rank_within(skewed, ["line", "flag"], rank_columns, most_window_rows),
        expected_df,
    )


@pytest.mark.parametrize("most_bytes", [0, 2**20])
def test_split_and_unsplit_ties_match_window_rank_with_duplicates_and_special_floats(
    skewed, monkeypatch, most_bytes
):
    monkeypatch.setattr(ordering, "TIE_PROBES", 50)
    monkeypatch.setattr(
        ordering, "broadcast_if_small", lambda df: broadcast_if_small(df, most_bytes)
    )
    special_scores = explode(
        lit([float("nan"), float("inf"), float("-inf"), -0.0, 0.0])
    )
    input_df = skewed.union(skewed.filter("id < 500")).union(
        skewed.filter("id < 500").withColumn("score", special_scores)
    )
    score_window = Window.partitionBy("line", "flag").orderBy(desc_nulls_first("score"))
    ranked_df = rank_within(input_df, ["line", "flag"], {"rank": "score"}, 70)
    columns = ("id", "string(score)", "rank")
    assert_same_rows(
        ranked_df.selectExpr(*columns),
        input_df.withColumn("rank", rank().over(score_window)).selectExpr(*columns),
    )


@pytest.mark.parametrize(("by", "times"), [("amount", 1), ("score", 2)])
def test_ranking_shuffles_large_table_once_for_decimals_and_twice_for_doubles(
    skewed, monkeypatch, by, times
):
    shuffles = []
    original_checkpoint = ordering.checkpoint

    def checkpoint_spy(df):
        shuffles.extend(get_shuffled_columns(df))
        return original_checkpoint(df)

    monkeypatch.setattr(ordering, "checkpoint", checkpoint_spy)
    ranked_df = rank_within(skewed, ["line", "flag"], {"rank": by}, 70)
    assert (
        sum("id" in columns for columns in shuffles + get_shuffled_columns(ranked_df))
        == times
    )


def test_ranking_spreads_large_tie_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = rank_within(
        spark.range(9_000).selectExpr("id", "1 AS month", "7 AS value"),
        ["month"],
        {"r": "value"},
        99,
    )
    assert to_sorted_tuples(ranked_df.select("r").distinct()) == [(1,)]
    assert (
        max(
            size
            for _, size in ranked_df.groupBy(spark_partition_id()).count().collect()
        )
        < 3_000
    )


def test_nulls_rank_first_and_ties_leave_a_gap(spark):
    df = spark.createDataFrame(
        [(1, None), (1, 10), (1, 10), (1, 5)], "month int, value int"
    )
    for max_window_rows in (1, 100):
        ranked_df = rank_within(df, ["month"], {"rank": "value"}, max_window_rows)
        assert to_sorted_tuples(ranked_df, "rank", "value") == [
            (1, None),
            (2, 10),
            (2, 10),
            (4, 5),
        ]


def test_top_row_per_key_takes_all_columns_from_the_same_row(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", 2, None), ("a", 1, 9)], "key string, at int, value int"
    )
    assert to_sorted_tuples(top_row_per_key(df, ["key"], ["at"])) == [("a", 2, None)]
    assert to_sorted_tuples(top_row_per_key(df, ["key"], ["at"], highest=False)) == [
        ("a", None, 1)
    ]
