import pytest
from pyspark.sql.functions import spark_partition_id

from railgauge.operators.lookups import join_busy_keys_apart
from tests.support import assert_same_rows

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_skewed_join_key_is_spread_across_all_partitions(spark, settings):
    settings(NO_AUTO_BROADCAST_CONF)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id % 5000, 1)) AS key"
    )
    lookup_df = spark.range(9_000).selectExpr(
        "int(nullif(id DIV 2, 2)) AS key", "id AS value"
    )
    joined_df = join_busy_keys_apart(df, lookup_df, ["key"], most_busy_keys=20)
    assert_same_rows(joined_df, df.join(lookup_df, "key"))
    partition_counts = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 7")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == 8 and max(size for _, size in partition_counts) < 2_600
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_skew_join_supports_composite_and_struct_keys(spark, size):
    key_exprs = [
        "named_struct('turn', id % 7, 'hash', binary(string(id % 2))) AS node",
        "string(id % 11) AS `a name`",
    ]
    df = spark.range(size).selectExpr("id", *key_exprs)
    lookup_df = spark.range(100).selectExpr("id AS value", *key_exprs)
    joined_df = join_busy_keys_apart(
        df, lookup_df, ["node", "a name"], most_busy_keys=40
    )
    flattened_columns = ["id", "value", "node.*", "a name"]
    assert_same_rows(
        joined_df.select(flattened_columns),
        df.join(lookup_df, ["node", "a name"]).select(flattened_columns),
    )
