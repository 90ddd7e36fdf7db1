"""Helpers for lookup joins, such as looking up a station by its code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from railgauge.runtime import checkpoint_and_measure

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_HOT_KEYS = 1_000


def build_lookup_table(
    rows: DataFrame, key: str, id_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return ``key`` and ``value_cols`` from the row with the lowest id per key, so that a join cannot fan out.

    Spark broadcasts the table if it is small. Otherwise it splits the skewed partitions of the other side, but
    only when both sides are shuffled just for the join. The key is therefore taken from the selected row rather
    than the grouping column, whose partitioning the join would otherwise reuse.
    """
    first_row = F.min(struct(col(id_col).alias("_id"), key, *value_cols))
    return (
        rows.groupBy(key).agg(first_row.alias("_first")).select("_first.*").drop("_id")
    )


def broadcast_if_small(
    rows: DataFrame, most_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure one side of a join and add a broadcast hint if its size is at most ``most_bytes``.

    Use this after a selective filter on a large table. Spark cannot estimate the filtered size in advance,
    and would shuffle the other side before finding out.
    """
    rows, size_bytes = checkpoint_and_measure(
        rows, f"sum(octet_length(to_json(struct({', '.join(rows.columns)}))))"
    )
    return broadcast(rows) if size_bytes <= most_bytes else rows


def join_busy_keys_apart(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    most_busy_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Perform a skew-aware inner join, using a broadcast join for hot keys and shuffling only the other keys.

    A frequent-items pass finds at most ``most_busy_keys`` hot keys, including every key in more than
    ``1 / most_busy_keys`` of ``rows``. Their rows in ``table`` are broadcast, so it must have a bounded number of
    small rows per key. Both inputs are scanned more than once and should be materialized tables.
    """
    dtypes = dict(rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'CAST(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    hot_hashes = (
        rows.selectExpr(f"{key_hash} AS key")
        .freqItems(["key"], 1 / most_busy_keys)
        .first()[0]
    )
    if not hot_hashes:
        return rows.join(table, list(keys))
    is_hot = expr(
        f"{key_hash} IN ({', '.join(f'{hot_hash}L' for hot_hash in hot_hashes)})"
    )
    hot_joined = rows.filter(is_hot).join(broadcast(table.filter(is_hot)), list(keys))
    return hot_joined.unionByName(
        rows.filter(~is_hot).join(table.filter(~is_hot), list(keys))
    )
