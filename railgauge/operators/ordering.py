"""Distributed row numbering and ranking that never send a large table or group through a single task.

A plain window sorts each window partition in a single task. Here Spark's distributed sort orders the rows, each
partition is numbered independently, and the total size of the preceding partitions is added as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_first,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from railgauge.operators.lookups import broadcast_if_small
from railgauge.runtime import checkpoint, checkpoint_and_measure

MAX_WINDOW_ROWS = 1_000_000
ROWS_PER_RANGE = 2_048
MAX_RANGE_BOUNDS = 2**16 - 1
TIE_PROBES = 2**16

# monotonically_increasing_id() stores the row's position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, in ascending ``order``.

    End ``order`` with a unique column, so that the numbers are deterministic and a skewed value can be split
    across tasks. The sorted rows are checkpointed, so the numbers survive the loss of an executor.
    """
    return _sort_and_number_rows(rows, order).select(
        *rows.columns, (col("_number") + first).alias(output_col)
    )


def build_row_number_sql(
    rows: str,
    order: Sequence[str],
    output_col: str,
    range_rows: int = ROWS_PER_RANGE,
    max_bounds: int = MAX_RANGE_BOUNDS,
) -> str:
    """Build the SQL equivalent of :func:`with_row_number` for the query ``rows``.

    Nothing is materialized, so a view can use it. It is a sample sort within a single plan. About one row in
    ``range_rows`` is sampled by hash as a range bound, up to ``max_bounds``. Each row finds its range by binary
    search and is numbered within it, offset by the sizes of the preceding ranges. The bounds follow the data
    distribution, so a skewed value is split if ``order`` ends with a unique column. The rows are shuffled once;
    only the bounds and their counts are collected in one task or broadcast.
    """
    search_steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max_bounds.bit_length()))
    )
    sort_key = f"struct({', '.join(order)})"
    # The key is emitted by a generator, above which Spark inlines the bounds into the search instead of each row.
    return f"""
    WITH unnumbered AS ({rows}),
    picked AS (
        SELECT min(struct(hash, key)).key AS bound FROM (SELECT {sort_key} AS key, xxhash64({sort_key}) AS hash FROM unnumbered)
        WHERE pmod(hash, {range_rows}) = 0 GROUP BY pmod(hash DIV {range_rows}, {max_bounds})),
    keyed AS (SELECT *, explode_outer(array({sort_key})) AS _key FROM unnumbered),
    ranged AS (
        SELECT * EXCEPT (_key, _bounds),
               aggregate(array({search_steps}), 0, (at, by) -> IF(get(_bounds, at + by - 1) <= _key, at + by, at)) AS _range
        FROM (SELECT *, (SELECT sort_array(collect_list(bound)) FROM picked) AS _bounds FROM keyed)),
    offsets AS (SELECT _range, sum(count(*)) OVER (ORDER BY _range) - count(*) AS _before FROM ranged GROUP BY _range),
    placed AS (SELECT *, row_number() OVER (PARTITION BY _range ORDER BY {", ".join(order)}) AS _place FROM ranged)
    SELECT /*+ BROADCAST(offsets) */ _before + _place AS {output_col}, * EXCEPT (_range, _place, _before)
    FROM placed LEFT JOIN offsets USING (_range)"""


def rank_within(
    rows: DataFrame,
    groups: Sequence[str],
    ranks: Mapping[str, str],
    most_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add one rank column for each ``{name: numeric column}`` in ``ranks``.

    Each group is ranked in descending order with nulls first. Ties share a rank and leave a gap.
    """
    rows, row_count = checkpoint_and_measure(rows, "count(*)")
    if row_count <= most_window_rows:
        window = Window.partitionBy(*groups)
        return rows.withColumns(
            {
                rank_col: F.rank().over(window.orderBy(desc_nulls_first(value_col)))
                for rank_col, value_col in ranks.items()
            }
        )
    for rank_col, value_col in ranks.items():
        rows = _rank_by_numbering(rows, groups, rank_col, value_col, row_count)
    return rows


def without_ranks(
    rows: DataFrame, groups: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Add null rank columns. Use instead of :func:`rank_within` to keep the plan lazy when ranks are not read."""
    return rows.withColumns(dict.fromkeys(ranks, lit(None).cast("int")))


def top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], highest: bool = True
) -> DataFrame:
    """Return the row with the highest (or lowest) ``order`` for each key; nulls sort lowest.

    This uses an aggregation rather than a window, so a hot key is partially aggregated before the shuffle.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    agg_func = F.max if highest else F.min
    top_rows = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_winner")
    )
    return top_rows.select(*keys, "_winner.*").select(*rows.columns)


def _sort_and_number_rows(
    rows: DataFrame, order: Sequence[Column | str], ties_share: bool = False
) -> DataFrame:
    """Add a zero-based ``_number``. If ``ties_share``, rows tied on ``order`` all get the last tied row's number."""
    sorted_df = rows.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    if ties_share:
        # The sort has already co-located tied rows. Spark shuffles them again only if a key is floating-point.
        sorted_df = sorted_df.withColumn(
            "_place", F.max("_place").over(Window.partitionBy(*order))
        )
    sorted_df = checkpoint(sorted_df).withColumn(
        "_partition", shiftright("_place", _POSITION_BITS)
    )
    offset = F.sum("count").over(Window.orderBy("_partition")) - col("count")
    # Safe to broadcast: one row per partition.
    offsets = broadcast(
        sorted_df.groupBy("_partition")
        .count()
        .select("_partition", offset.alias("_before"))
    )
    row_number = col("_before") + col("_place") % 2**_POSITION_BITS
    return sorted_df.join(offsets, "_partition", "left").withColumn(
        "_number", row_number
    )


def _rank_by_numbering(
    rows: DataFrame,
    groups: Sequence[str],
    rank_col: str,
    value_col: str,
    row_count: int,
) -> DataFrame:
    """Sort ascending with nulls last, then rank each row by the distance from its tie's last row to its group's."""
    salted = _salt_large_ties(rows, [*groups, value_col], row_count).withColumn(
        "_is_null", isnull(value_col)
    )
    numbered = _sort_and_number_rows(
        salted, [*groups, "_is_null", value_col, "_split"], ties_share=True
    )

    # Unsalted ties already carry their last row number. The other ends need one row per group and per salted tie.
    is_salted = isnotnull("_split")
    keyed = numbered.withColumn(
        "_key", struct(*groups, is_salted, when(is_salted, col(value_col)))
    )
    end_positions = keyed.groupBy("_key").agg(F.max("_number").alias("_end"))
    window = Window.partitionBy(*(col("_key")[column] for column in groups))
    end_positions = broadcast_if_small(
        end_positions.withColumn("_group_end", F.max("_end").over(window))
    )
    rank = (
        col("_group_end") - when(is_salted, col("_end")).otherwise(col("_number")) + 1
    )
    return keyed.join(end_positions, "_key", "left").select(
        *rows.columns, rank.cast("int").alias(rank_col)
    )


def _salt_large_ties(
    rows: DataFrame, tie_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Add ``_split``: a salt that lets a sort spread a large tie across tasks, or null for all other rows.

    A tie counts as large if it appears at least twice in a hash-based sample of about ``TIE_PROBES`` rows.
    Sampling bounds the broadcast size and affects only how evenly the rows are distributed.
    """
    row_hash = xxhash64(*rows.columns)
    hashed = rows.withColumn("_tie", xxhash64(*tie_cols))
    sample_df = hashed.filter(row_hash % (row_count // TIE_PROBES + 1) == 0)
    large_ties = broadcast(
        sample_df.groupBy("_tie").agg(count("*").alias("_hits")).filter("_hits > 1")
    )
    salt = when(isnotnull("_hits"), row_hash)
    return hashed.join(large_ties, "_tie", "left").select(
        *rows.columns, salt.alias("_split")
    )
