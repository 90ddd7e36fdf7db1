"""Measure each document's similarity to its revision and to the next document.

The next document is the one with the next lower id, wrapping around from the lowest to the highest. Its similarity
is the baseline for interpreting the similarity of the revision.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lead,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    split,
    when,
)

from railgauge.llm import fingerprints
from railgauge.llm.texts import text_or_empty

BYTES_PER_TASK = 24 * 2**20
MAX_RANGES = 1_000_000

_RANGES_PER_TASK = 128
_ROW_OVERHEAD_BYTES = 256


def next_document_value(column: Column | str) -> Column:
    """Return the next document's value of ``column``, for the output of :func:`partition_by_id_range`."""
    return lead(column).over(
        Window.partitionBy("range").orderBy("guest", desc("doc_id"), "text_hash")
    )


def partition_by_id_range(
    docs: DataFrame, task_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Partition ``doc_id`` and ``text`` by id range. Each range ends with a ``guest`` copy of the next one's first row.

    Range boundaries are sampled by hash, up to about ``MAX_RANGES``, and only their ids are collected to the driver.
    Texts are shuffled once, into partitions of about ``task_bytes``. Null texts are treated as empty and null ids
    sort lowest; ties on id are broken by the SHA-256 of the text. Other columns are ignored.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    n_rows, max_id, total_bytes = docs.agg(
        count("*"), F.max("doc_id"), F.sum(octet_length("text"))
    ).first()
    n_partitions = math.ceil(
        ((total_bytes or 0) + n_rows * _ROW_OVERHEAD_BYTES) / task_bytes
    )
    n_partitions = min(
        max(n_partitions, docs.sparkSession.sparkContext.defaultParallelism), MAX_RANGES
    )
    sample_modulus = max(n_rows // min(n_partitions * _RANGES_PER_TASK, MAX_RANGES), 1)
    sampled_ids_df = (
        docs.filter(
            f"doc_id IS NOT NULL AND pmod(xxhash64(doc_id), {sample_modulus}) = 0"
        )
        .select("doc_id")
        .distinct()
    )
    bounds = sorted(
        {max_id or 0, *sampled_ids_df.toArrow()["doc_id"].to_pylist()}, reverse=True
    )
    bounds_col = split(lit(",".join(map(str, bounds))), ",").cast("array<bigint>")

    search_steps = array(
        *(lit(1 << bit) for bit in reversed(range(len(bounds).bit_length())))
    )
    search_key = coalesce("doc_id", lit(bounds[-1]))
    range_id = aggregate(
        search_steps,
        lit(0),
        lambda idx, step: when(
            get(bounds_col, idx + step) >= search_key, idx + step
        ).otherwise(idx),
    )
    is_boundary = lit(max_id is None) | (get(bounds_col, "range") == col("doc_id"))
    guest_flags = when(is_boundary, lit([False, True])).otherwise(lit([False]))
    ranges_df = docs.withColumns(
        {"range": range_id, "text_hash": sha2("text", 256)}
    ).withColumn("guest", explode(guest_flags))
    ranges_df = ranges_df.withColumn(
        "range", pmod(col("range") - col("guest").cast("int"), lit(len(bounds)))
    )
    return ranges_df.repartition(n_partitions, "range")


def compare_revisions(ranges_df: DataFrame) -> DataFrame:
    """Compare each document with its revision and with the next document.

    Expects the output of :func:`partition_by_id_range`, with the revision added as an ``edited`` column.

    Returns ``doc_id``, ``n_chars``, the revision's digest, both fingerprints, the Jaccard estimates ``near_edited``
    and ``near_next``, the containment estimate ``contained_in_edited`` and ``distinct_shingles``. Texts are never
    truncated, null revisions are treated as empty, and duplicate rows are preserved. If there is only one document,
    it is its own next document.
    """
    texts_df = ranges_df.fillna({"edited": ""})
    sketches_df = fingerprints.fingerprint(
        fingerprints.fingerprint(texts_df), "edited", into="edited_sketch"
    )
    sketches_df = sketches_df.withColumns(
        {"n_chars": length("text").cast("long"), "edited_sha256": sha2("edited", 256)}
    )
    sketches_df = (
        sketches_df.drop("text", "edited")
        .withColumn("next_sketch", next_document_value("sketch"))
        .filter(~col("guest"))
    )
    sketch = col("sketch")
    edited_sketch = col("edited_sketch")
    return sketches_df.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.sketch_to_hex(sketch).alias("fingerprint"),
        fingerprints.sketch_to_hex(edited_sketch).alias("edited_fingerprint"),
        fingerprints.estimate_jaccard(sketch, edited_sketch).alias("near_edited"),
        fingerprints.estimate_jaccard(sketch, col("next_sketch")).alias("near_next"),
        fingerprints.estimate_containment(sketch, edited_sketch).alias(
            "contained_in_edited"
        ),
        fingerprints.estimate_distinct_shingles(sketch).alias("distinct_shingles"),
    )
