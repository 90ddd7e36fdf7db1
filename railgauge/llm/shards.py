"""Corpus-wide counts for hashed keys, such as shingles, that are too numerous to shuffle as one row each.

Documents are partitioned into *shards* and keys into *buckets*. Both are bounded in size, so their numbers grow
with the corpus. A shard sends each bucket one packed row of its distinct keys and receives one packed row in
response. This avoids skew: a hot key found in a third of all documents reaches its bucket only once per shard,
and no task ever materializes the list of its documents.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from railgauge.llm.arrays import (
    factorize_hashes,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from railgauge.llm.texts import text_or_empty
from railgauge.runtime import new_workspace_path

SHARD_BYTES = 4 * 2**20

# Estimated row size excluding the text, so that shards of tiny documents are bounded too.
_ROW_OVERHEAD_BYTES = 256

# Only the low bytes of a key are shuffled. Its bucket implies the high bits, and more of them as the corpus
# grows, so the collision probability per key stays at about 3 in a billion at any scale.
_KEY_BYTES = 6

KeyCounts = tuple[np.ndarray, np.ndarray]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared workspace and read it back, so later steps can prune columns."""
    path = new_workspace_path(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def summed(
    rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], object], size: int
) -> np.ndarray:
    """Accumulate batches into an array of ``size`` integers with ``add``, per partition and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(size, np.int64)
        for batch in batches:
            add(partial_sums, batch)
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_sums),
                "total": partial_sums[partial_sums != 0],
            }
        )

    sparse_totals = (
        rows.mapInArrow(sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
    return totals


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    total_bytes = docs.agg(
        F.sum(octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return math.ceil((total_bytes or 1) / shard_bytes)


def hash_shard_id(num_shards: int, *key_columns: Column | str) -> Column:
    return pmod(xxhash64(*key_columns), lit(num_shards)).cast("int").alias("shard")


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 64-bit keys into equal-width buckets, so sorted keys have sorted bucket ids."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int32
    )


def pack_by_bucket(
    sorted_keys: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.Table:
    """Return one row per non-empty bucket, with that bucket's slice of each column packed as binary."""
    bucket_ids = assign_buckets(sorted_keys, buckets)
    offsets = run_offsets(bucket_ids)
    return pa.table(
        {"bucket": bucket_ids[offsets[:-1]]}
        | {name: pack_binary(offsets, values) for name, values in columns.items()}
    )


def with_shard_id(shard: pa.Table, rows: pa.Table) -> pa.Table:
    """Add the source shard's id to ``rows``, so that responses can be routed back to it."""
    return rows.append_column("shard", pa.repeat(shard["shard"][0], len(rows)))


def unpack_in_key_order(
    responses: pa.Table, column: str, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Concatenate the packed responses of all buckets into one array, aligned with the requested keys."""
    return unpack_binary(responses.sort_by("bucket")[column], dtype)[1]


def map_shards_with_global_counts(
    shards: DataFrame,
    buckets: int,
    count_keys: Callable[[pa.Table], KeyCounts],
    process_shard: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``process_shard(shard, totals)`` on each shard, where ``totals`` holds the global counts of its keys.

    ``count_keys(shard)`` returns the shard's distinct keys in ascending order and their local counts; it must
    not depend on row order. ``totals`` is aligned with those keys. The texts are shuffled once, and the shuffle
    output is read twice.
    """

    def build_requests(shard: pa.Table) -> pa.Table:
        keys, counts = count_keys(shard)
        low_bytes = keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
        return with_shard_id(
            shard,
            pack_by_bucket(
                keys, buckets, keys=low_bytes, counts=counts.astype(np.uint32)
            ),
        )

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        offsets, counts = unpack_binary(requests["counts"], np.uint32)
        keys = np.zeros((len(counts), 8), np.uint8)
        keys[:, -_KEY_BYTES:] = unpack_binary(requests["keys"], np.uint8)[1].reshape(
            -1, _KEY_BYTES
        )
        _, key_indices = factorize_hashes(keys.view(np.uint64).ravel())
        totals = np.bincount(key_indices, counts).astype(np.int64)[key_indices]
        return pa.table(
            {
                "shard": requests["shard"],
                "bucket": requests["bucket"],
                "totals": pack_binary(offsets, totals),
            }
        )

    def apply_totals(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return process_shard(shard, unpack_in_key_order(responses, "totals", np.int64))

    requests = shards.groupBy("shard").applyInArrow(
        build_requests, "bucket int, keys binary, counts binary, shard int"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        aggregate_bucket, "shard int, bucket int, totals binary"
    )
    return (
        shards.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(apply_totals, schema)
    )
