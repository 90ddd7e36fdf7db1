"""Streaming digests of id lists that may be too large to collect into a single row."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHUNK_BITS = 12
_BATCH_ROWS = 10_000


def digest_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Group by ``keys`` and compute the SHA-256 of the sorted, comma-separated integer ids in ``id_col``.

    Id ranges are sorted and serialised in parallel. Hashing is sequential, so a single task then streams over a
    group's ranges, holding one at a time. Null ids are dropped and duplicate ids count once.
    """
    schema = (
        StructType(list(df.select(*keys).schema)).add(output_col, "string").toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for key, group in groupby(chunks, key=lambda chunk: chunk[:-1]):
            digest = hashlib.sha256()
            for i, chunk in enumerate(group):
                digest.update((f",{chunk[-1]}" if i else chunk[-1]).encode())
            yield dict(zip(schema.names, (*key, digest.hexdigest())))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    joined_ids = array_join(
        sort_array(collect_set(id_col)).cast("array<string>"), ","
    ).alias("_listed")
    id_ranges = df.where(col(id_col).isNotNull()).groupBy(
        *keys, shiftright(id_col, _CHUNK_BITS).alias("_range")
    )
    sorted_ranges = (
        id_ranges.agg(joined_ids)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "_range")
    )
    return sorted_ranges.drop("_range").mapInArrow(digest_partition, schema)
