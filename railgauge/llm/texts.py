"""Executor-side text processing: size-bounded text blocks, word tokenization and Arrow UDF helpers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline_outer, lit
from pyspark.sql.types import StructType

from railgauge.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    release_memory,
    unpack_binary,
)
from railgauge.runtime import repartition_if_small

T = TypeVar("T")

BLOCK_BYTES = 2 * 2**20
BATCH_BYTES = 8 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lookup tables marking which bytes are part of a word. All bytes of non-ASCII characters count as word bytes.
ALPHANUMERIC_MASK = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def prepare_for_arrow_udf(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` if needed to use all cores, and set the Arrow batch size to ``BATCH_BYTES`` if unset.

    Spark's default batch size suits short rows. With documents it uses hundreds of MB of off-heap memory per task.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return repartition_if_small(docs)


@dataclass(frozen=True)
class WordSpans:
    """Word spans for a block of texts: word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` groups them by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.BinaryArray:
        bounds = np.column_stack((self.starts, self.ends)).ravel()
        words_and_gaps = pack_binary(
            np.append(bounds, len(self.data)), np.frombuffer(self.data, np.uint8)
        )
        return words_and_gaps.take(np.arange(0, len(bounds), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        chunks = sliding_uint64(self.data)

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(bytes_left, 8)).view(np.uint64)
            return mix64(
                (chunks[starts] << unused_bits)
                + bytes_left.view(np.uint64) * ODD_MULTIPLIER
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and hashes of all ``size``-word shingles. A shorter, non-empty text yields one."""
        word_counts = np.diff(self.offsets)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - size + 1, 1), 0
        )
        padded_offsets = lengths_to_offsets(np.maximum(word_counts, size))
        padded = np.zeros(padded_offsets[-1] + size, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = self.hashes()
        rolling_hashes = padded[:-size].copy()
        for shift in range(1, size):
            rolling_hashes *= ODD_MULTIPLIER
            rolling_hashes += padded[shift : shift - size]
        return lengths_to_offsets(shingle_counts), mix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        )


@dataclass(frozen=True)
class Texts:
    """A block of texts in one contiguous UTF-8 buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        offsets, data = unpack_binary(column, np.uint8)
        return cls(data.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[str]:
        return (
            self.data[start:end].decode(errors="replace")
            for start, end in pairwise(self.offsets.tolist())
        )

    def words(self, word_mask: bytes = ALPHANUMERIC_MASK) -> WordSpans:
        """Split each text into maximal runs of word bytes, lowercasing ASCII letters only."""
        is_word_byte = np.frombuffer(
            b"\0" + self.data.translate(word_mask) + b"\0", bool
        )
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return WordSpans(
            self.data.lower(), starts, ends, np.searchsorted(starts, self.offsets)
        )


def iter_text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield ``(row slice, texts)`` blocks of about ``block_bytes`` from a batch. Texts are never split."""
    offsets, _ = unpack_binary(column, np.uint8)
    block_starts = np.flatnonzero(np.diff(offsets[:-1] // block_bytes, prepend=-1))
    for start, end in pairwise([*block_starts.tolist(), len(column)]):
        yield slice(start, end), Texts.of(column[start:end])
    release_memory()


def with_struct_fields(
    df: DataFrame, struct_column: Column, field_names: list[str]
) -> DataFrame:
    """Expand the fields of a struct into columns, replacing any existing columns with the same names.

    Using a generator expression stops Spark from re-evaluating the struct in each downstream filter.
    """
    other_columns = df.drop(*field_names).columns
    return df.select(
        *(col("`" + name.replace("`", "``") + "`") for name in other_columns),
        inline_outer(array(struct_column))
    )


def map_text_blocks_with_setup(
    docs: DataFrame,
    setup: Callable[[], T],
    compute: Callable[[T, Texts], pa.StructArray],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, computed block by block from ``text``. Only the text leaves the JVM.

    ``setup`` runs once per task, and its result is passed to ``compute`` with every block.
    """
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_state = setup()
        for batch in batches:
            for _, texts in iter_text_blocks(batch, block_bytes):
                yield compute(task_state, texts)

    return with_struct_fields(docs, compute_blocks(text_bytes()), output_schema.names)


def map_text_blocks(
    docs: DataFrame,
    compute: Callable[[Texts], pa.StructArray],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like :func:`map_text_blocks_with_setup`, but without a per-task setup step."""
    return map_text_blocks_with_setup(
        docs, lambda: None, lambda _, texts: compute(texts), schema, block_bytes
    )
