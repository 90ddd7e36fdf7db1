"""Document fingerprints: bottom-k MinHash sketches of word shingles, using only native Spark expressions.

A sketch is the ``k`` smallest distinct 64-bit hashes of a text's shingles, in ascending order. The sketch of a
union is the bottom-k of the combined sketches, so chunks can be sketched independently and merged. Estimates are
exact while the sketches involved hold fewer than ``k`` hashes; beyond that their error is about ``1 / sqrt(k)``.
(Broder 1997; Beyer et al. 2007.)
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    element_at,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from railgauge.llm.expressions import bind_once
from railgauge.llm.texts import with_struct_fields

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
SHINGLES_PER_CHUNK = 4096

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets."""
    return _bottom_k(concat(left, right), k)


def minhash_sketch(
    text: Column,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    part_shingles: int = SHINGLES_PER_CHUNK,
) -> Column:
    """Compute the sketch of a text in chunks of ``part_shingles``, so the sort size is independent of text length.

    Words are lowercased runs of letters, marks and digits. A text with at least one word but fewer than
    ``shingle_words`` forms a single shingle. A text that is null or has no words has an empty sketch.
    """
    empty_sketch = array().cast("array<bigint>")

    def sketch_words(words: Column) -> Column:
        last_start = greatest(size(words) - shingle_words, lit(0))

        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                *(get(words, start + offset) for offset in range(shingle_words))
            )

        def merge_chunk(acc: Column, start: Column) -> Column:
            return merge(
                acc,
                transform(
                    sequence(start, least(start + part_shingles - 1, last_start)),
                    hash_shingle,
                ),
                k,
            )

        chunk_starts = sequence(lit(0), last_start, lit(part_shingles))
        return when(
            size(words) > 0, aggregate(chunk_starts, empty_sketch, merge_chunk)
        ).otherwise(empty_sketch)

    return bind_once(
        regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), sketch_words
    )


def _comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """Return the hashes of ``sketch`` up to the largest hash of ``other``, or all of them if ``other`` is not full."""
    return when(size(other) < k, sketch).otherwise(
        F.filter(sketch, lambda value: value <= element_at(other, -1))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Returns 1 if both are empty."""
    n_intersection = size(array_intersect(left, right))
    n_union = (
        size(_comparable_hashes(left, right, k))
        + size(_comparable_hashes(right, left, k))
        - n_intersection
    )
    return when(size(left) + size(right) == 0, 1.0).otherwise(n_intersection / n_union)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles of ``query`` that also occur in ``reference``.

    Returns 1 for an empty query, and null if the reference is so much larger that no query hash is comparable.
    """
    ratio = try_divide(
        size(array_intersect(query, reference)),
        size(_comparable_hashes(query, reference, k)),
    )
    return when(size(query) == 0, 1.0).otherwise(ratio)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the normalised k-th smallest hash (the KMV estimator)."""
    kth_quantile = element_at(hashes, -1) / 2.0**64 + 0.5
    return when(size(hashes) < k, size(hashes).cast("double")).otherwise(
        try_divide(lit(k - 1), kth_quantile)
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hexadecimal string with 16 digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def fingerprint(
    docs: DataFrame,
    text: str = "text",
    into: str = "sketch",
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the :func:`minhash_sketch` of column ``text`` as column ``into``, replacing any column of that name.

    All rows and other columns are preserved, and identical texts get identical sketches.
    """
    return with_struct_fields(
        docs, struct(minhash_sketch(col(text), k, shingle_words).alias(into)), [into]
    )


def merge_sketches_by_key(
    sketches_df: DataFrame, key: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged ``sketch`` per value of ``key`` (including null), e.g. per source or per multi-page book.

    Hashes are deduplicated globally, and Spark keeps only each task's ``k`` smallest before shuffling by key, so a
    skewed key with a third of the rows costs no more in that shuffle than any other.
    """
    hashes = sketches_df.select(
        col(key).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    min_hashes = hashes.withColumn("rank", rank).filter(col("rank") <= k)
    return min_hashes.groupBy(col("key").alias(key)).agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
