import random

import pytest
from pyspark.sql.functions import array, col

from railgauge.llm import fingerprints
from railgauge.operators.columns import create_small_dataframe
from tests.llm.support import column, documents, random_words, uses_python_worker


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def compute_estimates(spark, pairs: list[tuple]) -> list[tuple]:
    df = create_small_dataframe(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, text string, other string",
    )
    df = fingerprints.fingerprint(fingerprints.fingerprint(df), "other", into="second")
    left_sketch = col("sketch")
    right_sketch = col("second")
    estimates = array(
        fingerprints.estimate_jaccard(left_sketch, right_sketch),
        fingerprints.estimate_containment(left_sketch, right_sketch),
        fingerprints.estimate_distinct_shingles(left_sketch),
    )
    assert not uses_python_worker(df.select(estimates))
    return list(map(tuple, column(df.withColumn("values", estimates), "values")))


@pytest.mark.parametrize(("n_words", "tolerance"), [(60, 1e-12), (20_000, 0.15)])
def test_estimates_are_exact_for_short_texts_and_approximate_for_long_texts(
    spark, n_words, tolerance
):
    words = random_words(random.Random(3), 3 * n_words)
    offsets = range(0, n_words + 1, n_words // 4)
    pairs = [
        (" ".join(words[:n_words]), " ".join(words[offset : 2 * n_words]))
        for offset in offsets
    ]
    for pair, (jaccard, containment, distinct_count) in zip(
        pairs, compute_estimates(spark, pairs)
    ):
        left, right = map(shingles, pair)
        assert jaccard == pytest.approx(
            len(left & right) / len(left | right), abs=tolerance
        )
        assert containment == pytest.approx(
            len(left & right) / len(left), abs=tolerance
        )
        assert distinct_count == pytest.approx(len(left), rel=2 * tolerance)


def test_handles_empty_short_and_repetitive_texts(spark):
    pairs = [
        (None, ""),
        ("?!", "a"),
        ("a", None),
        ("Ünï, b", "ünï b"),
        ("a b", "b a"),
        ("x " * 10_000, "x " * 5),
    ]
    assert compute_estimates(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_merged_chunk_sketches_equal_full_document_sketch(spark):
    words = random_words(random.Random(4), 3_000, vocabulary=5)
    full_doc_df = documents(spark, [" ".join(words)])
    expected, chunked_sketch = full_doc_df.select(
        fingerprints.minhash_sketch(col("text")),
        fingerprints.minhash_sketch(col("text"), part_shingles=7),
    ).first()
    chunks = [
        (key, " ".join(words[start : start + 104]))
        for start in range(0, 3_000, 100)
        for key in (None, 1, 1)
    ]
    merged_df = fingerprints.merge_sketches_by_key(
        fingerprints.fingerprint(documents(spark, [*chunks, (2, None)])), "doc_id"
    )
    assert len(expected) == fingerprints.SKETCH_SIZE and chunked_sketch == expected
    assert dict(merged_df.collect()) == {None: expected, 1: expected, 2: []}
