import random

import pytest
from pyspark.sql.functions import concat_ws

from railgauge.llm.revisions import (
    compare_revisions,
    partition_by_id_range,
    next_document_value,
)
from tests.llm.support import (
    documents,
    random_words,
    uses_python_worker,
    sha256,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def jaccard(left: str, right: str) -> float:
    union = shingles(left) | shingles(right)
    return len(shingles(left) & shingles(right)) / len(union) if union else 1.0


def compared(spark, rows: list[tuple]):
    """Compare each text with a revision created by appending the next document's text."""
    partitioned_df = partition_by_id_range(
        with_conflicting_columns(documents(spark, rows))
    )
    return compare_revisions(
        partitioned_df.withColumn(
            "edited", concat_ws(" ", "text", next_document_value("text"))
        )
    )


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None],
        [None, None],
        [5, 5, None],
        [*range(-300, 400), *range(50), None, None, 2**62],
    ],
    ids=len,
)
def test_similarities_match_exact_shingle_jaccard(spark, ids):
    rng = random.Random(len(ids))
    texts = [
        " ".join(random_words(rng, rng.randrange(50), vocabulary=3)) or None
        for _ in ids
    ]
    rows = [*zip(ids, texts), *list(zip(ids, texts))[3:9]]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0), sha256(row[1] or ""))
    )
    sorted_rows, expected = [(doc_id, text or "") for doc_id, text in sorted_rows], []
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        edited = f"{text} {next_text}"
        expected.append(
            (
                doc_id,
                len(text),
                sha256(edited),
                jaccard(text, edited),
                jaccard(text, next_text),
            )
        )
    result = compared(spark, rows)
    assert_same_rows(
        result.select("doc_id", "n_chars", "edited_sha256", "near_edited", "near_next"),
        expected,
    )
    assert not uses_python_worker(result)


def test_very_long_texts_are_sketched_without_truncation(spark):
    words = random_words(random.Random(19), 90_000)
    for row in compared(
        spark, [(1, " ".join(words[:60_000])), (2, " ".join(words[30_000:]))]
    ).collect():
        assert (row.near_edited, row.near_next) == pytest.approx(
            (2 / 3, 1 / 3), abs=0.12
        )


def test_partition_count_scales_with_input_bytes(spark):
    docs = documents(spark, ["x" * 100_000] * 100)
    assert partition_by_id_range(docs, task_bytes=50_000).rdd.getNumPartitions() == 201
