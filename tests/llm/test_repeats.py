import random
import re

import pytest

from railgauge.llm import queries
from railgauge.llm.repeats import remove_repeats
from tests.llm.support import collect_by_doc_id, documents, sha256
from tests.support import to_sorted_tuples


def reference_repeats(texts: dict, window: int) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                removal_mask[i : i + window] = b"x" * window
            seen.add(data[i : i + window])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        expected[doc_id] = (
            doc_id,
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        )
    return expected


def make_overlapping_texts(window: int) -> dict[int, str]:
    """Generate texts that repeat roughly window-sized passages within and across documents, plus periodic texts."""
    rng = random.Random(window)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("abcdé \0", k=rng.randrange(max_length)))

    passages = [random_text(3 * window) for _ in range(8)] + [
        "a" * 2 * window,
        "ab" * window,
    ]
    texts = [
        "".join(random_text(window) + rng.choice(passages) for _ in range(i % 4))
        for i in range(90)
    ]
    texts += [
        None,
        "",
        "z" * (window - 1),
        "z" * (window - 1),
        "y" * window,
        "y" * window,
        *[texts[3]] * 40,
    ]
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    ("window", "limits"),
    [
        (100, {}),
        (100, {"shard_bytes": 6_000}),
        (100, {"shard_bytes": 20_000, "common_anchor": 5, "sort_bytes": 1}),
        (21, {"shard_bytes": 6_000, "common_anchor": 12}),
        (5, {"shard_bytes": 6_000}),
    ],
)
def test_results_match_brute_force_regardless_of_partitioning(
    spark, settings, window, limits
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = make_overlapping_texts(window)
    assert collect_by_doc_id(
        remove_repeats(documents(spark, texts.items()), window, **limits)
    ) == reference_repeats(texts, window)


def test_windows_do_not_cross_documents_and_adjacent_spans_merge(spark):
    texts = dict(enumerate(["ab", "cd", "abcd", "wxyz", "abcdwxyz", "wxyz"]))
    result = collect_by_doc_id(
        remove_repeats(documents(spark, texts.items()), window=4)
    )
    assert [result[doc_id].removed for doc_id in texts] == [
        [],
        [],
        [],
        [],
        [(0, 8)],
        [(0, 4)],
    ]


def test_null_ids_sort_last_and_duplicate_rows_count_as_repeats(spark):
    docs = documents(
        spark,
        [(None, "same text"), (7, "same text"), (7, "same text"), (None, "other")],
    )
    expected = [(None, b""), (7, b"same text"), (7, b""), (None, b"other")]
    assert to_sorted_tuples(
        remove_repeats(docs, window=4), "doc_id", "kept"
    ) == to_sorted_tuples(expected)


def test_removes_repeats_from_very_long_texts(spark):
    text = random.Random(9).randbytes(200_000).hex()
    result = collect_by_doc_id(
        remove_repeats(documents(spark, [text, "a" * 500_000, f"<{text[100_000:]}>"]))
    )
    assert [result[doc_id].kept for doc_id in range(3)] == [text.encode(), b"a", b"<>"]


def test_query_matches_brute_force(spark, data_dir, sample_texts):
    expected = {
        doc_id: (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_repeats(
            sample_texts, 100
        ).values()
    }
    assert collect_by_doc_id(queries.repeated_passages(spark, data_dir)) == expected
