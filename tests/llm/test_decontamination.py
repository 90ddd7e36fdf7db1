import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, udf

from railgauge.llm import queries
from railgauge.llm.decontamination import (
    Items,
    Shard,
    drop_contaminated,
    find_contamination,
    build_suffix_array,
)
from railgauge.llm.texts import Texts
from railgauge.operators.columns import create_small_dataframe
from tests.llm.support import collect_by_doc_id, column, documents, random_words, sha256
from tests.support import to_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"
PROMPT = "Answer the following question by choosing exactly one of the options:"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(
    texts: dict, items: list[tuple], ngram_size: int
) -> dict[int, tuple]:
    """Return each text's word count, matched word count and matched item ids using brute-force n-gram lookup."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    sizes, expected = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        item_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        expected[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, item_ids - {None})),
        )
    return expected


def reference_longest_matches(
    text: str, items: list[tuple], ngram_size: int
) -> list[tuple]:
    words, matches = split_words(text), []
    for item_id, item_text in items:
        item_words, max_end = split_words(item_text), 0
        item_ngrams = {
            tuple(item_words[start:end])
            for start in range(len(item_words))
            for end in range(start + 1, len(item_words) + 1)
        }
        for start in range(len(words)):
            end = max(
                [
                    end
                    for end in range(start, len(words) + 1)
                    if tuple(words[start:end]) in item_ngrams
                ],
                default=0,
            )
            if end - start >= min(ngram_size, len(item_words)) and end > max_end:
                matches.append((start, end - start, str(item_id)))
                max_end = end
    spans = {(start, start + length) for start, length, _ in matches}
    maximal_spans = [
        (a, b)
        for a, b in sorted(spans)
        if not any(c <= a and b <= d for c, d in spans - {(a, b)})
    ]
    return [
        min(match for match in matches if match[:2] == (start, end - start))
        for start, end in maximal_spans
    ]


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_is_sorted(tokens):
    assert build_suffix_array(np.array(tokens, np.int32)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


@pytest.mark.parametrize("sizes", [(10**6, 10**6), (150, 100, 700)])
def test_matches_equal_brute_force_regardless_of_sharding(spark, sizes):
    rng = random.Random(7)
    texts = {
        i: " ".join(random_words(rng, rng.randrange(50), 2 + i % 3)) for i in range(60)
    }
    items = [
        (i, " ".join(random_words(rng, rng.randrange(16), 2 + i % 4)))
        for i in range(25)
    ]
    docs_df = documents(spark, texts.items())
    benchmark_df = create_small_dataframe(spark, items, ITEMS_SCHEMA)
    result = collect_by_doc_id(find_contamination(docs_df, benchmark_df, 4, *sizes))
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids) for doc_id, row in result.items()
    } == reference_contamination(texts, items, 4)
    assert all(
        result[doc_id].matches == reference_longest_matches(text, items, 4)
        for doc_id, text in texts.items()
    )


def test_handles_edge_case_items_and_texts(spark):
    items = [
        (9, "Alpha-BETA"),
        (9, "Alpha-BETA"),
        (9, "gamma"),
        (10, "beta"),
        (None, "Émile"),
        (3, None),
        (4, "?!"),
    ]
    texts = dict(
        enumerate(
            [None, "", "x alpha", "beta_gamma", "ALPHA, beta gamma", "émile Émile"]
        )
    )
    result = collect_by_doc_id(
        find_contamination(
            documents(spark, texts.items()).coalesce(1),
            create_small_dataframe(spark, items, ITEMS_SCHEMA),
        )
    )
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids) for doc_id, row in result.items()
    } == reference_contamination(texts, items, 10)
    assert result[4].item_ids == ["10", "9"] and result[5].matches == [(1, 1, None)]


def test_handles_long_and_repetitive_items_and_texts(spark):
    words = random_words(random.Random(8), 200_000)
    benchmark_df = create_small_dataframe(
        spark, [(1, " ".join(words[-3_000:])), (2, "la " * 200)], ITEMS_SCHEMA
    )
    result = collect_by_doc_id(
        find_contamination(
            documents(spark, [" ".join(words), "la " * 20_000]), benchmark_df
        )
    )
    assert result[0].matches == [(197_000, 3_000, "1")] and result[1].n_hit == 20_000


def test_shared_prompt_yields_one_match_per_occurrence_with_bounded_memory():
    def tokenize(texts):
        return Texts.of(pa.array(texts, pa.binary())).words()

    items = Items.of(0, tokenize(f"{PROMPT} q{i}" for i in range(4_000)), 10)
    tracemalloc.start()
    shard = Shard(tokenize(f"d{i} {PROMPT}" for i in range(28_000)), 10)
    shard.search(items)
    matches, (_, peak_bytes) = (
        shard.matches(pa.array(range(4_000))),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert (
        matches.to_pylist() == [[{"start": 1, "length": 11, "item_id": 0}]] * 28_000
        and peak_bytes < 60 * 2**20
    )


def test_reports_all_items_with_shared_prompt_in_single_corpus_scan(spark):
    benchmark_df = create_small_dataframe(
        spark, [(i, f"{PROMPT} q{i}") for i in range(4_000)], ITEMS_SCHEMA
    )
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: rows_read.add(1) or text).asNondeterministic()
    docs_df = spark.range(2_000, numPartitions=8).select(
        col("id").alias("doc_id"), counting_udf(lit(PROMPT)).alias("text")
    )
    summary_df = (
        find_contamination(docs_df, benchmark_df, block_bytes=50_000)
        .groupBy("n_hit", "n_items", "items_sha256")
        .count()
    )
    assert to_sorted_tuples(summary_df) == [
        (11, 4_000, sha256(",".join(sorted(map(str, range(4_000))))), 2_000)
    ]
    assert rows_read.value == 2_000


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, "a leak"),
            (1, "clean"),
            (None, "leak"),
            (None, "ok"),
            (2, None),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, create_small_dataframe(spark, [(1, "leak")], ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        [(1, "clean"), (None, "ok"), (2, None), (2, None)]
    )
    assert (
        drop_contaminated(
            docs_df, create_small_dataframe(spark, [], ITEMS_SCHEMA)
        ).count()
        == 6
    )
    assert column(
        find_contamination(
            documents(spark, ["a b"]), create_small_dataframe(spark, [], ITEMS_SCHEMA)
        ),
        "n_words",
    ) == [2]


def test_contamination_query_matches_brute_force(spark, data_dir, sample_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    expected = {
        doc_id: (n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, item_ids) in reference_contamination(
            sample_texts, items, 10
        ).items()
    }
    assert {
        doc_id: row[1:6]
        for doc_id, row in collect_by_doc_id(
            queries.contamination(spark, data_dir)
        ).items()
    } == expected
    assert any(row[-1] for row in expected.values())
