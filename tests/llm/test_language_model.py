import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from railgauge.llm import language_model, queries
from railgauge.llm.arrays import mix64
from railgauge.llm.bloom import PackedBloomFilters, build_bloom_filter
from tests.llm.support import collect_by_doc_id, column, documents, random_words

END_TOKEN = b" "


def tokenize_text(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def ngrams_per_token(text: str | None, order: int) -> list[list[tuple]]:
    tokens = [END_TOKEN, *tokenize_text(text)]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def reference_scores(train_texts: list, texts: dict, order: int) -> dict[int, tuple]:
    """Return each text's token count, in-vocabulary token count, baseline score and model score.

    N-gram counts are held in a dictionary, so the model score is free of Bloom filter false positives.
    """
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in ngrams_per_token(text, order)
        for ngram in ngrams
    )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def quantized_count(ngram: tuple) -> float:
        return (
            (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2 if counts[ngram] else 0
        )

    quantized_total = (
        sum(quantized_count(ngram) + 1 for ngram in counts if len(ngram) == 1) + 1
    )

    def interpolated_probability(ngrams: list[tuple]) -> float:
        probability = (quantized_count(ngrams[0]) + 1) / quantized_total
        for ngram in ngrams[1:]:
            if context_count := quantized_count(ngram[:-1]):
                weight = (
                    language_model.CONTEXT_WEIGHT
                    * context_count
                    / (context_count + language_model.CONTEXT_HALF_SATURATION)
                )
                probability = (
                    weight * quantized_count(ngram) / context_count
                    + (1 - weight) * probability
                )
        return min(probability, 1)

    return {
        doc_id: (
            len(tokenize_text(text)),
            sum((token,) in counts for token in tokenize_text(text)),
            sum(
                math.log10((counts[token,] + 1) / total)
                for token in tokenize_text(text)
            ),
            sum(
                math.log10(interpolated_probability(ngrams))
                for ngrams in ngrams_per_token(text, order)
            ),
        )
        for doc_id, text in texts.items()
    }


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    keys = mix64(np.arange(100_000, dtype=np.uint64))
    counts = np.random.default_rng(14).zipf(1.7, 50_000)
    filter_bytes = np.frombuffer(build_bloom_filter(keys[:50_000], counts), np.uint8)
    levels = PackedBloomFilters(
        np.array([0, 0, len(filter_bytes)]), filter_bytes
    ).levels(keys, np.ones(len(keys), int))
    errors = levels - np.array(
        [int(count).bit_length() for count in counts] + [0] * 50_000
    )
    assert errors.min() == 0 and np.mean(errors > 0) < 0.012


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model_with_and_without_broadcast(spark, order):
    rng = random.Random(15)
    texts = [" ".join(random_words(rng, 300, vocabulary=5 + i)) for i in range(60)]
    texts += [
        None,
        "",
        "W1\tw2\x0bw3\r\n",
        "É é\u00a0x \x1c",
        "w1 " * 100_000,
        "unheard-of",
    ]
    train_texts = texts[10:-2]
    docs_df = documents(spark, texts)
    model = language_model.train(
        documents(spark, train_texts), order, shard_bytes=10_000
    )
    result = collect_by_doc_id(language_model.score(docs_df, model))
    assert (
        collect_by_doc_id(
            language_model.score(
                docs_df, model, most_broadcast_bytes=0, shard_bytes=30_000
            )
        )
        == result
    )
    for doc_id, (*exact_metrics, expected_score) in reference_scores(
        train_texts, dict(enumerate(texts)), order
    ).items():
        assert list(result[doc_id][1:4]) == pytest.approx(exact_metrics, rel=1e-10)
        assert result[doc_id].score == pytest.approx(expected_score, rel=0.01, abs=0.35)


def test_bucketed_scoring_matches_broadcast_when_buckets_lack_unigrams_or_are_empty(
    spark,
):
    texts = ["a b", "b a b", None, "c"]
    model = language_model.train(documents(spark, texts[:3]), 3, shard_bytes=40)
    docs_df = documents(spark, texts)
    result = collect_by_doc_id(
        language_model.score(docs_df, model, most_broadcast_bytes=0)
    )
    assert model.buckets > 30 and result == collect_by_doc_id(
        language_model.score(docs_df, model)
    )
    assert [result[doc_id].n_known for doc_id in range(4)] == [3, 4, 1, 1]


def test_token_probabilities_sum_to_one(spark):
    # Every count is at the lower bound of its quantization level, where it is overestimated the most.
    words = [f"w{i}" for i in range(300)]
    model = language_model.train(documents(spark, [" ".join(words)] * 64), order=1)
    end_token_score, *scores_with_end_token = column(
        language_model.score(documents(spark, ["", *words, "unknown"]), model), "score"
    )
    assert 10**end_token_score + sum(
        10 ** (score - end_token_score) for score in scores_with_end_token
    ) == pytest.approx(1, abs=0.02)


def test_word_order_affects_model_score_but_not_baseline(spark):
    model = language_model.train(documents(spark, ["the train leaves at noon"] * 500))
    fluent, scrambled = (
        language_model.score(
            documents(spark, ["the train leaves at noon", "noon at leaves train the"]),
            model,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        fluent.base_score == pytest.approx(scrambled.base_score)
        and fluent.score > scrambled.score + 3
    )


@pytest.mark.parametrize("most_broadcast_bytes", [0, 10**6])
def test_empty_model_scores_zero(spark, most_broadcast_bytes):
    model = language_model.train(documents(spark, []))
    assert column(
        language_model.score(documents(spark, ["a b"]), model, most_broadcast_bytes),
        "score",
    ) == [0]


def test_query_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(
    spark, data_dir, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [
        text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids
    ]
    n_train_tokens = sum(len(tokenize_text(text)) for text in train_texts)
    result = collect_by_doc_id(queries.language_model_scores(spark, data_dir))
    assert result.keys() == sample_texts.keys()
    for doc_id, (n_tokens, n_known, base_score, _) in reference_scores(
        train_texts, sample_texts, order=1
    ).items():
        assert result[doc_id][1:5] == (
            doc_id in held_out_ids,
            n_tokens,
            n_known,
            n_train_tokens,
        )
        assert result[doc_id].base_score == pytest.approx(base_score, rel=1e-12)
    assert (
        sum(result[doc_id].score - result[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )
