import os
import random
import string
from collections import Counter
from itertools import accumulate, pairwise, product

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from railgauge.llm import queries, tokenizer_pair
from railgauge.llm.arrays import lengths_to_offsets
from railgauge.llm.galloping import mutual_lower_bounds
from railgauge.llm.texts import Texts
from railgauge.llm.token_alignment import PairCounts, align_corpus, align_tokens
from railgauge.llm.tokenizer_pair import Encoder, TokenizerPair
from tests.llm.support import collect_by_doc_id, documents, sha256
from tests.support import assert_same_rows

TOKEN_END_OFFSETS = st.sets(st.integers(1, 300))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a",
    "a ",
    " a  b ",
    "\n",
    "it's 12345 \t\r\n done",
    "<|endoftext|> <s></s> <unk> <0x41>",
    "lower ▁ block",
    "\0 \x7f \x85 \xa0 x",
    "é e\u0301 ﬁ 😀👍🏽 ",
    "没有空格的文字" * 40,
    "\ufeff \u3000 \ufffd \U0010ffff",
    "=" * 999,
    "ab" * 500,
    "ha" * 400 + "h",
    " " * 300 + "x",
]


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def tokenize(pair):
    """Return a reference tokenizer giving each library's token IDs and end offsets for the whole text.

    All four lists are empty if the text is null, empty or does not round-trip through SentencePiece.
    """
    byte_level = Tokenizer.from_str(pair.byte_level)
    sp_processor = SentencePieceProcessor(model_proto=pair.pieces)
    byte_level.encode_special_tokens = True

    def piece_bytes(piece_id: int) -> bytes:
        piece = sp_processor.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_processor.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def encode_with_both(text: str | None) -> tuple[list[int], ...]:
        a_encoding = byte_level.encode(f" {text}", add_special_tokens=False)
        b_ids = sp_processor.encode(text or "")
        if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], []
        return (
            a_encoding.ids,
            list(accumulate(map(len, a_encoding.tokens))),
            b_ids,
            list(accumulate(len(piece_bytes(piece_id)) for piece_id in b_ids)),
        )

    return encode_with_both


def aligned_token_groups(
    a_ids: list[int], a_ends: list[int], b_ids: list[int], b_ends: list[int]
) -> list[tuple[list, list]]:
    shared_ends = set(a_ends) & set(b_ends)
    a_cuts, b_cuts = (
        [0, *(i + 1 for i, end in enumerate(ends) if end in shared_ends)]
        for ends in (a_ends, b_ends)
    )
    return [
        (a_ids[slice(*a_range)], b_ids[slice(*b_range)])
        for a_range, b_range in zip(pairwise(a_cuts), pairwise(b_cuts))
    ]


def reference_alignment(rows: list[tuple], tokenize) -> list[tuple]:
    groups = [aligned_token_groups(*tokenize(text)) for _, text in rows]
    links = [Counter() for _ in rows]
    for doc_groups, doc_links in zip(groups, links):
        for a_ids, b_ids in doc_groups:
            doc_links.update(
                {
                    (x, y): m * n
                    for (x, m), (y, n) in product(
                        Counter(a_ids).items(), Counter(b_ids).items()
                    )
                }
            )
    doc_counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = Counter()
    expected = []
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), doc_groups, doc_links in zip(rows, groups, links):
        token_counts = [
            sum(len(group[side]) for group in doc_groups) for side in range(2)
        ]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        n_best = sum(
            n_links
            for pair, n_links in doc_links.items()
            if doc_counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(
            n_links * doc_counts[pair] for pair, n_links in doc_links.items()
        )
        expected.append(
            (
                doc_id,
                *token_counts,
                len(doc_groups),
                doc_links.total(),
                serialized,
                n_best,
                count_sum,
            )
        )
    return expected


def random_texts() -> list[str]:
    rng = random.Random(31)
    fragments = ["the", "ing", "'s", "Über", "ж", "中", "😀", "42", "."]
    fragments += [*" " * 6, *"\n\t\x1c\x85\xa0\u1680\u2003\u2028\u3000«"]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(st.tuples(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS) | st.none(), max_size=5),
    st.sampled_from([1, 3, 64]),
)
def test_galloping_search_matches_binary_search(offset_pairs, segment_size):
    sides = [
        [
            sorted(offset_pair[side] | {301}) if offset_pair else []
            for offset_pair in offset_pairs
        ]
        for side in range(2)
    ]
    a, b = (
        np.array([1000 * i + end for i, ends in enumerate(side) for end in ends], int)
        for side in sides
    )
    a_offsets, b_offsets = (
        lengths_to_offsets([len(ends) for ends in side]) for side in sides
    )
    a_ranks, b_ranks = mutual_lower_bounds(a, a_offsets, b, b_offsets, segment_size)
    assert np.array_equal(a_ranks, np.searchsorted(b, a)) and np.array_equal(
        b_ranks, np.searchsorted(a, b)
    )


@pytest.mark.parametrize("cache_bytes", [0, 2**26])
def test_punctuation_splitting_and_caching_preserve_tokens(
    pair, tokenize, monkeypatch, cache_bytes
):
    monkeypatch.setattr(tokenizer_pair, "_CACHE_BYTES", cache_bytes)
    fragments = [
        *string.punctuation,
        *"  \n\n\r\t\x1c\x7f\x85\xa0\u2003\u3000«”ßж中😀7s",
        "'ll",
        "the",
        "n't",
        "<s>",
    ]
    rng, encoder = random.Random(5), Encoder(pair)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)
        ]
        a_batch, b_batch = (
            np.split(side.ids, side.offsets[1:-1])
            for side in encoder.encode(Texts.of(pa.array(texts)))
        )
        for text, a_ids, b_ids in zip(texts, a_batch, b_batch, strict=True):
            assert (a_ids.tolist(), b_ids.tolist()) == tokenize(text)[::2], text


def test_word_is_cached_once_regardless_of_trailing_punctuation(pair):
    encoder = Encoder(pair)
    encoder.encode(Texts.of(pa.array(["rail, rail. rail? rail\nrail"])))
    assert set(encoder.places) == {b" rail", b",", b".", b"?", b"\nrail"}


def test_tokens_boundaries_and_overlaps_match_reference_tokenizers(
    spark, pair, tokenize
):
    texts = EDGE_CASE_TEXTS + random_texts()
    for doc_id, row in collect_by_doc_id(
        align_tokens(documents(spark, texts), pair)
    ).items():
        a_ids, a_ends, b_ids, b_ends = tokenize(texts[doc_id])
        assert (row.a_ids, row.b_ids) == (a_ids, b_ids)
        shared_ends = sorted(set(a_ends) & set(b_ends))
        assert (
            [a_ends[cut - 1] for cut in row.a_cuts]
            == [b_ends[cut - 1] for cut in row.b_cuts]
            == shared_ends
        )
        overlaps = zip(
            pairwise([0, *a_ends]), row.overlap_starts, row.overlap_ends, strict=True
        )
        for (a_start, a_end), overlap_start, overlap_end in overlaps:
            overlapping = [
                i
                for i, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
                if b_start < a_end and a_start < b_end
            ]
            assert overlapping == list(range(overlap_start, overlap_end))


def test_report_matches_brute_force_with_and_without_broadcast(spark, pair, tokenize):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + random_texts()),
        (None, "the end"),
        *[(7, "the same row")] * 200,
    ]
    corpus = align_corpus(documents(spark, rows), pair)
    expected = reference_alignment(rows, tokenize)
    assert pair.keeps_to_words
    assert_same_rows(corpus.report(), expected)
    assert_same_rows(corpus.report(most_broadcast_pairs=0), expected)
    assert_same_rows(
        corpus.report(most_broadcast_pairs=corpus.link_counts.count() // 2), expected
    )


def test_broadcasts_most_frequent_pairs_within_limit(
    spark, pair, tokenize, monkeypatch
):
    rows = [
        (i, f"the {'end' if i % 2 else 'start'} {chr(0x4E00 + i)}") for i in range(300)
    ]
    corpus = align_corpus(documents(spark, rows), pair)
    broadcast_rows = []
    original_of = PairCounts.of
    monkeypatch.setattr(
        PairCounts,
        "of",
        lambda counts_df: broadcast_rows.extend(counts_df.collect())
        or original_of(counts_df),
    )
    report_df = corpus.report(most_broadcast_pairs=20)
    monkeypatch.undo()
    assert_same_rows(report_df, reference_alignment(rows, tokenize))
    joined_rows = set(corpus.link_counts.collect()) - set(broadcast_rows)
    assert 3 <= len(broadcast_rows) <= 20 and max(
        row.documents for row in joined_rows
    ) < min(row.documents for row in broadcast_rows)
    assert_same_rows(
        corpus.links().groupBy("doc_id").sum("links"),
        report_df.select("doc_id", "n_links"),
    )


def test_handles_very_long_texts_and_groups_with_billions_of_links(
    spark, pair, tokenize
):
    def has_few_groups(text: str) -> bool:
        return len(aligned_token_groups(*tokenize(text))) < 5

    pattern = next(
        bigram
        for bigram in map("".join, product("abcdehilnorst", repeat=2))
        if has_few_groups(bigram * 100)
    )
    rows = list(
        enumerate([pattern * 150_000, " ".join(random_texts()) * 40, pattern * 30])
    )
    expected = reference_alignment(rows, tokenize)
    assert expected[0][4] > 2**32
    assert_same_rows(align_corpus(documents(spark, rows), pair).report(), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_tokenizer_alignment_query_matches_brute_force(
    spark, data_dir, sample_texts, tokenize
):
    rows = reference_alignment(list(sample_texts.items()), tokenize)
    expected = [
        (*counts, n_best, count_sum, serialized and sha256(serialized))
        for *counts, serialized, n_best, count_sum in rows
    ]
    assert_same_rows(queries.tokenizer_alignment(spark, data_dir), expected)
