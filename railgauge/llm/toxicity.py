"""Toxicity scoring with a weighted lexicon.

Text is normalised to undo homoglyph and leetspeak obfuscation, then matched against all terms and exception
phrases in one Aho-Corasick pass. The weights of the terms matched outside exception phrases are summed,
normalised by text length and converted to a probability. The lexicon can be supplied or learned from labels.
"""

import math
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, inline, lit, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from railgauge.llm.arrays import make_struct_array
from railgauge.llm.logistic import EXAMPLES_SCHEMA, fit_logistic_regression, sigmoid
from railgauge.llm.texts import (
    Texts,
    iter_text_blocks,
    prepare_for_arrow_udf,
    text_bytes,
    text_or_empty,
    map_text_blocks_with_setup,
)
from railgauge.runtime import checkpoint

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 50_000

# Harmless phrases that contain a common insult.
EXCEPTION_PHRASES = (
    "class clown",
    "clown fish",
    "garbage collection",
    "garbage collector",
    "idiot light",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Map Cyrillic, Greek and phonetic homoglyphs to Latin letters, and remove invisible characters
# and combining strikethrough and underline marks.
_HOMOGLYPHS = {
    **str.maketrans("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ"),
    **str.maketrans("авекмнорстухѕіјԁһӏԛԝ", "abekmhopctyxsijdhlqw"),
    **str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    **str.maketrans("αβεζηικμνορτυχ", "abezhikmnoptyx"),
    **str.maketrans("ᴀʙᴄᴅᴇꜰɢʜɪᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡʏᴢɑɡı", "abcdefghijklmnoprstuvwyzagi"),
    **str.maketrans("", "", "\u00ad\u200b\u200c\u200d\u2060\ufeff"),
    **str.maketrans("", "", "\u0332\u0333\u0334\u0335\u0336\u0337\u0338"),
}
# Leetspeak substitutions. "1" and "!" can mean either "i" or "l", hence the two tables.
_LEET_TABLE = bytes.maketrans(b"01345789@$!", b"oieastbgasi")
_ALT_LEET_TABLE = bytes.maketrans(b"01345789@$!", b"oleastbgasl")

_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(map(chr, _HOMOGLYPHS))}]")
_ACCENTS = re.compile(r"[\u0300-\u036f]")
_OUTER_EXCLAMATION = re.compile(rb"!(?:(?<![a-z0-9]!)|(?![a-z0-9]))")
_UNICODE_PUNCTUATION = re.compile(
    r"[\xa1-\xac\xae-\xbf\u2010-\u205f\u2190-\u2bff\u3001-\u3003\U0001f000-\U0001faff]"
)
_ASCII_PUNCTUATION = bytes(
    (
        byte
        if byte > 0x7F or chr(byte).isalnum() or byte in b"@$!"
        else ord("." if byte in b".?;\n" else " ")
    )
    for byte in range(256)
)
_DIGITS_AND_SYMBOLS = b"0123456789@$"
_LEET_CHAR_MASK = bytes(byte in _DIGITS_AND_SYMBOLS + b"!" for byte in range(256))

# Pseudo-count added to the text length, so that a single word cannot give a short text an extreme score.
_LENGTH_PRIOR = 100
_STEM_LENGTH = 5
# Number of dropout samples per training example, and the probability of keeping each hit.
_DRAWS, _KEPT_SHARE = 4, 0.5


def _decode_leet_variants(word: bytes) -> tuple[bytes, ...]:
    """Decode a word with both leetspeak tables, and add two variants with edge digits and symbols stripped."""
    trimmed = word.rstrip(b"@$")
    parts = word.split(b"!")
    stripped_parts = (part.lstrip(b"@$").rstrip(_DIGITS_AND_SYMBOLS) for part in parts)
    stripped_variants = word.strip(_DIGITS_AND_SYMBOLS).translate(
        _LEET_TABLE
    ), b" . ".join(stripped_parts).translate(_LEET_TABLE)
    return (
        trimmed.translate(_LEET_TABLE),
        trimmed.translate(_ALT_LEET_TABLE),
        *stripped_variants,
    )


def _strip_accents(words: list[bytes]) -> list[bytes]:
    return (
        _ACCENTS.sub("", unicodedata.normalize("NFD", b"\n".join(words).decode()))
        .encode()
        .split(b"\n")
    )


def tokenize_variants(text: str) -> list[list[bytes]]:
    """Return the normalised variants of a text as equal-length lists of lowercase words and sentence ends (``.``).

    Styled letters, full-width letters and homoglyphs are mapped to plain letters. Leetspeak is decoded only in words
    that contain a letter, so numbers are preserved. Additional variants decode "1" as "l", treat a "!" inside a word
    as a sentence end, and strip accents and leading or trailing digits and symbols.
    """
    if not text.isascii():
        text = _UNICODE_PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text))
        text = text.translate(_HOMOGLYPHS) if _HOMOGLYPH_PATTERN.search(text) else text
    normalized = _OUTER_EXCLAMATION.sub(
        b".", text.lower().encode().translate(_ASCII_PUNCTUATION)
    ).replace(b".", b" . ")
    words = normalized.split()
    variants = [words]
    if 1 in normalized.translate(_LEET_CHAR_MASK):
        leet_words = [
            word
            for word in set(words)
            if word.islower() and 1 in word.translate(_LEET_CHAR_MASK)
        ]
        mappings = (
            dict(zip(leet_words, decoded))
            for decoded in dict.fromkeys(zip(*map(_decode_leet_variants, leet_words)))
        )
        variants = [
            list(map(mapping.get, words, words)) for mapping in mappings
        ] or variants
    return (
        variants
        if normalized.isascii()
        else variants + [_strip_accents(variant) for variant in variants]
    )


def _join_padded(words: list[bytes]) -> str:
    """Join words with a space before and after each, decoding as Latin-1 to get one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def normalize_text(text: str) -> str:
    """Return the first variant from :func:`tokenize_variants`, with a space before and after each word."""
    return _join_padded(tokenize_variants(text)[0]).encode("latin-1").decode()


def _length_norm(n_words: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + n_words / _LENGTH_PRIOR)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term ending in ``*`` is matched as a prefix.

    The log-odds for a text of n words are ``bias + sum of matched weights / sqrt(1 + n / 100)``.
    """

    weights: Mapping[str, float]
    bias: float = -3.0
    exceptions: Sequence[str] = EXCEPTION_PHRASES


class LexiconMatcher:
    """Matches all normalised terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        def to_pattern(term: str) -> str:
            return _join_padded(tokenize_variants(term)[0])[
                : -1 if term.endswith("*") else None
            ]

        term_ids = {to_pattern(term): term_id for term_id, term in enumerate(terms)}
        self.automaton = ahocorasick.Automaton()
        for pattern, term_id in (
            term_ids | dict.fromkeys(map(to_pattern, exceptions))
        ).items():
            if pattern.strip(" "):
                self.automaton.add_word(pattern, (len(pattern), term_id))
        self.automaton.make_automaton()

    def _matches(self, words: list[bytes]) -> list[tuple[int, int, int | None]]:
        """Return (first word index, last word index, term id) per match. The id is None for exception phrases."""
        matches = (
            list(self.automaton.iter(_join_padded(words)))
            if len(self.automaton)
            else []
        )
        word_ends = list(accumulate(len(word) + 1 for word in words)) if matches else []
        return [
            (
                bisect_right(word_ends, end + 1 - length),
                bisect_right(word_ends, end - 1),
                term_id,
            )
            for end, (length, term_id) in matches
        ]

    def count(self, text: str) -> tuple[int, Counter]:
        """Return the word count and the hit count per term id, excluding hits inside exception phrases."""
        variants = tokenize_variants(text)
        hits = Counter()
        exception_end = -1
        # Deduplicate matches that occur at the same position in several variants.
        matches = {match for words in variants for match in self._matches(words)}
        # Sort so that each exception phrase precedes the terms it contains.
        for _, last_word, term_id in sorted(
            matches, key=lambda match: (match[0], match[2] is not None)
        ):
            if term_id is None:
                exception_end = max(exception_end, last_word)
            elif last_word > exception_end:
                hits[term_id] += 1
        return len(variants[0]) - variants[0].count(b"."), hits


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the sorted ``toxic_terms`` that matched, based only on ``text``.

    Null and empty texts score the same as texts with no matches, and long texts are not truncated. No shuffle is
    required. All rows and other columns are preserved; existing columns with either output name are replaced.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def score_block(matcher: LexiconMatcher, texts: Texts) -> pa.StructArray:
        n_words, hits = zip(*map(matcher.count, texts))
        totals = [
            math.fsum(weights[term_id] * count for term_id, count in doc_hits.items())
            for doc_hits in hits
        ]
        return make_struct_array(
            toxicity=sigmoid(
                lexicon.bias + np.array(totals) / _length_norm(np.array(n_words))
            ),
            toxic_terms=pa.array(
                [sorted(terms[term_id] for term_id in doc_hits) for doc_hits in hits],
                pa.list_(pa.string()),
            ),
        )

    schema = "toxicity double, toxic_terms array<string>"
    return map_text_blocks_with_setup(
        prepare_for_arrow_udf(docs),
        lambda: LexiconMatcher(terms, lexicon.exceptions),
        score_block,
        schema,
    )


def _extract_terms(text: str) -> set[str]:
    words = set(normalize_text(text).split(" ")) - {"", "."}
    return words | {
        word[:_STEM_LENGTH] + "*" for word in words if len(word) >= _STEM_LENGTH
    }


def _deduplicate_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Deduplicate labelled documents by text, keeping the lowest id and the majority label (ties are toxic)."""
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    majority_label = (avg("label") >= 0.5).cast("int")
    return labelled_docs.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), majority_label.alias("label")
    )


def _select_candidate_terms(examples: DataFrame, base_rate: float) -> list[str]:
    """Return the sorted words and stems whose smoothed toxic rate is well above the base rate."""
    schema = pa.schema({"term": pa.string(), "seen": pa.int64(), "toxic": pa.int64()})

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"]):
                doc_counts, toxic_counts = Counter(), Counter()
                for terms, label in zip(
                    map(_extract_terms, texts), batch["label"][rows].to_pylist()
                ):
                    doc_counts.update(terms)
                    toxic_counts.update(terms if label else ())
                yield pa.record_batch(
                    [
                        list(doc_counts),
                        list(doc_counts.values()),
                        [toxic_counts.get(term, 0) for term in doc_counts],
                    ],
                    schema,
                )

    counts = examples.select(text_bytes(), "label").mapInArrow(
        count_terms, from_arrow_schema(schema)
    )
    counts = counts.groupBy("term").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
    toxic_count = col("toxic")
    smoothed_rate = (toxic_count + base_rate) / (col("seen") + 1)
    candidates = counts.where(
        (toxic_count >= 2) & (smoothed_rate >= (1 + base_rate) / 2)
    )
    return sorted(candidates.select("term").toArrow()["term"].to_pylist())


def _apply_hit_dropout(matcher: LexiconMatcher, text: str) -> list[dict]:
    """Return dropout samples of a text's term hits, seeded by the text so that they are deterministic.

    Without dropout, an insult that only co-occurs with others might never receive a weight of its own.
    """
    n_words, hits = matcher.count(text)
    term_ids, counts = np.array(sorted(hits.items()), np.int32).reshape(-1, 2).T
    draws = np.random.default_rng(zlib.crc32(text.encode())).binomial(
        counts, _KEPT_SHARE, (_DRAWS, len(counts))
    )
    return [
        {
            "features": term_ids[draw > 0],
            "values": draw[draw > 0] / _length_norm(n_words),
        }
        for draw in draws
    ]


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Learn term weights from ``labels`` (``doc_id``, ``toxic``: 0 or 1) and the corresponding texts.

    The classifier is fitted on at most ``max_examples`` labels, sampled by a hash of the id. Null labels and ids
    are ignored, and an id with conflicting labels counts as toxic. Unless both classes are present, the lexicon
    is empty and flags nothing as toxic.

    Duplicate texts form one example, which is toxic if at least half of them are. Null texts are treated as empty,
    long texts are not truncated, and other columns are ignored. All candidate terms in the sample are fitted on
    the executors, and regularisation alone determines which are retained.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    sampled_labels = checkpoint(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = prepare_for_arrow_udf(
        checkpoint(_deduplicate_examples(docs, sampled_labels))
    )
    base_rate = examples.agg(avg("label")).first()[0] or 0
    terms = _select_candidate_terms(examples, base_rate) if 0 < base_rate < 1 else []
    if not terms:
        return Lexicon({}, exceptions=exceptions)

    draws_ddl = f"array<struct<{EXAMPLES_SCHEMA}>>"
    draws_type = to_arrow_type(DataType.fromDDL(draws_ddl))

    def apply_block_dropout(matcher: LexiconMatcher, texts: Texts) -> pa.StructArray:
        return make_struct_array(
            draws=pa.array(
                [_apply_hit_dropout(matcher, text) for text in texts], draws_type
            )
        )

    hits = map_text_blocks_with_setup(
        examples,
        lambda: LexiconMatcher(terms, exceptions),
        apply_block_dropout,
        f"draws {draws_ddl}",
    )
    deduplicated = hits.groupBy("doc_id").agg(
        F.max(struct("label", "draws")).alias("example")
    )
    training_df = deduplicated.select(
        "example.label", inline("example.draws"), lit(1 / _DRAWS).alias("weight")
    )
    weights, bias = fit_logistic_regression(training_df, len(terms))
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        bias,
        exceptions,
    )
