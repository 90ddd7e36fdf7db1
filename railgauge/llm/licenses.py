"""Detect license texts and notices in documents.

Templates are fingerprinted by winnowing (Schleimer et al. 2003) and stored in an inverted index of word trigrams.
Each fingerprint hit in a document seeds a candidate match on a known diagonal. Banded local alignments around those
diagonals are chained to find the location and template coverage of a match, tolerating substituted, inserted and
deleted words.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from railgauge.llm.arrays import concat_ranges, run_start_mask, make_struct_array
from railgauge.llm.license_templates import TEMPLATES
from railgauge.llm.sequence_alignment import (
    MATCH,
    AlignedBlock,
    banded_alignment,
    chain_aligned_pairs,
)
from railgauge.llm.texts import (
    ALPHANUMERIC_MASK,
    Texts,
    WordSpans,
    prepare_for_arrow_udf,
    map_text_blocks,
)

MIN_COVERAGE = 0.8
MIN_EXCERPT_WORDS = 25
MIN_EXCERPT_UNIQUE_NGRAMS = 8
NGRAM_WORDS = 3
WINNOW_WINDOW = 4
BAND_WORDS = 32

_DERIVED_FROM = {"AGPL": "GPL", "LGPL": "GPL", "0BSD": "ISC"}
_SPDX_TAG = "SPDX-License-Identifier"
_SPDX_ID_PATTERN = r"([a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?)"
_FIRST_SPDX_ID_PATTERN = re.compile(
    rf"[ \t]*:[ \t(]*{_SPDX_ID_PATTERN}".encode(), re.IGNORECASE
)
_NEXT_SPDX_ID_PATTERN = re.compile(
    rf"[ \t)]+(?-i:AND|OR|WITH)[ \t(]+{_SPDX_ID_PATTERN}".encode(), re.IGNORECASE
)
_ASCII_WORD_BYTES = ALPHANUMERIC_MASK[:128] + bytes(128)
_PREFILTER_MASK = np.uint64(2**21 - 1)
_FINDINGS_TYPE = "array<struct<license:string,coverage:double,start:int,end:int>>"


def winnow(ngram_hashes: np.ndarray, window: int = WINNOW_WINDOW) -> np.ndarray:
    """Return the position of each window's minimum hash, so any common run of ``window`` n-grams has a fingerprint."""
    windows = sliding_window_view(ngram_hashes, min(window, len(ngram_hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


class LicenseMatch(NamedTuple):
    """A detected license. ``start`` and ``end`` are byte offsets within a text block."""

    score: float
    coverage: float
    license: str
    start: int
    end: int


@dataclass(frozen=True)
class Template:
    """A tokenized license template. ``is_own`` flags the trigrams that are unique to its license family."""

    license: str
    words: np.ndarray
    grams: np.ndarray
    is_own: np.ndarray
    required: list[range]

    @classmethod
    def parse(cls, license: str, template_text: str) -> "Template":
        segments = Texts.of(pa.array(re.split("[{}]", template_text), pa.binary()))
        segment_words = segments.words(_ASCII_WORD_BYTES)
        all_words = WordSpans(
            segment_words.data,
            segment_words.starts,
            segment_words.ends,
            segment_words.offsets[[0, -1]],
        )
        if len(all_words.starts) < NGRAM_WORDS:
            raise ValueError(
                f"A template of {license} has fewer than {NGRAM_WORDS} words"
            )
        # All-caps disclaimers are not distinctive: they are similar across licenses, even those without a template.
        has_lowercase = [
            word != word.upper()
            for word in replace(all_words, data=segments.data).strings().to_pylist()
        ]
        is_distinctive = sliding_window_view(has_lowercase, NGRAM_WORDS).any(axis=1)
        required = [range(*bounds) for bounds in pairwise(segment_words.offsets)][1::2]
        return cls(
            license,
            all_words.hashes(),
            all_words.shingles(NGRAM_WORDS)[1],
            is_distinctive,
            required,
        )

    @property
    def family(self) -> str:
        prefix = self.license.partition("-")[0]
        return _DERIVED_FROM.get(prefix, prefix)

    def align(
        self, text_hashes: np.ndarray, seeds: Sequence[tuple[int, int]]
    ) -> set[tuple[int, int]]:
        """Return the (template, text) positions of the matching words in the alignments around ``seeds``.

        Starts with a small window around each seed and widens it while the seed's alignment nears a window edge.
        """
        band = min(BAND_WORDS, len(self.words) // 3)
        pairs = set()
        for template_pos, text_pos in seeds:
            radius = BAND_WORDS // 2
            while (template_pos, text_pos) not in pairs:
                start, end = max(template_pos - radius, 0), min(
                    template_pos + radius, len(self.words)
                )
                alignment = banded_alignment(
                    self.words[start:end],
                    text_hashes,
                    text_pos - template_pos + start,
                    band,
                )
                can_extend = start > 0 and min(alignment) < band // 2
                can_extend |= (
                    end < len(self.words) and max(alignment) >= end - start - band // 2
                )
                if can_extend and alignment.get(template_pos - start) == text_pos:
                    radius *= 4
                else:
                    pairs.update(
                        ((start + row, column) for row, column in alignment.items()),
                        self._run(text_hashes, template_pos, text_pos),
                    )
        return pairs

    def _run(
        self, text_hashes: np.ndarray, template_pos: int, text_pos: int
    ) -> Iterator[tuple[int, int]]:
        """Yield a seed and its exact-match extension in both directions.

        A higher-scoring alignment in the same band would otherwise mask these positions.
        """
        yield template_pos, text_pos
        for shifts in (
            range(1, min(len(self.words) - template_pos, len(text_hashes) - text_pos)),
            range(-1, -min(template_pos, text_pos) - 1, -1),
        ):
            for shift in shifts:
                if self.words[template_pos + shift] != text_hashes[text_pos + shift]:
                    break
                yield template_pos + shift, text_pos + shift

    def has_required(self, chain: list[AlignedBlock]) -> bool:
        return all(
            any(
                start <= phrase.start and phrase.stop <= start + n
                for start, _, n in chain
            )
            for phrase in self.required
        )

    def is_excerpt(self, chain: list[AlignedBlock]) -> bool:
        """Return whether a span with no long gaps has enough matched words and trigrams unique to this family."""
        n_words = n_unique_ngrams = prev_end = 0
        for template_pos, text_pos, length in chain:
            if text_pos - prev_end > BAND_WORDS // 4:
                n_words = n_unique_ngrams = 0
            n_words = n_words + length
            prev_end = text_pos + length
            n_unique_ngrams += self.is_own[
                template_pos : template_pos + max(length - NGRAM_WORDS + 1, 0)
            ].sum()
            if (
                n_words >= MIN_EXCERPT_WORDS
                and n_unique_ngrams >= MIN_EXCERPT_UNIQUE_NGRAMS
            ):
                return True
        return False


class TemplateIndex:
    """Inverted index from fingerprints to templates.

    A vectorized prefilter on the low hash bits rejects nearly all of a block's trigrams before the index lookup.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.templates = [
            Template.parse(*template)
            for template in (*templates, (_SPDX_TAG, _SPDX_TAG))
        ]
        self.names = {
            template.license.lower(): template.license for template in self.templates
        }
        for family in {template.family for template in self.templates}:
            other_family_ngrams = {
                ngram
                for other in self.templates
                if other.family != family
                for ngram in other.grams.tolist()
            }
            for template in (
                candidate for candidate in self.templates if candidate.family == family
            ):
                template.is_own[
                    [ngram in other_family_ngrams for ngram in template.grams.tolist()]
                ] = False
        positions = [winnow(template.grams) for template in self.templates]
        fingerprints = np.concatenate(
            [
                template.grams[indices]
                for template, indices in zip(self.templates, positions)
            ]
        )
        template_ids = np.repeat(np.arange(len(positions)), list(map(len, positions)))
        sort_order = np.argsort(fingerprints)
        self.fingerprints = fingerprints[sort_order]
        self.postings = np.stack((template_ids, np.concatenate(positions)))[
            :, sort_order
        ]
        self.is_short = np.array(
            [len(template.words) < MIN_EXCERPT_WORDS for template in self.templates]
        )

    def seeds(self, words: WordSpans) -> list[list[int]]:
        """Return the hits to align as ``[text_id, template_id, template_pos, text_pos]``, sorted by text and template.

        One common phrase is weak evidence for a long template, so it needs a second hit nearby on the same diagonal.
        """
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[self.fingerprints & _PREFILTER_MASK] = True
        offsets, ngram_hashes = words.shingles(NGRAM_WORDS)
        text_pos = np.flatnonzero(prefilter[ngram_hashes & _PREFILTER_MASK])
        low, high = (
            np.searchsorted(self.fingerprints, ngram_hashes[text_pos], side)
            for side in ("left", "right")
        )
        text_pos, (template_ids, template_pos) = (
            np.repeat(text_pos, high - low),
            self.postings[:, concat_ranges(low, high - low)],
        )
        text_ids = np.searchsorted(offsets, text_pos, "right") - 1
        hits = np.stack(
            (text_ids, template_ids, template_pos, text_pos - offsets[text_ids])
        )[
            :,
            np.lexsort((template_pos, text_pos - template_pos, template_ids, text_ids)),
        ]
        text_ids, template_ids, template_pos, text_pos = hits
        diagonal_ids = np.cumsum(
            run_start_mask(text_ids, template_ids, text_pos - template_pos)
        )
        is_seed = self.is_short[template_ids]
        for lookahead in (1, 2):
            distance = template_pos[lookahead:] - template_pos[:-lookahead]
            is_seed[:-lookahead] |= (
                (diagonal_ids[lookahead:] == diagonal_ids[:-lookahead])
                & (distance > 1)
                & (distance <= BAND_WORDS)
            )
        return hits[:, is_seed].T.tolist()

    def matches(
        self, texts: Texts, min_coverage: float
    ) -> Iterator[tuple[int, list[LicenseMatch]]]:
        """Yield the index of each candidate text in a block with all of its matches, which may overlap."""
        words = texts.words(_ASCII_WORD_BYTES)
        hashes = words.hashes()
        for text_id, text_seeds in groupby(self.seeds(words), key=lambda seed: seed[0]):
            word_slice = slice(words.offsets[text_id], words.offsets[text_id + 1])
            text_matches = []
            for template_id, seeds in groupby(text_seeds, key=lambda seed: seed[1]):
                template = self.templates[template_id]
                for score, chain in chain_aligned_pairs(
                    template.align(
                        hashes[word_slice], [tuple(seed[2:]) for seed in seeds]
                    )
                ):
                    coverage = sum(block.length for block in chain) / len(
                        template.words
                    )
                    start = int(words.starts[word_slice][chain[0].in_text])
                    end = int(
                        words.ends[word_slice][chain[-1].in_text + chain[-1].length - 1]
                    )
                    if template.license == _SPDX_TAG:
                        text_matches += (
                            self._tagged(
                                texts.data, start, end, texts.offsets[text_id + 1]
                            )
                            if coverage == 1
                            else []
                        )
                    elif template.has_required(chain) and (
                        coverage >= min_coverage or template.is_excerpt(chain)
                    ):
                        text_matches.append(
                            LicenseMatch(score, coverage, template.license, start, end)
                        )
            yield text_id, text_matches

    def _tagged(
        self, data: bytes, start: int, end: int, text_end: int
    ) -> Iterator[LicenseMatch]:
        """Yield a match for each full identifier after an SPDX tag, including identifiers without a template."""
        id_match = _FIRST_SPDX_ID_PATTERN.match(data, end, text_end)
        while id_match:
            spdx_id = id_match[1].decode()
            yield LicenseMatch(
                MATCH * MIN_EXCERPT_WORDS,
                1.0,
                self.names.get(spdx_id.lower(), spdx_id),
                start,
                id_match.end(),
            )
            if id_match := _NEXT_SPDX_ID_PATTERN.match(data, id_match.end(), text_end):
                start = id_match.start(1)


def _resolve_overlapping_matches(
    matches: list[LicenseMatch], start_byte: int, n_bytes: int, min_coverage: float
) -> list[LicenseMatch]:
    """Greedily select non-overlapping matches by descending score, which disambiguates closely related licenses.

    Ties prefer a match that meets ``min_coverage`` over an excerpt.
    """
    is_covered, selected = np.zeros(n_bytes, bool), []
    for match in sorted(
        matches, key=lambda match: (-match.score, match.coverage < min_coverage)
    ):
        span = is_covered[match.start - start_byte : match.end - start_byte]
        if not span.any():
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a ``licenses`` array with the license, coverage, start and end of each match in ``text``, sorted by start.

    ``templates`` holds (license name, ASCII text) pairs, in which braces mark required phrases. ``coverage`` is the
    fraction of the template's words that matched. Offsets are in code points and the end is exclusive. Matches do
    not overlap, and ties go to the first template. Scans the full text and does not shuffle.

    A match must either cover ``min_coverage`` of its template or be an excerpt, such as a grant without the
    disclaimer: at least 25 words, including wording unique to the license. Identifiers in SPDX tags are reported
    directly.

    Null and empty texts have no matches. All rows and other columns are preserved; an existing ``licenses`` column
    is overwritten.
    """
    index = TemplateIndex(templates)
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE))

    def scan_block(texts: Texts) -> pa.StructArray:
        findings = [[] for _ in range(len(texts))]
        continuation_bytes = np.flatnonzero(
            np.frombuffer(texts.data, np.uint8) >> 6 == 2
        )
        for text_id, matches in index.matches(texts, min_coverage):
            start_byte, end_byte = texts.offsets[text_id : text_id + 2]
            for match in _resolve_overlapping_matches(
                matches, start_byte, end_byte - start_byte, min_coverage
            ):
                byte_offsets = [start_byte, match.start, match.end]
                text_start, start, end = (
                    byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
                ).tolist()
                findings[text_id].append(
                    (
                        match.license,
                        match.coverage,
                        start - text_start,
                        end - text_start,
                    )
                )
        return make_struct_array(licenses=pa.array(findings, findings_type))

    return map_text_blocks(
        prepare_for_arrow_udf(docs), scan_block, f"licenses {_FINDINGS_TYPE}"
    )
