import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from railgauge.llm import queries
from railgauge.llm.license_templates import TEMPLATES
from railgauge.llm.licenses import WINNOW_WINDOW, find_licenses, winnow
from railgauge.llm.sequence_alignment import banded_alignment
from tests.llm.support import collect_by_doc_id, column, documents, random_words

TEMPLATE_TEXTS = [
    (name, re.sub("[{}]", "", template).strip(" \n./")) for name, template in TEMPLATES
]
TEMPLATE_TEXTS += [
    (name, f"SPDX-License-Identifier: {name}") for name in dict(TEMPLATE_TEXTS)
]
FULL_TEXTS = dict(sorted(TEMPLATE_TEXTS, key=lambda pair: len(pair[1])))
MIT = FULL_TEXTS["MIT"]

sequences = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def found(spark, *texts: str) -> list[list[tuple]]:
    rows = column(find_licenses(documents(spark, texts)), "licenses")
    return [
        [
            (match.license, match.coverage, text[match.start : match.end])
            for match in row
        ]
        for text, row in zip(texts, rows)
    ]


@given(st.lists(st.integers(0, 99), min_size=1, max_size=40))
def test_winnowing_selects_a_fingerprint_in_every_window(ngram_hashes):
    assert (
        np.diff(
            winnow(np.array(ngram_hashes)), prepend=-1, append=len(ngram_hashes)
        ).max()
        <= WINNOW_WINDOW
    )


@given(sequences, sequences)
def test_wide_band_matches_full_local_alignment_score(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        match_score = 2 if template[i] == text[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    pairs = sorted(banded_alignment(np.array(template), np.array(text), 0, 15).items())
    gap_penalty = sum(
        max(curr[0] - prev[0], curr[1] - prev[1]) - 1
        for prev, curr in zip(pairs, pairs[1:])
    )
    assert (
        all(template[i] == text[j] for i, j in pairs)
        and 2 * len(pairs) - gap_penalty == scores.max()
    )


def test_distinguishes_every_template_from_similar_licenses(spark):
    texts = [
        f"😀 héllo\n{template.upper()}\nand so on" for _, template in TEMPLATE_TEXTS
    ]
    assert found(spark, *texts) == [
        [(name, 1.0, template.upper())] for name, template in TEMPLATE_TEXTS
    ]


def test_edits_and_truncation_reduce_coverage(spark):
    edited = MIT.replace("free of charge, ", "").replace(
        "AUTHORS OR", "MAKERS OF THIS FINE TOOL OR"
    )
    edited = edited.replace("\n", "\n# ")
    first_half = MIT[: len(MIT) // 2].rpartition(" ")[0]
    [[(name, coverage, span)], first_half_matches] = found(
        spark, f"# {edited}\nimport os", first_half
    )
    n_words = len(re.findall(r"\w+", MIT))
    assert (name, span) == ("MIT", edited) and coverage == (n_words - 4) / n_words
    assert first_half_matches == [
        ("MIT", len(re.findall(r"\w+", first_half)) / n_words, first_half)
    ]


@pytest.mark.parametrize("name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"])
def test_license_without_disclaimer_matches_with_partial_coverage(spark, name):
    full_text = next(
        template for license_id, template in TEMPLATE_TEXTS if license_id == name
    )
    grant = re.split(r"\.\s+TH\w+ SOFTWARE IS PROVIDED", full_text)[0]
    coverage = len(re.findall(r"\w+", grant)) / len(re.findall(r"\w+", full_text))
    assert found(spark, f"Read me\n{grant}.\nimport os") == [[(name, coverage, grant)]]


def test_short_phrase_or_disclaimer_alone_does_not_match(spark):
    disclaimers = [
        template[template.index("THE SOFTWARE IS") :]
        for template in (MIT, TEMPLATE_TEXTS[2][1])
    ]
    assert found(
        spark, "to deal in the Software without restriction", *disclaimers
    ) == [[], [], []]


def test_unknown_licenses_and_versions_do_not_match(spark):
    texts = [
        "Released under the Foo License.",
        "Licensed under the Apache License, Version 1.0",
        "all the rights",
    ]
    assert found(spark, *texts) == [[], [], []]


def test_finds_all_matches_in_very_long_text(spark):
    filler = " ".join(random_words(random.Random(16), 100_000))
    [matches] = found(
        spark, f"{MIT} {filler} CC BY-NC 4.0 " + "All rights reserved. " * 500 + MIT
    )
    assert [match[0] for match in matches] == [
        "MIT",
        "CC-BY-NC-4.0",
        *["LicenseRef-All-Rights-Reserved"] * 500,
        "MIT",
    ]


def test_single_word_edit_does_not_change_detected_license(spark):
    edits = [
        ("MIT", "without restriction", "without restrictions"),
        ("MIT", "without restriction", "without any restriction"),
        ("ISC", "with or without fee", "with or without a fee"),
        ("BSD-3-Clause", "endorse or promote", "endorse and/or promote"),
    ]
    results = found(
        spark, *(FULL_TEXTS[name].replace(old, new) for name, old, new in edits)
    )
    for (name, _, _), [(detected_name, coverage, _)] in zip(edits, results):
        assert detected_name == name and coverage > 0.99


def test_copyleft_excerpts_are_not_classified_as_permissive(spark):
    gpl = FULL_TEXTS["GPL-3.0"]
    mpl = FULL_TEXTS["MPL-2.0"]
    excerpts = [
        gpl[9_000:12_000],
        mpl[:3_500],
        gpl[gpl.index("THERE IS NO WARRANTY") : gpl.index("16. Limitation")],
    ]
    assert [[match[0] for match in row] for row in found(spark, *excerpts)] == [
        ["GPL-3.0"],
        ["MPL-2.0"],
        [],
    ]


def test_spdx_identifiers_are_parsed_in_full(spark):
    tags = [
        "MIT-0.",
        "BSD-3-Clause-Clear */",
        "(mit OR GPL-2.0+) AND Zlib or later",
        "\nMIT",
    ]
    names = [
        [match[0] for match in row]
        for row in found(spark, *(f"// SPDX-License-Identifier: {t}" for t in tags))
    ]
    assert names == [["MIT-0"], ["BSD-3-Clause-Clear"], ["MIT", "GPL-2.0+", "Zlib"], []]


def test_bridges_insertions_wider_than_band_without_merging_adjacent_licenses(spark):
    fillers = (" ".join(random_words(random.Random(17), count)) for count in (40, 600))
    texts = [
        MIT.replace("THE SOFTWARE IS", f"{filler} THE SOFTWARE IS")
        for filler in fillers
    ]
    names = [
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "MIT",
        "MIT",
        "LGPL-3.0",
        "GPL-3.0",
    ]
    *bridged_matches, adjacent_matches = found(
        spark, *texts, "\n\n".join(map(FULL_TEXTS.get, names))
    )
    assert bridged_matches == [[("MIT", 1.0, text)] for text in texts]
    assert adjacent_matches == [(name, 1.0, FULL_TEXTS[name]) for name in names]


def brute_force_best_alignment(name: str, text: str) -> tuple:
    """Return the score, name, coverage and span of the best chain of matching words, using no index or band."""
    template = re.findall("[a-z0-9]+", FULL_TEXTS[name].lower())
    words = list(re.finditer("[a-z0-9]+", text.lower()))
    template_pos, text_pos = np.nonzero(
        np.array(template)[:, None] == [word[0] for word in words]
    )
    scores = np.full(len(template_pos), 2.0)
    counts = np.ones(len(template_pos), int)
    starts = text_pos.copy()
    for i in range(1, len(template_pos)):
        gap = np.maximum(template_pos[i] - template_pos, text_pos[i] - text_pos) - 1
        chain_scores = np.where(
            (template_pos < template_pos[i]) & (text_pos < text_pos[i]),
            scores + 2 - np.minimum(gap, 10 + gap / 16),
            0,
        )
        if chain_scores[best := chain_scores.argmax()] > 2:
            scores[i], counts[i], starts[i] = (
                chain_scores[best],
                counts[best] + 1,
                starts[best],
            )
    end = scores.argmax()
    return (
        scores[end],
        name,
        counts[end] / len(template),
        text[words[starts[end]].start() : words[text_pos[end]].end()],
    )


def test_edited_texts_match_brute_force_alignment(spark):
    rng = random.Random(18)
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"]
    texts = []
    for name in names * 10:
        words = FULL_TEXTS[name].split()
        for i in range(len(words) - 15, 10, -rng.randint(18, 40)):
            words[i : i + rng.randrange(3)] = random_words(
                rng, rng.choice([0, 1, 2, 5, 45])
            )
        texts.append(" ".join(random_words(rng, 20) + words + random_words(rng, 20)))
    assert found(spark, *texts) == [
        [max(brute_force_best_alignment(name, text) for name in names)[1:]]
        for text in texts
    ]


def test_rejects_template_shorter_than_three_words(spark):
    with pytest.raises(ValueError, match="fewer than 3"):
        find_licenses(documents(spark, []), [("Mine", "my licence")])


def test_query_finds_exactly_the_licenses_in_sample_data(spark, data_dir, sample_texts):
    normalized_templates = {name: [] for name, _ in TEMPLATE_TEXTS}
    for name, template in TEMPLATE_TEXTS:
        normalized_templates[name].append(
            " ".join(re.findall("[a-z0-9]+", template.lower()))
        )
    result = collect_by_doc_id(queries.license_matches(spark, data_dir))
    for doc_id, text in sample_texts.items():
        normalized_text = " ".join(re.findall("[a-z0-9]+", text.lower()))
        expected = sorted(
            name
            for name, templates in normalized_templates.items()
            if any(template in normalized_text for template in templates)
        )
        assert result[doc_id].license_ids == ",".join(expected)
    assert sum(row.n_matches for row in result.values()) > 10
