"""Edge cases every operator must handle: empty tables, nulls, duplicate rows and conflicting column names."""

import pytest

from railgauge.llm import bpe, fingerprints, language_model, pii, toxicity
from railgauge.llm.decontamination import drop_contaminated, find_contamination
from railgauge.llm.language_id import identify_language, fit_language_profiles
from railgauge.llm.licenses import find_licenses
from railgauge.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from railgauge.llm.repeats import remove_repeats
from railgauge.llm.secret_scan import find_secrets
from railgauge.llm.token_alignment import align_corpus, align_tokens
from railgauge.llm.tokenizer_pair import TokenizerPair
from railgauge.operators.columns import create_small_dataframe
from tests.llm.support import documents, with_conflicting_columns

EDGE_CASE_ROWS = [
    (None, None),
    (None, "leak"),
    (1, ""),
    (2, "some text"),
    (2, "some text"),
    (2, "other text"),
    (3, " "),
]


def make_benchmark(docs):
    return with_conflicting_columns(
        create_small_dataframe(
            docs.sparkSession, [(1, "leak")], "item_id long, text string"
        )
    )


def round_trip(docs):
    vocabulary = bpe.Vocabulary.load()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


# Name -> (operator, expected row count for EDGE_CASE_ROWS, whether it preserves extra input columns).
OPERATORS = {
    "bpe": (round_trip, 7, True),
    "pii": (pii.redact_pii, 7, True),
    "near_duplicate_classes": (near_duplicate_classes, 6, False),
    "drop_near_duplicates": (drop_near_duplicates, 5, True),
    "find_contamination": (
        lambda docs: find_contamination(docs, make_benchmark(docs)),
        6,
        False,
    ),
    "drop_contaminated": (
        lambda docs: drop_contaminated(docs, make_benchmark(docs)),
        6,
        True,
    ),
    "fingerprint": (fingerprints.fingerprint, 7, True),
    "secrets": (find_secrets, 7, True),
    "toxicity": (
        lambda docs: toxicity.score_toxicity(docs, toxicity.Lexicon({"text": 1.0})),
        7,
        True,
    ),
    "repeats": (remove_repeats, 7, False),
    "language_model": (
        lambda docs: language_model.score(docs, language_model.train(docs)),
        7,
        False,
    ),
    "licenses": (find_licenses, 7, True),
    "languages": (
        lambda docs: identify_language(
            docs, fit_language_profiles(docs.withColumn("lang", docs.doc_id))
        ),
        7,
        True,
    ),
    "align_tokens": (lambda docs: align_tokens(docs, TokenizerPair.load()), 7, True),
    "align_corpus": (
        lambda docs: align_corpus(docs, TokenizerPair.load()).report(),
        7,
        False,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_conflicting_columns(spark, name):
    operator, expected_count, preserves_columns = OPERATORS[name]
    result = operator(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    rows = result.collect()
    assert len(rows) == expected_count and len(
        {col_name.lower() for col_name in result.columns}
    ) == len(result.columns)
    assert not preserves_columns or all(
        row["odd.name"] == row.shard == "mine" for row in rows
    )


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [[], [None]], ids=["no rows", "one null text"])
def test_handles_empty_table_and_null_text(spark, name, rows):
    assert len(OPERATORS[name][0](documents(spark, rows)).collect()) == len(rows)
