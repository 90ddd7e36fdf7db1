"""The insults in this module are synthetic test data, and some are deliberately obfuscated."""

import math
import random
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from railgauge.llm import logistic, queries, toxicity
from railgauge.llm.logistic import EXAMPLES_SCHEMA, fit_logistic_regression
from railgauge.operators.columns import create_small_dataframe
from tests.llm.support import (
    collect_by_doc_id,
    column,
    documents,
    with_conflicting_columns,
)

LEXICON = toxicity.Lexicon(
    {"idiot": 5.0, "trash": 4.0, "moron*": 5.0, "shut up": 2.0, "ass": 5.0}, bias=-3.0
)
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT!!",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "“idiot”",
        "idiot$$$",
    ],
)
def test_normalization_removes_obfuscation(disguised):
    assert toxicity.normalize_text(f"you {disguised}").startswith(" you idiot ")


@pytest.mark.parametrize(
    "text, counts",
    [
        ("1oser", [1, 0, 0]),
        ("loser, 1053r and 1d10t", [2, 1, 0]),
        ("ʟᴏꜱᴇʀ i\u0336d\u0336i\u0336o\u0336t\u0336", [1, 1, 0]),
        ("9ar8age", [0, 0, 1]),
        ("@idiot idiot1 id!ot ídiot", [0, 4, 0]),
        ("@1diot 2loser99 idiot!loser", [2, 2, 0]),
        ("garbage co11ection, 1053", [0, 0, 0]),
    ],
)
def test_counts_each_obfuscated_term_once_across_leetspeak_variants(text, counts):
    _, hits = toxicity.LexiconMatcher(
        ["loser", "idiot", "garbage"], toxicity.EXCEPTION_PHRASES
    ).count(text)
    assert [hits[term_index] for term_index in range(3)] == counts


def test_terms_match_whole_words_outside_exception_phrases(spark):
    expected = {
        "a classic idiotic passage": [],
        "room 455": [],
        "what an a55": ["ass"],
        "so moronic, shut   UP": ["moron*", "shut up"],
        "empty the trash can": [],
        "take out the trash": [],
        "you are trash. Can you go?": ["trash"],
        "trash in a trash can": ["trash"],
    }
    assert column(
        toxicity.score_toxicity(documents(spark, expected), LEXICON), "toxic_terms"
    ) == [*expected.values()]


def test_score_sums_weights_and_normalizes_by_length(spark):
    texts = [
        None,
        "",
        "idiot idiot trash",
        "fine " * 299 + "idiot",
        "fine " * 199_999 + "idiot",
    ]
    logits = [-3, -3, -3 + 14 / math.sqrt(1.03), -3 + 5 / 2, -3 + 5 / math.sqrt(2_001)]
    scores = column(
        toxicity.score_toxicity(documents(spark, texts), LEXICON), "toxicity"
    )
    assert scores == pytest.approx([1 / (1 + math.exp(-logit)) for logit in logits])


def reference_score(text: str, lexicon: toxicity.Lexicon) -> float:
    """Compute the score by matching every term and exception at every position of every text variant."""

    def find_spans(phrase: str) -> set[tuple[int, int]]:
        size = len(phrase.split())
        pattern = re.compile(phrase.replace("*", ".*").encode())
        candidates = (
            (words, i)
            for words in toxicity.tokenize_variants(text)
            for i in range(len(words))
        )
        return {
            (i, i + size)
            for words, i in candidates
            if pattern.fullmatch(b" ".join(words[i : i + size]))
        }

    exception_spans = [
        span for phrase in lexicon.exceptions for span in find_spans(phrase)
    ]
    matches = [
        (weight, *span)
        for term, weight in lexicon.weights.items()
        for span in find_spans(term)
    ]
    total = sum(
        weight
        for weight, start, end in matches
        if not any(a <= start and end <= b for a, b in exception_spans)
    )
    n_words = sum(word != b"." for word in toxicity.tokenize_variants(text)[0])
    return 1 / (1 + math.exp(-lexicon.bias - total / math.sqrt(1 + n_words / 100)))


def test_scores_match_brute_force(spark):
    rng = random.Random(9)
    words = "idiot 1d10t @idiot id!ot proof trash tr4sh7 can b1n the moronic shut up ass class été 42 . !".split()
    texts = [
        " ".join(rng.choices([*words, "take out the"], k=rng.randrange(25)))
        for _ in range(600)
    ]
    lexicon = toxicity.Lexicon(
        {term: weight / 10 for term, weight in LEXICON.weights.items()}
    )
    scores = column(
        toxicity.score_toxicity(documents(spark, texts), lexicon), "toxicity"
    )
    assert scores == pytest.approx([reference_score(text, lexicon) for text in texts])


def test_single_task_and_distributed_fits_are_identical(spark):
    rng = random.Random(10)
    rows = [(i % 2, [i % 2, 2 + i % 7], [rng.random(), 1.0]) for i in range(200)] + [
        (0, [], [])
    ] * 50
    examples_df = create_small_dataframe(
        spark, rows, f"label int, {EXAMPLES_SCHEMA}"
    ).withColumn("weight", lit(1.0))
    (weights, bias), (distributed_weights, distributed_bias) = (
        fit_logistic_regression(examples_df, 9, 6, entries) for entries in (10**6, 200)
    )
    assert (list(weights), bias) == (
        list(distributed_weights),
        distributed_bias,
    ) and weights[1] > weights[0] == 0


def test_distributed_fit_switches_to_single_task_once_weights_are_sparse(
    spark, monkeypatch
):
    rng = random.Random(11)
    jobs = []
    original_summed = logistic.summed
    rows = [
        (1, [i % 2, *rng.sample(range(2, 60), 30)], [1.0] + [0.01] * 30)
        for i in range(100)
    ]
    examples_df = create_small_dataframe(
        spark, rows + [(0, [], [])] * 100, f"label int, {EXAMPLES_SCHEMA}"
    ).withColumn("weight", lit(1.0))
    monkeypatch.setattr(
        logistic, "summed", lambda *args: jobs.append(1) or original_summed(*args)
    )
    single_task_fit, distributed_fit = (
        fit_logistic_regression(examples_df, 60, task_entries=entries)
        for entries in (10**6, 2_000)
    )
    assert [*distributed_fit[0], distributed_fit[1]] == pytest.approx(
        [*single_task_fit[0], single_task_fit[1]], abs=0.01
    )
    assert 0 < len(jobs) < logistic.TRAINING_STEPS / 4


def test_training_handles_null_and_very_long_texts_and_conflicting_columns(spark):
    texts = [
        None,
        "",
        "fine",
        "fine too",
        "grob",
        "grob fine",
        "fine " * 200_000 + "grob",
        None,
    ]
    labels_df = create_small_dataframe(
        spark, [(i, int(i >= 4)) for i in range(8)], LABELS_SCHEMA
    )
    input_dfs = with_conflicting_columns(
        documents(spark, texts)
    ), labels_df.withColumns({"label": lit(0), "text": lit("")})
    assert list(toxicity.learn_lexicon(*input_dfs).weights) == ["grob"]


def test_training_learns_injected_insults_and_ignores_words_of_duplicated_text(spark):
    rng = random.Random(6)
    insults = ["grob", "snik", "vlurp"]
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(2_000)]
    texts = [
        rng.choices(vocabulary, k=40) + rng.choices(insults, k=2 * (i % 5 == 0))
        for i in range(600)
    ]
    texts += [["harmless", *texts[0]]] * 50
    labels = [
        (i, int(any(word in insults for word in words)))
        for i, words in enumerate(texts)
    ]
    labels += [(0, 0), (None, 1), (1, None), (10**6, 1)]
    lexicon = toxicity.learn_lexicon(
        documents(spark, map(" ".join, texts)),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )

    unseen_texts = [
        " ".join(texts[-1][:-2]),
        " ".join([*vocabulary[:40], "GR0B", "snik"]),
    ]
    clean_score, toxic_score = column(
        toxicity.score_toxicity(documents(spark, unseen_texts), lexicon), "toxicity"
    )
    assert clean_score < toxicity.TOXICITY_THRESHOLD < toxic_score


def make_random_words(rng: random.Random, alphabet: str, count: int) -> list[str]:
    return ["".join(rng.choices(alphabet, k=8)) for _ in range(count)]


def train_lexicon(spark, examples: list[tuple[list[str], int]]) -> toxicity.Lexicon:
    labels_df = create_small_dataframe(
        spark, [(i, label) for i, (_, label) in enumerate(examples)], LABELS_SCHEMA
    )
    return toxicity.learn_lexicon(
        documents(spark, [" ".join(words) for words, _ in examples]), labels_df
    )


def test_training_is_robust_to_exact_and_near_duplicates_of_long_text(spark):
    rng = random.Random(7)
    insults = ["grob", "snik", "vlurp", "zank"]
    common_words = make_random_words(rng, "abcdefgh", 500)
    rare_words = make_random_words(rng, "mnopqrstu", 2_500)
    examples = [(rng.choices(common_words, k=40), 0) for _ in range(800)]
    examples += [
        (rng.choices(common_words, k=40) + rng.sample(insults, 2), 1)
        for _ in range(120)
    ]
    long_doc = rare_words + insults[:2] * 15
    examples += [(long_doc, 1)] * 200 + [
        (long_doc[:i] + long_doc[i + 1 :], 1) for i in range(200)
    ]
    lexicon = train_lexicon(spark, examples)

    unseen_texts = [
        " ".join(rare_words[:300]),
        " ".join(rare_words),
        " ".join(common_words[:40] + insults[2:]),
    ]
    *clean_scores, toxic_score = column(
        toxicity.score_toxicity(documents(spark, unseen_texts), lexicon), "toxicity"
    )
    assert max(clean_scores) < toxicity.TOXICITY_THRESHOLD < toxic_score


def test_training_deduplicates_texts_using_majority_label(spark):
    words = make_random_words(random.Random(8), "abcdefgh", 40)
    examples = [([word, "grob"], 1) for word in words[:10]] + [
        ([word], 0) for word in words[10:]
    ]
    duplicates = [examples[0], examples[-1]] * 100 + [(examples[-1][0], 1)]
    lexicon = train_lexicon(spark, examples)
    assert (
        list(lexicon.weights) == ["grob"]
        and train_lexicon(spark, examples + duplicates) == lexicon
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0)], [(7, 1), (8, 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, ["idiot", "idiot"])
    lexicon = toxicity.learn_lexicon(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert max(column(toxicity.score_toxicity(docs_df, lexicon), "toxicity")) < 0.1


def test_held_out_precision_and_recall(spark, data_root):
    result = collect_by_doc_id(queries.toxicity_scores(spark, str(data_root / "sf0.1")))
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in result.items()
    )
    pairs = [
        (row["toxic"], result[row["doc_id"]].predicted)
        for row in labels
        if result[row["doc_id"]].held_out
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((0, 1))) >= 0.95
    assert true_positives / (true_positives + pairs.count((1, 0))) >= 0.9


def test_held_out_labels_do_not_leak_into_lexicon(spark, small_data_dir, tmp_path):
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 3 == 1, 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels_df = queries.read_table(spark, small_data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_texts(spark, small_data_dir).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert queries.toxicity_lexicon(spark, str(tmp_path)) == queries.toxicity_lexicon(
        spark, small_data_dir
    )
