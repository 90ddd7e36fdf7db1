import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from railgauge.llm import near_duplicates, queries
from railgauge.llm.arrays import mix64
from railgauge.llm.components import connected_components
from railgauge.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from railgauge.llm.weighted_minhash import sample_signature
from railgauge.operators.columns import create_small_dataframe
from tests.llm.support import collect_by_doc_id, column, documents, random_words
from tests.support import to_sorted_tuples


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        return node if parent[node] == node else find(parent[node])

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def brute_force_duplicate_classes(texts: dict[int, str]) -> dict[int, int]:
    """Return each document's class ID, using the exact weighted Jaccard similarity of all pairs sharing a shingle."""
    min_id_by_text = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        min_id_by_text.setdefault(text, doc_id)
    for text, doc_id in min_id_by_text.items():
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
        for shingle, count in Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        ).items():
            inverted_index[shingle or doc_id].append((doc_id, count))
    totals, overlaps = Counter(), Counter()
    for postings in inverted_index.values():
        weight = 1 + math.log(
            (1 + len(min_id_by_text))
            / (1 + max(len(postings), len(min_id_by_text) / 20))
        )
        totals.update({doc_id: count * weight for doc_id, count in postings})
        overlaps.update(
            {
                (a, b): min(count_a, count_b) * weight
                for (a, count_a), (b, count_b) in combinations(postings, 2)
            }
        )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap >= 0.8 * (totals[a] + totals[b] - overlap)
    ]
    classes = reference_connected_components(min_id_by_text.values(), edges)
    return {doc_id: classes[min_id_by_text[text]] for doc_id, text in texts.items()}


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate clusters of edited copies with similarities above and below the threshold, plus unrelated texts."""
    rng, texts = random.Random(10), []
    boilerplate = random_words(rng, 30)
    for size in (150, 40, 6, 3, 2, 2, *[1] * 30):
        cluster = [boilerplate + random_words(rng, 170)]
        while len(cluster) < size:
            cluster.append(list(rng.choice(cluster)))
            for _ in range(rng.randrange(7)):
                cluster[-1][rng.randrange(200)] = random_words(rng, 1)[0]
        texts += map(" ".join, cluster)
    texts += [texts[-1]] * 100 + [
        "",
        "",
        "?!",
        "...",
        "one two",
        "One, two!",
        "la " * 50,
        "la " * 55,
        "la " * 500,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 50_000, "tile_entries": 6_000}])
def test_classes_match_brute_force_regardless_of_partitioning(spark, limits):
    texts = make_near_duplicate_texts()
    expected = brute_force_duplicate_classes(texts)
    assert 50 < len(set(expected.values())) < 150
    assert collect_by_doc_id(
        near_duplicate_classes(documents(spark, texts.items()), **limits)
    ) == {
        doc_id: (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in expected.items()
    }


def test_groups_copies_sharing_80_percent_of_unweighted_shingles(spark):
    rng, texts = random.Random(14), []
    for _ in range(60):
        words = random_words(rng, 300)
        texts += [
            " ".join(words),
            " ".join(
                f"x{word}" if i % 50 == 25 else word for i, word in enumerate(words)
            ),
        ]
    chinese = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(3_000))
    texts += [chinese, f"{chinese[:1_500]}的{chinese[1_501:]}", chinese[::-1]]
    assert column(near_duplicate_classes(documents(spark, texts)), "class_id") == [
        i - i % 2 for i in range(123)
    ]


def test_templated_pages_only_probe_tiles_containing_their_duplicates(
    spark, monkeypatch
):
    rng = random.Random(15)
    visit_dfs = []
    original_outsider_visits = near_duplicates._outsider_visits

    def spy_outsider_visits(*dfs):
        visit_dfs.append(original_outsider_visits(*dfs))
        return visit_dfs[0]

    monkeypatch.setattr(near_duplicates, "_outsider_visits", spy_outsider_visits)
    template = random_words(rng, 200)
    bodies = [random_words(rng, 10) for _ in range(600)]
    texts = [template + body for body in bodies] + [
        template + body + ["more"] for body in bodies[:40]
    ]
    # Add a document containing every body, so that no body is unique to a single page.
    texts = dict(enumerate(map(" ".join, [*texts, sum(bodies, [])])))
    result = near_duplicate_classes(
        documents(spark, texts.items()), tile_entries=20_000
    )
    assert column(result, "class_id") == [*range(600), *range(40), 640]
    assert visit_dfs[0].count() <= 4 * 40


def test_very_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(11)
    words = random_words(rng, 40_000)
    texts = [
        words,
        words[:20_000] + random_words(rng, 20_000),
        random_words(rng, 1_000) + words[1_000:],
    ]
    assert column(
        near_duplicate_classes(documents(spark, map(" ".join, texts))), "class_id"
    ) == [0, 1, 0]


def test_keeps_one_row_per_class_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A, b"),
        (3, "c"),
        (3, "d"),
        (4, "e"),
        (None, "e"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (7, "f"), (None, "F!")])
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        [(1, "a b"), (3, "c"), (3, "d"), (None, "e"), (5, None), (None, "F!")]
    )


@pytest.mark.parametrize("spread", [0.2, 1.0, 3.0])
def test_signature_agreement_estimates_weighted_jaccard_similarity(spread):
    weights_a, weights_b = np.random.default_rng(12).lognormal(1, spread, (2, 600))
    elements = mix64(np.arange(600, dtype=np.uint64))
    agreement = np.mean(
        sample_signature(elements, weights_a, 8_000)
        == sample_signature(elements, weights_b, 8_000)
    )
    assert agreement == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.02,
    )


@pytest.mark.parametrize("edges_per_task", [1, 10**6])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(13)
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(999, i) for i in range(100, 300)]
        + [(5_000, 5_000), (1, 0)]
    )
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(200)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = create_small_dataframe(
        spark, [*edges, (None, 7)], "a long, b long"
    ).repartition(8)
    result = connected_components(edges_df, edges_per_task)
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [(node, root) for node, root in expected.items() if node != root]
    )


def test_query_matches_brute_force(spark, data_dir, sample_texts):
    result = collect_by_doc_id(queries.near_duplicates(spark, data_dir))
    assert {
        doc_id: row.class_id for doc_id, row in result.items()
    } == brute_force_duplicate_classes(sample_texts)
