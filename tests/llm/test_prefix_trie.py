"""All chat turns in these tests are synthetic."""

import random
from collections import defaultdict
from functools import partial

import duckdb
import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from railgauge.llm import prefix_trie, queries, queries_sql
from railgauge.llm.digests import digest_ids
from railgauge.llm.prefix_trie import FORKS_SCHEMA, build_trie
from railgauge.llm.turn_products import Monoid, ProductBatch
from railgauge.operators.columns import create_small_dataframe
from railgauge.operators.lookups import join_busy_keys_apart
from tests.llm.support import sha256, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def group_turns_by_conversation(turns: list[tuple]) -> dict[int, list]:
    def sort_key(row: tuple) -> tuple:
        _, turn, role, text = row
        return (
            turn is not None,
            turn or 0,
            role,
            text[:64],
            sha256(f"{len(role)}:{role}{text}"),
        )

    sequences = defaultdict(list)
    for conv_id, _, *message in sorted(
        ((c, t, role or "", text or "") for c, t, role, text in turns), key=sort_key
    ):
        sequences[conv_id].append(tuple(message))
    return {
        conv_id: messages
        for conv_id, messages in sequences.items()
        if conv_id is not None
    }


def expand_forks(turns: list[tuple], forks: list[tuple] = ()) -> dict[int, list]:
    sequences = group_turns_by_conversation(turns)
    return sequences | {
        c: sequences.get(base, [])[:prefix_len] + sequences.get(c, [])[prefix_len:]
        for c, base, prefix_len in forks
    }


def reference_trie_report(sequences: dict[int, list]) -> list[tuple]:
    """Return the expected report rows by building a trie turn by turn and aggregating it bottom-up."""
    nodes = []

    def add_node(parent: dict | None, text: str) -> dict:
        depth = parent["depth"] + 1 if parent else 0
        nodes.append(
            {
                "parent": parent,
                "depth": depth,
                "text": text,
                "members": [],
                "ends": [],
                "children": {},
            }
        )
        return nodes[-1]

    for conv_id, sequence in sorted(sequences.items()):
        node = nodes[0] if nodes else add_node(None, "")
        node["members"].append(conv_id)
        for message in sequence:
            node = node["children"].get(message) or node["children"].setdefault(
                message, add_node(node, message[1])
            )
            node["members"].append(conv_id)
        node["ends"].append(str(conv_id))
    rows = []
    for node in reversed(nodes):
        members, children = node["members"], node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(members) - 1) * len(node["text"].encode()) + sum(
            child["saved"] for child in children
        )
        node_key = (
            members[0],
            node["depth"],
            node["parent"] and node["parent"]["members"][0],
        )
        rows.append(
            (
                *node_key,
                len(members),
                len(children),
                node["leaves"],
                node["saved"],
                sha256(",".join(node["ends"])),
            )
        )
    return rows


def random_conversations(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate low-cardinality turns and forks, so equal prefixes arise from different stored turns and positions."""
    rng = random.Random(seed)
    turns = [
        (
            conv_id,
            rng.choice([turn, turn, turn, 2, None]),
            rng.choice(["u", "u", "u", None]),
            text,
        )
        for conv_id in range(-20, 100)
        for turn, text in enumerate(
            rng.choices(["a", "a", "a", "é😀", "", None], k=rng.randrange(9))
        )
    ]
    forks = [
        (c, rng.randrange(-25, 105), rng.randrange(8)) for c in range(-25, 105) if c % 3
    ]
    return rng.sample(turns, len(turns)), forks


def report(spark, turns, forks=(), **options):
    dfs = (
        with_conflicting_columns(create_small_dataframe(spark, *table))
        for table in ((turns, TURNS_SCHEMA), (forks, FORKS_SCHEMA))
    )
    return queries.trie_report(build_trie(*dfs, **options))


@hypothesis.settings(deadline=None, max_examples=300)
@hypothesis.given(*[st.lists(st.integers(0, 2), max_size=6)] * 3)
def test_spliced_product_matches_product_of_materialized_sequence(
    new_prefix, old_prefix, suffix
):
    monoid = Monoid()

    def product(sequence: list[int]) -> ProductBatch:
        elements = monoid.of_turns(
            pa.array([bytes([turn]) * 16 for turn in sequence], pa.binary()),
            np.array(sequence),
        )
        prefix_products = monoid.running(elements, np.arange(len(sequence)) == 0)
        return ProductBatch(
            *(values[-1:].sum(axis=0, keepdims=True) for values in prefix_products)
        )

    shift = monoid.concatenate(product(new_prefix), monoid.invert(product(old_prefix)))
    assert (
        monoid.concatenate(shift, product(old_prefix + suffix)).to_arrow()
        == product(new_prefix + suffix).to_arrow()
    )
    assert (
        product(new_prefix + suffix).to_arrow()
        == product(suffix + new_prefix).to_arrow()
    ) == (new_prefix + suffix == suffix + new_prefix)


def test_trie_matches_brute_force_when_conversations_span_batches_blocks_and_tasks(
    spark, settings
):
    settings(NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    turns, forks = random_conversations(1)
    trie = build_trie(
        create_small_dataframe(spark, turns, TURNS_SCHEMA),
        create_small_dataframe(spark, forks, FORKS_SCHEMA),
        block_turns=3,
    )
    sequences = expand_forks(turns, forks)
    stored_sequences = group_turns_by_conversation(turns)
    assert_same_rows(queries.trie_report(trie), reference_trie_report(sequences))
    for node in trie.nodes.filter("depth > 0").collect():
        assert (
            stored_sequences[node.source_conv_id][node.source_position - 1]
            == sequences[node.conv_id][node.depth - 1]
        )


def test_widens_fingerprints_on_collision(spark, caplog):
    turns = [
        (conv_id, turn, "u", f"{conv_id % (9 + turn):02}")
        for conv_id in range(30)
        for turn in range(3)
    ]
    assert_same_rows(
        report(spark, turns, monoid=Monoid(lanes=1, prime=5)),
        reference_trie_report(expand_forks(turns)),
    )
    assert "widening" in caplog.text


def test_handles_very_long_conversation_and_many_duplicates(
    spark, settings, monkeypatch
):
    settings(NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    captured_dfs = []
    original_stored = prefix_trie.stored
    monkeypatch.setattr(
        prefix_trie,
        "stored",
        lambda df: captured_dfs.append(original_stored(df)) or captured_dfs[-1],
    )
    turns = [(7, turn, "u", "ab"[turn.bit_count() % 2]) for turn in range(20_000)]
    turns += [(conv_id, 0, "u", "a") for conv_id in range(100, 15_000)] + [
        (8, 0, "u", "x" * 2_000_000)
    ]
    forks = [(3, 7, 2**40), (9, 7, 12_345), (10, 8, 1)]
    assert_same_rows(
        report(spark, turns, forks), reference_trie_report(expand_forks(turns, forks))
    )
    assert (
        max(
            size
            for _, size in captured_dfs[0]
            .filter("source = 7")
            .groupBy("part")
            .count()
            .collect()
        )
        < 8_000
    )


def test_handles_skewed_fork_base_and_first_turn(spark, settings, monkeypatch):
    settings(NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        prefix_trie,
        "join_busy_keys_apart",
        partial(join_busy_keys_apart, most_busy_keys=12),
    )
    turns = [
        (c, turn, "u", f"{c % 50}" if turn or c % 3 else "hello")
        for c in range(900)
        for turn in range(4)
    ]
    forks = [(c, 2, 1 + c % 4) for c in range(1, 900, 3)]
    assert_same_rows(
        report(spark, turns, forks), reference_trie_report(expand_forks(turns, forks))
    )


def test_handles_null_duplicate_and_invalid_turns_and_forks(spark):
    long_text = "x" * 100
    turns = [
        (None, 0, "u", "a"),
        (1, None, None, None),
        (1, 0, "ab", "c"),
        (2, 0, "", ""),
        (2, 5, "a", "bc"),
    ]
    turns += [
        (3, 0, "u", long_text + "1"),
        (3, 0, "u", long_text + "2"),
        (4, 1, "u", long_text + "2"),
        (4, 1, "u", long_text + "1"),
    ] * 2
    forks = [
        (None, 1, 1),
        (1, None, 1),
        (2, 3, None),
        (3, 1, -1),
        (5, 1, 1),
        (5, 2, 9),
        (6, 77, 3),
    ]
    expected = reference_trie_report(expand_forks(turns, [(5, 2, 9), (6, 77, 3)]))
    assert_same_rows(report(spark, turns, forks), expected)


@pytest.mark.parametrize(
    "forks", [[], [(4, 5, 1)]], ids=["nothing", "one conversation without turns"]
)
def test_handles_empty_turns_table(spark, forks):
    assert_same_rows(
        report(spark, [], forks), reference_trie_report(expand_forks([], forks))
    )


def test_ids_are_hashed_in_numeric_order_across_ranges(spark):
    ids = [*range(-5_000, 9_000, 3), 2**62, -(2**62)]
    df = create_small_dataframe(
        spark,
        [*(("k", id_) for id_ in ids), ("k", None), ("k", 1), (None, 7)],
        "key string, id long",
    )
    expected = [("k", sha256(",".join(map(str, sorted(ids))))), (None, sha256("7"))]
    assert to_sorted_tuples(
        digest_ids(df.repartition(5), ["key"], "id", "digest")
    ) == to_sorted_tuples(expected)


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/conversations.parquet").create_view(
            "conversations"
        )
        expected = conn.sql(queries_sql.CONVERSATION_TRIE_SQL).fetchall()
    assert_same_rows(queries.conversation_trie(spark, data_dir), expected)
