"""Test that operators that shuffle return the same rows when some of their tasks are recomputed."""

import random

import pytest

from railgauge.llm import language_model
from railgauge.llm.decontamination import find_contamination
from railgauge.llm.near_duplicates import near_duplicate_classes
from railgauge.llm.repeats import remove_repeats
from tests.llm.support import collect_by_doc_id, documents, random_words

SHARD_BYTES = 8_000


def scores_without_a_broadcast(docs):
    model = language_model.train(docs, shard_bytes=SHARD_BYTES)
    return language_model.score(
        docs, model, most_broadcast_bytes=0, shard_bytes=SHARD_BYTES
    )


def contamination(docs):
    benchmark = docs.filter("doc_id < 5").withColumnRenamed("doc_id", "item_id")
    return find_contamination(docs, benchmark, shard_bytes=SHARD_BYTES)


OPERATORS = {
    "near_duplicates": lambda docs: near_duplicate_classes(
        docs, shard_bytes=SHARD_BYTES
    ),
    "contamination": contamination,
    "repeats": lambda docs: remove_repeats(docs, shard_bytes=SHARD_BYTES),
    "language_model": scores_without_a_broadcast,
}


def drop_half_of_shuffle_output(spark, first_shuffle_id: int) -> int:
    """Simulate executor loss by unregistering every second map output, and return the number dropped."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    n_dropped = 0
    for shuffle_id in filter(
        tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId())
    ):
        statuses = list(tracker.shuffleStatuses().apply(shuffle_id).mapStatuses())
        for map_index, status in list(enumerate(statuses))[::2]:
            if status is not None:
                tracker.unregisterMapOutput(shuffle_id, map_index, status.location())
                n_dropped += 1
    return n_dropped


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_partial_shuffle_output_loss(spark, settings, name):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(21)
    originals = [random_words(rng, 120) for _ in range(30)]
    texts = [
        " ".join(rng.choice(originals) + random_words(rng, i % 3)) for i in range(100)
    ]

    first_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()
    result = OPERATORS[name](documents(spark, [*texts, None]).repartition(6))
    expected = collect_by_doc_id(result)
    assert drop_half_of_shuffle_output(spark, first_shuffle_id) > 0
    assert collect_by_doc_id(result) == expected and len(expected) == 101
