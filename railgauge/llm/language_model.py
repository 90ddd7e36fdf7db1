"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

Texts are tokenized on ASCII whitespace, with A to Z lowercased, and terminated by an end token, which also serves
as the context of a text's first word. Unigrams are identified by a 64-bit hash, and higher-order n-grams by their
bucket and a 32-bit hash, whose collision rate is far below the filter's own false positive rate.

Training counts every n-gram in every text and builds one filter per hash bucket, so the model scales with the
corpus and no task builds more than one bucket. If the model's measured size is within the broadcast threshold, it
is broadcast and scoring needs no shuffle. A larger model stays distributed and the lookup keys are shuffled to its
buckets. Both strategies give identical results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from railgauge.llm.arrays import (
    ODD_MULTIPLIER,
    factorize_hashes,
    look_up,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    pack_binary,
    unpack_binary,
)
from railgauge.llm.bloom import (
    PackedBloomFilters,
    build_bloom_filter,
    dequantize_counts,
    quantize_counts,
)
from railgauge.llm.shards import (
    SHARD_BYTES,
    assign_buckets,
    with_shard_id,
    unpack_in_key_order,
    pack_by_bucket,
    shard_count,
    hash_shard_id,
)
from railgauge.llm.texts import (
    NON_WHITESPACE_MASK,
    Texts,
    iter_text_blocks,
    prepare_for_arrow_udf,
    text_bytes,
)
from railgauge.runtime import checkpoint_and_measure

NGRAM_ORDER = 2
MAX_BROADCAST_BYTES = 192 * 2**20

# The maximum interpolation weight of a context, and the context count at which half of that weight is reached.
CONTEXT_WEIGHT = 0.4
CONTEXT_HALF_SATURATION = 20

_FETCH_BATCH_BYTES = 32 * 2**20
_END_TOKEN_HASH = np.uint64(0x9FB21C651E98DF25)
_ONE = np.uint64(1)
_HALF_KEY_BITS = np.uint64(32)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# The quantization level of each queried key, and the exact count of each unigram among those keys.
LookupResults = tuple[np.ndarray, np.ndarray]


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return (keys & _ONE).astype(bool)


def _split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split keys into the parts a bucket needs: the low 32 bits of every key and the high 32 bits of each unigram."""
    return keys.astype(np.uint32), (keys[_is_unigram(keys)] >> _HALF_KEY_BITS).astype(
        np.uint32
    )


def _bucket_keys(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Combine key halves into bucket-local 64-bit keys. Higher-order n-grams use their low half for both halves."""
    upper = low.astype(np.uint64)
    upper[_is_unigram(upper)] = high
    return upper << _HALF_KEY_BITS | low


def _group_keys_by_bucket(
    keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.Table:
    """Pack sorted keys into one row per bucket, with the bucket's slice of each column, then ``low`` and ``high``."""
    low, high = _split_keys(keys)
    table = pack_by_bucket(keys, n_buckets, **columns, low=low)
    offsets = np.searchsorted(
        assign_buckets(keys[_is_unigram(keys)], n_buckets),
        np.append(table["bucket"], n_buckets),
    )
    return table.append_column("high", pack_binary(offsets, high))


@dataclass(frozen=True)
class NGrams:
    """The n-grams of a block of texts, stored as indices into its distinct ``keys``. Only unigrams have odd keys.

    ``places[n - 1][i]`` indexes the n-gram ending at token ``i``, or is -1 if it would cross into a previous text.
    """

    offsets: np.ndarray
    keys: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: Texts, order: int) -> "NGrams":
        words = texts.words(NON_WHITESPACE_MASK)
        tokens = np.insert(words.hashes() | _ONE, words.offsets[1:], _END_TOKEN_HASH)
        offsets = words.offsets + np.arange(len(words.offsets))
        ngram_hashes = np.tile(tokens, (order, 1))
        for lower_order, higher_order in zip(ngram_hashes, ngram_hashes[1:]):
            higher_order[:] = (
                mix64(np.roll(lower_order, 1) * ODD_MULTIPLIER + tokens) & ~_ONE
            )
        is_valid = (
            np.arange(order)[:, None]
            <= np.arange(1, len(tokens) + 1) - offsets[offsets_to_run_ids(offsets)]
        )
        key_indices = np.full(ngram_hashes.shape, -1)
        keys, key_indices[is_valid] = factorize_hashes(ngram_hashes[is_valid])
        return cls(offsets, keys, key_indices)


@dataclass(frozen=True)
class NgramLookup:
    """In-memory lookup table for consecutive model buckets, holding their Bloom filters and exact unigram counts."""

    filters: PackedBloomFilters
    tokens: np.ndarray
    token_counts: np.ndarray

    def answers(
        self, low: np.ndarray, high: np.ndarray, bucket_ids: np.ndarray
    ) -> LookupResults:
        keys = _bucket_keys(low, high)
        return self.filters.levels(keys, bucket_ids), look_up(
            self.tokens, self.token_counts, keys[_is_unigram(keys)]
        )


def _build_lookup_arrays(
    rows: Iterable[dict], n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Build the arrays backing an :class:`NgramLookup` from the sorted rows of all buckets, or of a single bucket."""
    dtypes = {"filter": np.uint8, "tokens": np.uint64, "token_counts": np.int64}
    filter_sizes = np.zeros(n_buckets, np.int64)
    buffers = {name: bytearray() for name in dtypes}
    for row in rows:
        filter_sizes[row["bucket"] % n_buckets] = len(row["filter"])
        for name in dtypes:
            buffers[name] += row[name]
    return lengths_to_offsets(filter_sizes), *(
        np.frombuffer(buffers[name], dtype) for name, dtype in dtypes.items()
    )


def _lookup_from_arrays(arrays: tuple[np.ndarray, ...]) -> NgramLookup:
    return NgramLookup(PackedBloomFilters(*arrays[:2]), *arrays[2:])


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. ``table`` has one row per bucket.

    ``n_tokens`` and ``n_distinct`` are the total and distinct token counts of the training corpus. ``n_quantised``
    is the sum of the quantized token counts, which is used to normalize the model's probabilities.
    """

    table: DataFrame
    buckets: int
    order: int
    n_tokens: int
    n_distinct: int
    n_bytes: int
    n_quantised: float

    @property
    def totals(self) -> tuple[float, float]:
        """The exact and quantized count totals, with add-one smoothing over the vocabulary and one unknown token."""
        return (
            self.n_tokens + self.n_distinct + 1,
            self.n_quantised + self.n_distinct + 1,
        )

    def rows(self) -> Iterator[dict]:
        """Yield the bucket rows in ascending order, fetching in batches to avoid holding two copies of the model."""
        buckets_per_batch = max(
            self.buckets * _FETCH_BATCH_BYTES // max(self.n_bytes, _FETCH_BATCH_BYTES),
            1,
        )
        for start in range(0, self.buckets, buckets_per_batch):
            batch = self.table.filter(
                col("bucket").between(start, start + buckets_per_batch - 1)
            ).toArrow()
            for row_idx in np.argsort(batch["bucket"].to_numpy()):
                yield from batch.slice(row_idx, 1).to_pylist()


def train(
    docs: DataFrame, order: int = NGRAM_ORDER, shard_bytes: int = SHARD_BYTES
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in the ``text`` of every row.

    Texts are neither truncated nor deduplicated. A null or empty text contains only the end token. An empty input
    produces an empty model, which gives every text a score of 0.
    """
    n_buckets = shard_count(docs, shard_bytes) * max(order - 1, 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_blocks(batch["text"], shard_bytes):
                ngrams = NGrams.of(texts, order)
                counts = np.bincount(ngrams.places[ngrams.places >= 0]).astype(
                    np.uint32
                )
                yield from _group_keys_by_bucket(
                    ngrams.keys, n_buckets, counts=counts
                ).to_batches()

    def build_bucket(rows: pa.Table) -> pa.Table:
        counts, low, high = (
            unpack_binary(rows[name], np.uint32)[1]
            for name in ("counts", "low", "high")
        )
        keys, key_indices = factorize_hashes(_bucket_keys(low, high))
        counts = np.bincount(key_indices, counts).astype(np.int64)
        is_unigram = _is_unigram(keys)
        return pa.table(
            {
                "bucket": rows["bucket"][:1],
                "filter": [build_bloom_filter(keys, counts)],
                "tokens": [keys[is_unigram].tobytes()],
                "token_counts": [counts[is_unigram].tobytes()],
                "n_tokens": [counts[is_unigram].sum()],
                "n_quantised": [
                    dequantize_counts(quantize_counts(counts[is_unigram])).sum()
                ],
            }
        )

    texts_df = prepare_for_arrow_udf(docs.select(text_bytes()))
    partial_counts_df = texts_df.mapInArrow(
        count_ngrams, "bucket int, counts binary, low binary, high binary"
    )
    schema = "bucket int, filter binary, tokens binary, token_counts binary, n_tokens long, n_quantised double"
    model_df, *stats = checkpoint_and_measure(
        partial_counts_df.groupBy("bucket").applyInArrow(build_bucket, schema),
        "sum(n_tokens)",
        "sum(length(tokens) DIV 8)",
        "sum(length(filter) + length(tokens) + length(token_counts) + 8)",
        "sum(n_quantised)",
    )
    return LanguageModel(model_df, n_buckets, order, *stats)


def _compute_scores(
    doc_ids: pa.Array,
    ngrams: NGrams,
    lookup_results: LookupResults,
    exact_total: float,
    quantized_total: float,
) -> pa.Table:
    """Compute the score of each text in a block from the lookup results for the block's keys."""
    key_levels, token_counts = lookup_results
    unigram_indices = np.cumsum(_is_unigram(ngrams.keys)) - 1
    exact_counts = token_counts[unigram_indices[ngrams.places[0]]]
    levels = np.append(key_levels, np.uint8(0))[ngrams.places]
    probability = (dequantize_counts(levels[0]) + 1) / quantized_total
    for lower_order, higher_order, key_indices in zip(
        levels, levels[1:], ngrams.places[1:]
    ):
        # An n-gram cannot be more frequent than its prefix or suffix; capping it corrects most false positives.
        context_level = np.roll(lower_order, 1) * (key_indices >= 0)
        np.minimum(
            higher_order, np.minimum(lower_order, context_level), out=higher_order
        )
        context_count = dequantize_counts(context_level)
        weight_per_count = CONTEXT_WEIGHT / (context_count + CONTEXT_HALF_SATURATION)
        probability = (
            weight_per_count * dequantize_counts(higher_order)
            + (1 - weight_per_count * context_count) * probability
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, ngrams.offsets[:-1])

    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(ngrams.offsets),
            "n_known": sum_per_text(np.sign(exact_counts)),
            "base_score": sum_per_text(np.log10((exact_counts + 1) / exact_total)),
            "score": sum_per_text(np.log10(np.minimum(probability, 1))),
        }
    )


def _score_by_broadcast(texts_df: DataFrame, model: LanguageModel) -> DataFrame:
    order = model.order
    n_buckets = model.buckets
    totals = model.totals
    arrays_bc = texts_df.sparkSession.sparkContext.broadcast(
        _build_lookup_arrays(model.rows(), n_buckets)
    )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _lookup_from_arrays(arrays_bc.value)
        for batch in batches:
            for block, block_texts in iter_text_blocks(batch["text"]):
                ngrams = NGrams.of(block_texts, order)
                lookup_results = lookup.answers(
                    *_split_keys(ngrams.keys), assign_buckets(ngrams.keys, n_buckets)
                )
                yield from _compute_scores(
                    batch["doc_id"][block], ngrams, lookup_results, *totals
                ).to_batches()

    return prepare_for_arrow_udf(texts_df).mapInArrow(score_blocks, _SCORES_SCHEMA)


def _score_by_shuffle(
    texts_df: DataFrame, model: LanguageModel, shard_bytes: int
) -> DataFrame:
    order = model.order
    n_buckets = model.buckets
    totals = model.totals

    def build_requests(shard: pa.Table) -> pa.Table:
        return with_shard_id(
            shard,
            _group_keys_by_bucket(
                NGrams.of(Texts.of(shard["text"]), order).keys, n_buckets
            ),
        )

    def probe_bucket(requests: pa.Table, bucket: pa.Table) -> pa.Table:
        (key_offsets, low), (token_offsets, high) = (
            unpack_binary(requests[name], np.uint32) for name in ("low", "high")
        )
        levels, counts = _lookup_from_arrays(
            _build_lookup_arrays(bucket.to_pylist(), 1)
        ).answers(low, high, np.zeros(len(low), np.int64))
        responses = requests.select(["shard", "bucket"]).append_column(
            "levels", pack_binary(key_offsets, levels)
        )
        return responses.append_column("counts", pack_binary(token_offsets, counts))

    def score_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_results = unpack_in_key_order(
            responses, "levels", np.uint8
        ), unpack_in_key_order(responses, "counts", np.int64)
        return _compute_scores(
            shard["doc_id"],
            NGrams.of(Texts.of(shard["text"]), order),
            lookup_results,
            *totals,
        )

    n_shards = shard_count(texts_df.select(col("text").cast("string")), shard_bytes)
    texts_by_shard = texts_df.select(
        hash_shard_id(n_shards, "doc_id", "text"), "*"
    ).groupBy("shard")
    requests_by_bucket = texts_by_shard.applyInArrow(
        build_requests, "bucket int, low binary, high binary, shard int"
    ).groupBy("bucket")
    cogrouped = requests_by_bucket.cogroup(model.table.groupBy("bucket"))
    responses_df = cogrouped.applyInArrow(
        probe_bucket, "shard int, bucket int, levels binary, counts binary"
    )
    return texts_by_shard.cogroup(responses_df.groupBy("shard")).applyInArrow(
        score_shard, _SCORES_SCHEMA
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row of scores per row of ``docs`` (integer ``doc_id``, ``text``), even for null or duplicate IDs:

    * ``doc_id``, ``n_tokens`` and ``n_known``, the number of tokens that are in the training vocabulary;
    * ``base_score``: the baseline log10 probability, from exact unigram counts with add-one smoothing;
    * ``score``: the log10 probability from the Bloom filter's counts. Each order is interpolated with the next
      lower one, with a weight that grows with its context count; unigrams use add-one smoothing.

    A null text is treated as empty and has only the end token. Texts are never truncated. Other columns are ignored.
    """
    texts_df = docs.select(col("doc_id").cast("long").alias("doc_id"), text_bytes())
    if model.n_bytes + 8 * model.buckets <= most_broadcast_bytes:
        return _score_by_broadcast(texts_df, model)
    return _score_by_shuffle(texts_df, model, shard_bytes)
