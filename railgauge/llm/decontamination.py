"""Detect and remove training documents that overlap benchmark items, using suffix arrays of the training text.

Each task builds a word-level suffix array per shard of its documents and binary-searches it for every suffix of
every item. The training text is never shuffled; each suffix array is queried with the benchmark one block at a
time. Items that share a phrase map to the same suffix range, which is read once, so a prompt repeated in thousands
of items costs no more than one item. Up to ``MAX_BYTES_PER_PASS`` of the benchmark are broadcast at a time.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A *window* is an n-gram of
``window`` consecutive words of an item; a shorter, non-empty item counts as a single window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from railgauge.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_start_mask,
    make_struct_array,
)
from railgauge.llm.expressions import bind_once, running
from railgauge.llm.shards import stored
from railgauge.llm.texts import (
    WordSpans,
    iter_text_blocks,
    prepare_for_arrow_udf,
    text_bytes,
    text_or_empty,
)
from railgauge.operators.columns import union_all
from railgauge.operators.lookups import broadcast_if_small

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 4 * 2**20
MAX_BYTES_PER_PASS = 64 * 2**20

_ITEM_OVERHEAD_BYTES = 32
_END_OF_TEXT, _UNKNOWN_WORD = 0, -1
_MATCHES_TYPE = "array<struct<start:int,length:int,item_id:string>>"


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling. Only ties are re-sorted."""
    order = np.arange(len(tokens))
    rank = np.append(tokens.astype(np.int64) + 1, 0)
    tied, prefix_len = order.copy(), 1
    while len(tied):
        positions = order[tied]
        keys = (
            rank[positions] << 32
            | rank[np.minimum(positions + prefix_len, len(tokens))]
        )
        key_order = np.argsort(keys)
        order[tied] = positions = positions[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[positions] = np.maximum.accumulate((tied + 1) * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_len = 2 * prefix_len
    return order


def _lower_bounds(
    tokens: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
    targets: np.ndarray,
) -> np.ndarray:
    """In each range of suffixes sharing a ``depth``-word prefix, find the first whose next word is >= its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_less = tokens[suffixes[mid] + depth] < targets[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
        active = active[low[active] < high[active]]
    return low


@dataclass(frozen=True)
class Items:
    """A block of benchmark items: their ``words`` and the hashes of their ``windows``, each with per-item offsets."""

    first_item: int
    words: pa.DictionaryArray
    word_offsets: np.ndarray
    window_offsets: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, first_item: int, words: WordSpans, window: int) -> "Items":
        return cls(
            first_item,
            words.strings().dictionary_encode(),
            words.offsets,
            *words.shingles(window),
        )


class Shard:
    """A suffix array over a shard of texts, with the matches accumulated across benchmark blocks."""

    def __init__(self, words: WordSpans, window: int):
        self.window = window
        self.vocabulary = words.strings().dictionary_encode()
        self.tokens = np.insert(
            self.vocabulary.indices.to_numpy() + 1, words.offsets[1:], _END_OF_TEXT
        )
        self.text_starts = words.offsets + np.arange(len(words.offsets))
        self.suffixes, self.word_offsets = build_suffix_array(
            self.tokens
        ), lengths_to_offsets(np.bincount(self.tokens))
        # Length and item index of the longest match starting at each position.
        self.lengths, self.items = np.zeros((2, len(self.tokens)), np.int32)
        self.found_windows = [np.empty((0, 2), np.int64)]

    def _ranges(self, items: Items) -> Iterator[tuple[int, np.ndarray]]:
        """Narrow the suffix array range of every item suffix one word at a time, until it no longer matches.

        Yields each depth with a column (low, high, window size, item, word) per suffix that has matched a full window.
        """
        word_ids = pc.add(
            pc.index_in(items.words.dictionary, self.vocabulary.dictionary), 1
        ).fill_null(_UNKNOWN_WORD)
        query = word_ids.to_numpy()[items.words.indices.to_numpy()]
        item_idx = offsets_to_run_ids(items.word_offsets)
        words_left = items.word_offsets[item_idx + 1] - np.arange(len(item_idx))
        window = np.minimum(np.diff(items.word_offsets), self.window)[item_idx]
        active = np.flatnonzero(words_left >= window)
        low = self.word_offsets[query[active]]
        high = self.word_offsets[query[active] + 1]
        depth = 1
        while len(active):
            has_window = (low < high) & (depth >= window[active])
            word_idx = active[has_window]
            yield depth, np.stack(
                (
                    low[has_window],
                    high[has_window],
                    window[word_idx],
                    item_idx[word_idx],
                    word_idx,
                )
            )

            occurrences = high - low
            targets = np.where(
                depth < words_left[active],
                query.take(active + depth, mode="clip"),
                _UNKNOWN_WORD,
            )
            low = _lower_bounds(self.tokens, self.suffixes, low, high, depth, targets)
            high = _lower_bounds(
                self.tokens, self.suffixes, low, high, depth, targets + 1
            )
            is_active = low < high
            # Prune suffixes that occur only where the preceding suffix does: its longer match already covers them.
            is_active[1:] &= ~(
                has_window[1:]
                & (np.diff(active) == 1)
                & (occurrences[1:] == (high - low)[:-1])
            )
            active = active[is_active]
            low = low[is_active]
            high = high[is_active]
            depth = depth + 1

    def search(self, items: Items) -> None:
        """Search for a block of items, recording matched windows and any matches longer than those found so far."""
        lengths = np.zeros(len(self.tokens), np.int64)
        matched_ranges = [np.empty((4, 0), np.int64)]
        for depth, ranges in self._ranges(items):
            if depth <= self.window:
                low, high, _, item_idx, word_idx = _deduplicate_ranges(
                    ranges[:, ranges[2] == depth]
                )
                suffix_idx = concat_ranges(low, high - low)
                lengths[suffix_idx] = depth
                hashes = items.windows[
                    items.window_offsets[item_idx]
                    + word_idx
                    - items.word_offsets[item_idx]
                ].view(np.int64)
                text_idx = (
                    np.searchsorted(
                        self.text_starts, self.suffixes[suffix_idx], "right"
                    )
                    - 1
                )
                self.found_windows.append(
                    np.column_stack((text_idx, np.repeat(hashes, high - low)))
                )
            low, high, _, item_idx, _ = _deduplicate_ranges(ranges)
            matched_ranges.append(
                np.stack((np.full(len(low), depth), low, high, item_idx))
            )

        # Ranges nest one level per word beyond the window, so counting the enclosing ranges gives the match length.
        depth, low, high, item_idx = np.hstack(matched_ranges)
        suffix_idx, is_extension = np.flatnonzero(lengths), depth > self.window
        opened, closed = (
            np.searchsorted(np.sort(bound[is_extension]), suffix_idx, "right")
            for bound in (low, high)
        )
        lengths = lengths[suffix_idx] + opened - closed
        starts = self.suffixes[suffix_idx]
        deepest_range = (
            np.searchsorted(depth << 32 | low, lengths << 32 | suffix_idx, "right") - 1
        )
        is_longer = lengths > self.lengths[starts]
        self.lengths[starts[is_longer]] = lengths[is_longer]
        self.items[starts[is_longer]] = (
            items.first_item + item_idx[deepest_range[is_longer]]
        )
        self.found_windows = [np.unique(np.vstack(self.found_windows), axis=0)]

    def matches(self, item_ids: pa.Array) -> pa.ListArray:
        """Return each text's maximal matches, i.e. those not contained in a longer match."""
        starts = np.flatnonzero(self.lengths)
        starts = starts[
            run_start_mask(np.maximum.accumulate(starts + self.lengths[starts]))
        ]
        offsets = np.searchsorted(starts, self.text_starts)
        relative_starts = (
            starts - self.text_starts[offsets_to_run_ids(offsets)]
        ).astype(np.int32)
        spans = make_struct_array(
            start=relative_starts,
            length=self.lengths[starts],
            item_id=item_ids.take(self.items[starts]),
        )
        return make_list_array(offsets, spans)

    def windows(self) -> pa.ListArray:
        """Return the sorted, distinct hashes of the windows found in each text."""
        text_idx, hashes = self.found_windows[0].T
        return make_list_array(
            np.searchsorted(text_idx, np.arange(len(self.text_starts))), hashes
        )


def _deduplicate_ranges(ranges: np.ndarray) -> np.ndarray:
    """Deduplicate and sort ranges by lower bound, keeping the first item. Same-depth ranges are equal or disjoint."""
    return ranges[:, np.unique(ranges[0], return_index=True)[1]]


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _deduplicate_benchmark(benchmark: DataFrame) -> DataFrame:
    return stored(
        benchmark.select(
            col("item_id").cast("string").alias("item_id"), text_bytes()
        ).distinct()
    )


def _search_documents(
    docs: DataFrame, items: DataFrame, window: int, byte_limits: tuple[int, int, int]
) -> DataFrame:
    """Return the materialised ``matches`` and ``windows`` of each document, with one row per benchmark pass."""
    shard_bytes, block_bytes, pass_bytes = byte_limits
    texts = prepare_for_arrow_udf(docs.select("doc_id", _text_hash(), text_bytes()))
    schema = f"doc_id {texts.dtypes[0][1]}, text_hash long, n_words long, matches {_MATCHES_TYPE}, windows array<long>"
    num_passes = math.ceil(
        (items.agg(F.sum(length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1)
        / pass_bytes
    )

    def run_pass(pass_index: int) -> DataFrame:
        pass_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_index
        ).toArrow()
        items_bc = docs.sparkSession.sparkContext.broadcast(
            pass_items.sort_by("item_id", null_placement="at_start")
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_ids, item_texts = (
                column.combine_chunks() for column in items_bc.value.columns
            )
            item_blocks = [
                Items.of(rows.start, block.words(), window)
                for rows, block in iter_text_blocks(item_texts, block_bytes)
            ]
            for batch in batches:
                for rows, shard_texts in iter_text_blocks(batch["text"], shard_bytes):
                    shard = Shard(shard_texts.words(), window)
                    for block in item_blocks:
                        shard.search(block)
                    output = (
                        batch[rows]
                        .drop_columns("text")
                        .append_column("n_words", np.diff(shard.text_starts) - 1)
                    )
                    output = output.append_column("matches", shard.matches(item_ids))
                    yield output.append_column("windows", shard.windows())

        result = stored(texts.mapInArrow(search_shards, schema))
        items_bc.destroy()
        return result

    return union_all(map(run_pass, range(num_passes)))


def _resolve_window_set_items(
    window_sets: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Map each distinct window set to the items that contain any of its windows.

    Windows that occur in the same items, such as those of a shared prompt, are grouped under one join key.
    """

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"]):
                offsets, hashes = block.words().shingles(window)
                item_ids = batch["item_id"][rows].take(offsets_to_run_ids(offsets))
                yield pa.record_batch(
                    {"item_id": item_ids, "window": hashes.view(np.int64)}
                )

    item_windows = items.filter("item_id IS NOT NULL").mapInArrow(
        explode_windows, "item_id string, window long"
    )
    matched_windows = window_sets.select(
        "window_set", explode("windows").alias("window")
    )
    item_windows = stored(
        item_windows.join(
            matched_windows.select("window").distinct(), "window", "left_semi"
        ).distinct()
    )
    window_groups = stored(
        item_windows.groupBy("window").agg(bit_xor(xxhash64("item_id")).alias("kind"))
    )
    group_items = (
        item_windows.join(window_groups, "window").select("kind", "item_id").distinct()
    )
    set_items = (
        matched_windows.join(window_groups, "window")
        .select("window_set", "kind")
        .distinct()
        .join(group_items, "kind")
    )
    item_lists = set_items.groupBy("window_set").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return stored(item_lists.select("*", *_item_summary_columns(col("item_ids"))))


def _item_summary_columns(item_ids: Column) -> tuple[Column, Column]:
    return size(item_ids).alias("n_items"), sha2(array_join(item_ids, ","), 256).alias(
        "items_sha256"
    )


def _drop_nested_matches(matches: Column) -> Column:
    """Sort the matches from all passes and drop those contained in another match."""
    keyed_matches = transform(
        matches, lambda match: struct(match.start, -match.length, match.alias("run"))
    )

    def filter_maximal(sorted_matches: Column) -> Column:
        max_ends = running(
            transform(sorted_matches, lambda match: match.start + match.length),
            greatest,
        )
        return bind_once(
            max_ends,
            lambda ends: F.filter(
                sorted_matches, lambda _, i: ~ends[i].eqNullSafe(get(ends, i - 1))
            ),
        )

    return bind_once(sort_array(keyed_matches).run, filter_maximal)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    pass_bytes: int = MAX_BYTES_PER_PASS,
) -> DataFrame:
    """Compare ``docs`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``). Returns, per document:

    * ``doc_id`` and ``n_words``;
    * ``matches``: the maximal verbatim matches of at least one window, as ``start`` (in words), ``length`` and
      the first ``item_id`` (as a string) that contains the match, in that order;
    * ``n_hit``: the number of words covered by any match;
    * ``item_ids``: the distinct ids of all items with a window in the document, sorted as strings; their count,
      ``n_items``; and ``items_sha256``, a digest of the list that is cheaper to pass downstream when the list is long.

    Null texts have no words, and very long texts are not truncated. Items with a null id are matched but omitted from
    ``item_ids``. Documents and items are deduplicated on id and text, treating nulls as equal. Other columns are
    ignored. The byte limits only bound memory usage and never affect the results.
    """
    items = _deduplicate_benchmark(benchmark)
    search_results = _search_documents(
        docs, items, window, (shard_bytes, block_bytes, pass_bytes)
    )
    doc_matches = search_results.groupBy("doc_id", "text_hash", "n_words").agg(
        _drop_nested_matches(flatten(collect_set("matches"))).alias("matches"),
        sort_array(array_distinct(flatten(collect_set("windows")))).alias("windows"),
    )
    doc_matches = stored(
        doc_matches.withColumn(
            "window_set", when(size("windows") > 0, xxhash64("windows"))
        )
    )
    contaminated = doc_matches.filter("window_set IS NOT NULL")
    empty_ids = array().cast("array<string>")
    item_lists = _resolve_window_set_items(
        contaminated.select("window_set", "windows").distinct(), items, window
    )
    clean = doc_matches.filter("window_set IS NULL")
    doc_matches = contaminated.join(item_lists, "window_set", "left").unionByName(
        clean, allowMissingColumns=True
    )

    def add_coverage(acc: Column, match: Column) -> Column:
        end = match.start + match.length
        return struct(
            (acc.hit + end - greatest(acc.end, match.start)).alias("hit"),
            end.alias("end"),
        )

    n_hit = aggregate(
        "matches", struct(lit(0).alias("hit"), lit(0).alias("end")), add_coverage
    ).hit
    defaults = zip(
        ("item_ids", "n_items", "items_sha256"),
        (empty_ids, *_item_summary_columns(empty_ids)),
    )
    item_columns = (coalesce(name, default).alias(name) for name, default in defaults)
    return doc_matches.select(
        "doc_id", "n_words", "matches", n_hit.cast("long").alias("n_hit"), *item_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    pass_bytes: int = MAX_BYTES_PER_PASS,
) -> DataFrame:
    """Return the rows of ``docs`` whose text contains no benchmark window, preserving duplicates and all columns.

    Null and empty texts are kept. Rows with a null or duplicate id are each evaluated on their own text.
    """
    results = _search_documents(
        docs,
        _deduplicate_benchmark(benchmark),
        window,
        (shard_bytes, block_bytes, pass_bytes),
    )
    contaminated = broadcast_if_small(
        results.filter(size("matches") > 0).select("doc_id", "text_hash").distinct()
    )
    same_id = col("docs.doc_id").eqNullSafe(col("affected.doc_id"))
    same_text = _text_hash() == col("affected.text_hash")
    return docs.alias("docs").join(
        contaminated.alias("affected"), same_id & same_text, "left_anti"
    )
