"""Exact substring deduplication: remove every byte in a 100-byte window that also occurs earlier in the corpus.

The suffixes of all texts are MSD radix-sorted to a depth of one window. Suffixes still in the same group after
that are exactly the duplicate windows. Equality is decided by comparing bytes; hashes are only used to partition.

Equal windows must reach the same task without shuffling every window individually. A window's *anchor* is its
minimizer: the lowest-hash substring of about a third of its length. Equal windows have equal anchors, and adjacent
windows usually share one:

1. Anchors are counted across the corpus. A window whose anchor occurs only once cannot be a duplicate.
2. The remaining windows are shuffled to their anchor's bucket as *segments*, one per run of windows sharing an
   anchor. Each shard deduplicates locally first, and only sends segments with its first occurrence of some window.
3. To avoid skew, hot anchors are split: their windows are shuffled individually, keyed by a hash of the full window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from railgauge.llm.arrays import (
    ODD_MULTIPLIER,
    factorize_hashes,
    sliding_uint64,
    argsort_hashes,
    make_list_array,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    pack_binary,
    concat_ranges,
    run_start_mask,
    make_struct_array,
)
from railgauge.llm.shards import (
    SHARD_BYTES,
    assign_buckets,
    shard_count,
    hash_shard_id,
    map_shards_with_global_counts,
)
from railgauge.llm.texts import Texts, text_bytes

WINDOW_BYTES = 100
HOT_ANCHOR_THRESHOLD = 16_384
SORT_BYTES = 4 * 2**20

_BUCKETS_PER_SHARD = 4
_CHUNK_BYTES = 2**17

# A row with empty ``bytes`` is a run of windows already identified as duplicates within its own shard.
_SEGMENTS_SCHEMA = "bucket int, shard int, doc_id long, text_hash int, position int, windows int, anchor_at int, bytes binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
)


def _radix_digits(data: bytes, window: int) -> tuple[np.ndarray, np.uint64, list[int]]:
    """Return the 8-byte digit at each position, the mask of its significant bits, and the depths covering a window."""
    mask = np.uint64((1 << 8 * min(window, 8)) - 1)
    return sliding_uint64(data), mask, [*range(0, window - 8, 8), max(window - 8, 0)]


def _hash_at(data: bytes, positions: np.ndarray, length: int) -> np.ndarray:
    digits, mask, depths = _radix_digits(data, length)
    hashes = np.zeros(len(positions), np.uint64)
    for depth in depths:
        hashes = mix64(hashes + (digits[depth:][positions] & mask))
    return hashes


def _anchor_bytes(window: int) -> int:
    return max(window // 3 // 8 * 8, min(window, 8))


def _find_minimizers(data: bytes, window: int) -> np.ndarray:
    """Return the start position of the lowest-hash anchor in each window of ``data``. Ties go to the leftmost."""
    anchor_len = _anchor_bytes(window)
    digits, mask, depths = _radix_digits(data, anchor_len)
    digits = digits & mask
    n_positions = len(data) - anchor_len + 1
    min_hashes = np.zeros(n_positions, np.uint64)
    for depth in depths:
        min_hashes += digits[depth : depth + n_positions]
        min_hashes *= ODD_MULTIPLIER
    min_hashes.view(np.uint32)[::2] = np.arange(n_positions, dtype=np.uint32)
    n_covered = 1
    n_candidates = window - anchor_len + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes.astype(np.int32)


@dataclass(frozen=True)
class Shard:
    """A shard's documents in corpus order, with helpers to extract runs of windows that share an anchor."""

    rows: pa.Table
    texts: Texts

    @classmethod
    def of(cls, rows: pa.Table) -> "Shard":
        rows = rows.sort_by(
            [("doc_id", "ascending"), ("text_hash", "ascending"), ("text", "ascending")]
        )
        return cls(rows, Texts.of(rows["text"]))

    def runs(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's start, window count and anchor position. Runs never cross document boundaries."""
        data = self.texts.data
        offsets = self.texts.offsets
        anchors = np.full(len(data) + 1, -1, np.int32)
        for start in range(0, len(data) - window + 1, _CHUNK_BYTES):
            minimizers = _find_minimizers(
                data[start : start + _CHUNK_BYTES + window - 1], window
            )
            anchors[start : start + len(minimizers)] = minimizers + start
        tail_lengths = np.minimum(np.diff(offsets), window - 1)
        anchors[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1
        starts = np.flatnonzero(run_start_mask(anchors))
        has_anchor = anchors[starts[:-1]] >= 0
        return (
            starts[:-1][has_anchor],
            np.diff(starts)[has_anchor],
            anchors[starts[:-1]][has_anchor],
        )

    def segments(
        self,
        starts: np.ndarray,
        n_windows: np.ndarray,
        anchors: np.ndarray,
        lengths: np.ndarray,
    ) -> pa.Table:
        row_ids = np.searchsorted(self.texts.offsets, starts, "right") - 1
        bounds = zip(starts.tolist(), (starts + lengths).tolist())
        return pa.table(
            {
                name: self.rows[name].take(row_ids)
                for name in ("shard", "doc_id", "text_hash")
            }
            | {
                "position": starts.astype(np.int32),
                "windows": n_windows.astype(np.int32),
            }
            | {"anchor_at": (anchors - starts).astype(np.int32)}
            | {
                "bytes": pa.array(
                    [self.texts.data[start:end] for start, end in bounds], pa.binary()
                )
            }
        )


def find_duplicate_windows(
    data: bytes, suffixes: np.ndarray, group_hashes: np.ndarray, window: int
) -> np.ndarray:
    """Return the ``suffixes`` of ``data`` whose first ``window`` bytes equal those of an earlier entry.

    Only suffixes with equal ``group_hashes`` are compared. Each pass stable-sorts every group by its next digit
    and splits it where the digits differ. Singleton groups cannot contain duplicates and are dropped.
    """
    digits, mask, depths = _radix_digits(data, window)
    order = argsort_hashes(group_hashes)
    suffixes = suffixes[order]
    is_group_start = run_start_mask(group_hashes[order])
    for depth in depths:
        is_candidate = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[is_candidate]
        is_group_start = is_group_start[is_candidate]
        digit = digits[depth:][suffixes] & mask
        is_mismatch = run_start_mask(digit) & ~is_group_start
        if is_mismatch.any():
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            needs_split = np.zeros(group_ids[-1] + 1, bool)
            needs_split[group_ids[is_mismatch]] = True
            split_indices = np.flatnonzero(needs_split[group_ids])
            digit_order = split_indices[
                np.lexsort((digit[split_indices].byteswap(), group_ids[split_indices]))
            ]
            suffixes[split_indices] = suffixes[digit_order]
            is_group_start[split_indices] |= run_start_mask(digit[digit_order])
    return suffixes[~is_group_start]


def _find_duplicate_runs(
    data: bytes,
    starts: np.ndarray,
    n_windows: np.ndarray,
    anchors: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run index, start and window count of each range of duplicate windows. ``starts`` must be sorted."""
    suffixes = concat_ranges(starts, n_windows)
    anchor_keys = _hash_at(data, anchors, _anchor_bytes(window)) + anchors.astype(
        np.uint64
    )
    group_hashes = mix64(np.repeat(anchor_keys, n_windows) - suffixes.view(np.uint64))
    duplicates = np.sort(find_duplicate_windows(data, suffixes, group_hashes, window))
    run_ids = np.searchsorted(starts, duplicates, "right") - 1
    range_starts = np.flatnonzero(
        run_start_mask(run_ids, duplicates - np.arange(len(duplicates)))
    )
    return (
        run_ids[range_starts],
        duplicates[range_starts],
        np.diff(range_starts, append=len(duplicates)),
    )


@dataclass(frozen=True)
class SubstringDedupSteps:
    """The executor-side deduplication steps, in execution order, for a given window size and bucket count."""

    window: int
    buckets: int
    common_anchor: int
    sort_bytes: int

    def count_anchors(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shard = Shard.of(rows)
        _, _, anchors = shard.runs(self.window)
        return np.unique(
            _hash_at(shard.texts.data, anchors, _anchor_bytes(self.window)),
            return_counts=True,
        )

    def send_segments(self, rows: pa.Table, global_counts: np.ndarray) -> pa.Table:
        shard, window = Shard.of(rows), self.window
        data, (starts, n_windows, anchors) = shard.texts.data, shard.runs(window)
        anchor_hashes, anchor_ids = factorize_hashes(
            _hash_at(data, anchors, _anchor_bytes(window))
        )

        candidates = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
        run_ids, dup_starts, dup_counts = _find_duplicate_runs(
            data, starts[candidates], n_windows[candidates], anchors[candidates], window
        )
        has_first_occurrence = (
            np.bincount(candidates[run_ids], dup_counts, len(starts)) < n_windows
        )
        is_hot = global_counts[anchor_ids] > self.common_anchor
        send_whole = has_first_occurrence & (global_counts[anchor_ids] > 1) & ~is_hot
        send_split = has_first_occurrence & is_hot

        hot_starts = concat_ranges(starts[send_split], n_windows[send_split])
        hot_anchors = np.repeat(anchors[send_split], n_windows[send_split])
        is_first = ~np.isin(
            hot_starts, concat_ranges(dup_starts, dup_counts), kind="table"
        )
        hot_starts = hot_starts[is_first]
        hot_anchors = hot_anchors[is_first]
        ones = np.ones(is_first.sum(), np.int64)

        segments = [
            shard.segments(
                starts[send_whole],
                n_windows[send_whole],
                anchors[send_whole],
                n_windows[send_whole] + window - 1,
            ),
            shard.segments(hot_starts, ones, hot_anchors, ones * window),
            shard.segments(
                dup_starts, dup_counts, dup_starts, np.zeros_like(dup_starts)
            ),
        ]
        shuffle_keys = np.concatenate(
            (
                anchor_hashes[anchor_ids[send_whole]],
                _hash_at(data, hot_starts, window),
                mix64(dup_starts.view(np.uint64)),
            )
        )
        return pa.concat_tables(segments).add_column(
            0, "bucket", pa.array(assign_buckets(shuffle_keys, self.buckets))
        )

    def _sort_segments(self, segments: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return the runs of duplicate windows and the segments that contain the first occurrence of some window."""
        segments = segments.sort_by(
            [
                (name, "ascending")
                for name in ("doc_id", "text_hash", "shard", "position")
            ]
        )
        texts = Texts.of(segments["bytes"])
        starts = texts.offsets[:-1]
        n_windows = segments["windows"].to_numpy()
        anchors = starts + segments["anchor_at"].to_numpy()
        run_ids, dup_starts, dup_counts = _find_duplicate_runs(
            texts.data, starts, n_windows, anchors, self.window
        )
        positions = (
            segments["position"].to_numpy()[run_ids] + dup_starts - starts[run_ids]
        )
        duplicates = {
            "shard": segments["shard"].take(run_ids),
            "position": positions.astype(np.int32),
            "windows": dup_counts.astype(np.int32),
        }
        return pa.table(duplicates), segments.filter(
            np.bincount(run_ids, dup_counts, len(starts)) < n_windows
        )

    def sort_bucket(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a bucket's duplicate runs, compacting every ``sort_bytes`` so mostly first occurrences stay in memory."""
        buffered, new_bytes = [], 0
        for batch in batches:
            is_known_duplicate = np.diff(Texts.of(batch["bytes"]).offsets) == 0
            yield batch.filter(is_known_duplicate).select(
                ["shard", "position", "windows"]
            )
            buffered.append(pa.table(batch.filter(~is_known_duplicate)))
            new_bytes += buffered[-1]["bytes"].nbytes
            if new_bytes > self.sort_bytes:
                duplicates, first_occurrences = self._sort_segments(
                    pa.concat_tables(buffered)
                )
                buffered, new_bytes = [first_occurrences], 0
                yield from duplicates.to_batches()
        yield from self._sort_segments(pa.concat_tables(buffered))[0].to_batches()

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        shard = Shard.of(rows)
        data = np.frombuffer(shard.texts.data, np.uint8)
        offsets = shard.texts.offsets
        # Pad each text by one position so that adjacent runs merge, but never across document boundaries.
        starts = duplicates["position"].to_numpy().astype(np.int64)
        starts += np.searchsorted(offsets, starts, "right") - 1
        starts, ends = merge_intervals(
            starts, starts + duplicates["windows"].to_numpy() + self.window
        )
        span_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        row_ids = offsets_to_run_ids(span_offsets)
        starts = starts - row_ids
        ends = ends - row_ids - 1

        interval_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(
            np.arange(len(interval_lengths)) % 2 == 0, interval_lengths
        )
        spans = make_struct_array(
            start=(starts - offsets[row_ids]).astype(np.int32),
            end=(ends - offsets[row_ids]).astype(np.int32),
        )
        return pa.table(
            {
                "doc_id": shard.rows["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": make_list_array(span_offsets, spans),
                "kept": pack_binary(
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                    data[keep_mask],
                ),
            }
        )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    common_anchor: int = HOT_ANCHOR_THRESHOLD,
    sort_bytes: int = SORT_BYTES,
) -> DataFrame:
    """Remove duplicate substrings from ``docs`` (integer ``doc_id``, ``text``), treating texts as UTF-8 bytes.

    Returns one row per input row, with:

    * ``doc_id`` and ``n_bytes``;
    * ``removed``: the maximal spans (``start``, exclusive ``end``) covered by ``window``-byte substrings that also
      occur in a document with a smaller id, or earlier in the same document;
    * ``kept``: the remaining bytes. A span boundary may split a multi-byte character.

    Duplicates may overlap, never cross documents, and are detected on the original input. Null texts are treated
    as empty. Null ids sort last; rows with equal ids are ordered deterministically by text, so the second of two
    identical rows is a duplicate. Other columns are ignored. The last three parameters limit memory usage and do
    not affect the result.
    """
    n_shards = shard_count(docs, shard_bytes)
    texts_df = docs.select(col("doc_id").cast("long").alias("doc_id"), text_bytes())
    shards_df = texts_df.select(
        hash_shard_id(n_shards, "doc_id", "text"),
        "doc_id",
        F.hash("text").alias("text_hash"),
        "text",
    )
    steps = SubstringDedupSteps(
        window, _BUCKETS_PER_SHARD * n_shards, common_anchor, sort_bytes
    )

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return steps.sort_bucket(batches)

    def remove_duplicate_spans(shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        return steps.cut(shard, duplicates)

    segments_df = map_shards_with_global_counts(
        shards_df, n_shards, steps.count_anchors, steps.send_segments, _SEGMENTS_SCHEMA
    )
    duplicates_df = segments_df.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "shard int, position int, windows int"
    )
    return (
        shards_df.groupBy("shard")
        .cogroup(duplicates_df.groupBy("shard"))
        .applyInArrow(remove_duplicate_spans, _RESULT_SCHEMA)
    )
