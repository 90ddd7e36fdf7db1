"""TF-IDF shingle vectors and LSH band signatures, using improved consistent weighted sampling (Ioffe 2010)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railgauge.llm.arrays import (
    ODD_MULTIPLIER,
    factorize_hashes,
    make_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    pack_binary,
    make_struct_array,
)
from railgauge.llm.texts import Texts

VECTOR_SCHEMA = (
    "node struct<doc_id:long,digest:binary>, shared_weight double, own_weight double, entries int,"
    " buckets array<long>, shingles binary, weights binary, openings array<struct<shingle:long,heaviest:float>>"
)

_NUM_RANDOM_STREAMS = 5
_ROWS_PER_BATCH = 256
# Scripts written without spaces. Each character is tokenised as a separate word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
# Widen bounds by this factor so that rounding errors cannot exclude a matching pair.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-5


def sample_signature(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of ``n_samples`` hashes.

    Two vectors collide on each hash with probability equal to their weighted Jaccard similarity. Random values
    are derived from the element and the sample index, so no lookup table is stored.
    """
    seeds = mix64(
        np.arange(1, _NUM_RANDOM_STREAMS * (n_samples + 1) + 1, dtype=np.uint64)
        * ODD_MULTIPLIER
    ).reshape(_NUM_RANDOM_STREAMS, -1)
    multipliers = (seeds[:, None, 1:] | np.uint64(1)).astype(np.uint32)
    min_log_a = np.full(n_samples, np.inf)
    selected = np.zeros(n_samples, np.uint64)
    sample_idx = np.arange(n_samples)
    for start in range(0, len(elements), _ROWS_PER_BATCH):
        batch = elements[start : start + _ROWS_PER_BATCH]
        batch_weights = weights[start : start + _ROWS_PER_BATCH]
        bits = mix64(batch + seeds[:, :1]).astype(np.uint32)[:, :, None] * multipliers
        uniform = ((bits >> 9).view(np.int32).astype(np.float32) + 0.5) * 2.0**-23
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(batch_weights).astype(np.float32)[:, None] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        is_lower = log_a[min_idx, sample_idx] < min_log_a
        min_log_a[is_lower] = log_a[min_idx, sample_idx][is_lower]
        selected[is_lower] = (
            batch[min_idx] + t[min_idx, sample_idx].astype(np.int64).view(np.uint64)
        )[is_lower]
    return mix64(selected + sample_idx.view(np.uint64) * ODD_MULTIPLIER)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate similarity threshold and LSH candidate generation settings.

    With the default 32 bands of 5 rows, the false negative rate at a similarity of 0.8 is 3 in a million.

    Shingles that occur in fewer than ``rare_share`` of the texts all get the same IDF. This still down-weights
    boilerplate, but stops the unique shingles introduced by an edit from outweighing those the duplicates share.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    rare_share: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def is_reached(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether ``overlap / union`` meets the threshold, with a tolerance so that ties always pass."""
        return overlap >= (self.threshold - 1e-9) * union

    def _term_frequencies(
        self, shard: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingles, then the row index, shingle index and count of each (row, shingle) pair."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(shard["text"]), _UNSPACED_SCRIPT_PATTERN, r" \0 "
        ).cast(pa.binary())
        offsets, hashes = Texts.of(normalized).words().shingles(self.shingle_words)
        shingles, shingle_idx = factorize_hashes(hashes)
        pair_keys, counts = np.unique(
            offsets_to_run_ids(offsets) << 32 | shingle_idx, return_counts=True
        )
        return shingles, pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts

    def document_frequencies(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, shingle_idx, _ = self._term_frequencies(shard)
        return shingles, np.bincount(shingle_idx, minlength=len(shingles))

    def _openings(
        self,
        offsets: np.ndarray,
        shingles: np.ndarray,
        doc_freq: np.ndarray,
        weights: np.ndarray,
        totals: np.ndarray,
    ) -> pa.ListArray:
        """Return each text's prefix-filter shingles (Xiao et al. 2008).

        These are the shingles that could be the rarest one shared with a near duplicate. The overlap is at most the
        suffix weight from that shingle on, which gives ``heaviest``, an upper bound on the duplicate's total weight.
        """
        row_idx = offsets_to_run_ids(offsets)
        rarest_first = np.argsort(row_idx << 40 | doc_freq, kind="stable")
        cumulative_weights = np.append(0, np.cumsum(weights[rarest_first]))
        suffix_weights = (
            cumulative_weights[offsets[row_idx + 1]] - cumulative_weights[:-1]
        ) * _ROUNDING_TOLERANCE_FACTOR
        in_prefix = self.is_reached(suffix_weights, totals[row_idx])
        max_match_weights = (
            suffix_weights * (1 + 1 / self.threshold) - totals[row_idx]
        )[in_prefix].astype(np.float32)
        prefix_entries = make_struct_array(
            shingle=shingles[rarest_first[in_prefix]].view(np.int64),
            heaviest=max_match_weights,
        )
        return make_list_array(lengths_to_offsets(in_prefix)[offsets], prefix_entries)

    def vectors(
        self, shard: pa.Table, frequencies: np.ndarray, n_texts: int
    ) -> pa.Table:
        """Return the TF-IDF vector and LSH buckets of each text that could have a near duplicate.

        A shingle's weight is ``tf * (1 + ln((1 + N) / (1 + max(df, rare_share * N))))``. Shingles unique to one text
        never contribute to an overlap, so they are collapsed into a single element, ``own_weight``. This preserves all
        similarities. Texts with too much unique weight to reach the threshold are dropped.
        """
        shingles, row_idx, shingle_idx, counts = self._term_frequencies(shard)
        doc_freq = frequencies[shingle_idx]
        weights = counts * (
            1
            + np.log(
                (1 + n_texts) / (1 + np.maximum(doc_freq, self.rare_share * n_texts))
            )
        )
        shared_weight = np.bincount(
            row_idx, weights * (doc_freq > 1), len(shard)
        ).astype(float)
        own_weight = np.bincount(row_idx, weights * (doc_freq == 1), len(shard)).astype(
            float
        )
        is_candidate = (shared_weight > 0) & self.is_reached(
            shared_weight, shared_weight + own_weight
        )

        is_entry = is_candidate[row_idx] & (doc_freq > 1)
        entry_counts = np.bincount(row_idx[is_entry], minlength=len(shard))[
            is_candidate
        ]
        offsets = lengths_to_offsets(entry_counts)
        shingles = shingles[shingle_idx[is_entry]]
        weights = weights[is_entry]
        nodes = shard.select(["doc_id", "digest"]).filter(is_candidate)
        own_weight = own_weight[is_candidate]
        buckets = np.empty((len(nodes), self.bands), np.uint64)
        for i, ((start, end), digest) in enumerate(
            zip(pairwise(offsets), nodes["digest"].to_pylist())
        ):
            elements = np.append(
                shingles[start:end], np.frombuffer(digest, np.uint64, 1)
            )
            element_weights = np.append(weights[start:end], own_weight[i])
            signature = sample_signature(
                elements[element_weights > 0],
                element_weights[element_weights > 0],
                self.bands * self.rows_per_band,
            )
            buckets[i] = signature.reshape(self.bands, -1).sum(axis=1)
        return pa.table(
            {
                "node": pa.StructArray.from_arrays(
                    [c.combine_chunks() for c in nodes.columns], nodes.column_names
                ),
                "shared_weight": shared_weight[is_candidate],
                "own_weight": own_weight,
                "entries": entry_counts.astype(np.int32),
                "buckets": make_list_array(
                    np.arange(len(nodes) + 1) * self.bands,
                    buckets.view(np.int64).ravel(),
                ),
                "shingles": pack_binary(offsets, shingles),
                "weights": pack_binary(offsets, weights),
                "openings": self._openings(
                    offsets,
                    shingles,
                    doc_freq[is_entry],
                    weights,
                    shared_weight[is_candidate] + own_weight,
                ),
            }
        )
