"""Align the output of two tokenizers on the same text, for cross-vocabulary distillation or model merging.

Token end offsets shared by both tokenizers split a text into *groups*. They are found by a galloping search of
the shorter list of end offsets in the longer one. Each A token is *linked* to each B token in its group, and an
id pair is counted once per document that links it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from railgauge.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    pack_binary,
    concat_ranges,
    release_memory,
    run_start_mask,
    make_struct_array,
    unpack_binary,
)
from railgauge.llm.galloping import mutual_lower_bounds
from railgauge.llm.shards import stored
from railgauge.llm.texts import Texts, prepare_for_arrow_udf, map_text_blocks_with_setup
from railgauge.llm.tokenizer_pair import Encoder, TokenizerPair

MAX_BROADCAST_PAIRS = 8_000_000

_BLOCK_BYTES = 2**20
_BLOCK_TOKENS = 2**18
_LARGE_GROUP_THRESHOLD = 16
_PACKED_COLUMNS = ("a_ids", "a_closes", "b_ids", "b_closes")
_SUPPORT_COLUMNS = ("n_best", "count_sum")


class GroupedTokens(NamedTuple):
    """One tokenizer's token ``ids``, with per-text ``offsets``. ``closes`` flags the last token of each group."""

    offsets: np.ndarray
    ids: np.ndarray
    closes: np.ndarray

    def group_offsets(self) -> np.ndarray:
        return np.append(0, np.flatnonzero(self.closes) + 1)

    def folded(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-group offsets, ids and their occurrence counts. Ids are deduplicated only within large groups.

        Two tokenizers may share no boundary within a long repeated pattern, which has many tokens but few distinct ids.
        """
        offsets = self.group_offsets()
        counts = np.ones(len(self.ids), np.int64)
        large_groups = np.flatnonzero(np.diff(offsets) > _LARGE_GROUP_THRESHOLD)
        if not len(large_groups):
            return offsets, self.ids, counts
        sizes = offsets[large_groups + 1] - offsets[large_groups]
        token_indices = concat_ranges(offsets[large_groups], sizes)
        group_token_keys = (
            np.repeat(large_groups, sizes) << 32 | self.ids[token_indices]
        )
        _, first_indices, key_counts = np.unique(
            group_token_keys, return_index=True, return_counts=True
        )
        counts[token_indices], counts[token_indices[first_indices]] = 0, key_counts
        return (
            lengths_to_offsets(counts > 0)[offsets],
            self.ids[counts > 0],
            counts[counts > 0],
        )


class TokenLinks(NamedTuple):
    """Id ``pairs`` packed as ``a << 32 | b``, with per-text ``offsets``. ``times`` is the link count of each entry."""

    offsets: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    def sums(self, values: np.ndarray | int = 1) -> np.ndarray:
        """Sum the per-entry ``values`` for each text, weighted by link count."""
        return np.diff(lengths_to_offsets(self.times * values)[self.offsets])

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct pairs and each entry's index into them."""
        encoded = pa.array(self.pairs).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


class AlignedGroups(NamedTuple):
    """Both tokenizations of a block of texts. The two sides have the same number of groups in each text."""

    a: GroupedTokens
    b: GroupedTokens

    def offsets(self) -> np.ndarray:
        """Return the index of the first group of each text."""
        return np.searchsorted(self.a.group_offsets(), self.a.offsets)

    def links(self) -> TokenLinks:
        (a_offsets, a_ids, a_counts), (b_offsets, b_ids, b_counts) = (
            self.a.folded(),
            self.b.folded(),
        )
        group_ids = offsets_to_run_ids(a_offsets)
        fanout = np.diff(b_offsets)[group_ids]
        b_indices = concat_ranges(b_offsets[group_ids], fanout)
        pairs = np.repeat(a_ids.astype(np.int64) << 32, fanout) | b_ids[b_indices]
        counts = np.repeat(a_counts, fanout) * b_counts[b_indices]
        return TokenLinks(
            lengths_to_offsets(fanout)[a_offsets[self.offsets()]], pairs, counts
        )

    def written(self, id_strings: pa.BinaryArray) -> pa.StringArray:
        """Serialize each text as ``a1,a2|b1;a3|b2,b3``. ``id_strings`` has each id suffixed by each of ``,|;``, then bare."""
        a_offsets = self.a.group_offsets()
        b_offsets = self.b.group_offsets()
        codes = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        for side, group_offsets, shifts, delimiter_code in (
            (self.a, a_offsets, b_offsets[:-1], 1),
            (self.b, b_offsets, a_offsets[1:], 2),
        ):
            codes[
                concat_ranges(group_offsets[:-1] + shifts, np.diff(group_offsets))
            ] = (4 * side.ids.astype(np.int32) + delimiter_code * side.closes)
        offsets = self.a.offsets + self.b.offsets
        codes[np.unique(offsets[offsets > 0]) - 1] += 1
        byte_offsets, data = unpack_binary(id_strings.take(codes), np.uint8)
        return pack_binary(byte_offsets[offsets], data).view(pa.string())


def _align(encoder: Encoder, texts: Texts) -> tuple[AlignedGroups, np.ndarray]:
    """Return the aligned groups of ``texts`` and, for each A token, the index of the last B token it overlaps."""
    a, b = encoder.encode(texts)
    a_ends, b_ends = (
        np.cumsum(pc.binary_length(vocab).to_numpy()[tokens.ids])
        for tokens, vocab in zip((a, b), encoder.pair.spellings)
    )
    a_ranks, b_ranks = mutual_lower_bounds(a_ends, a.offsets, b_ends, b.offsets)
    return (
        AlignedGroups(
            GroupedTokens(*a, b_ends[a_ranks] == a_ends),
            GroupedTokens(*b, a_ends[b_ranks] == b_ends),
        ),
        a_ranks,
    )


def _prepare_utf8_texts(docs: DataFrame) -> DataFrame:
    return prepare_for_arrow_udf(docs.withColumn("text", make_valid_utf8("text")))


def align_tokens(docs: DataFrame, tokenizer_pair: TokenizerPair) -> DataFrame:
    """Add both tokenizations of each full, space-prefixed ``text`` and their alignment. Requires no shuffle.

    ``a_ids`` and ``b_ids`` are the token ids. Group ``g`` ends before the tokens ``a_cuts[g]`` and ``b_cuts[g]``.
    Token ``i`` of A overlaps the B tokens from ``overlap_starts[i]`` (inclusive) to ``overlap_ends[i]`` (exclusive).

    Special token strings are treated as plain text. A text has no tokens if it is null or empty, or fails to
    round-trip through either tokenizer. All rows and other columns are kept; existing columns with those six names
    are replaced.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(tokenizer_pair)
    column_names = (
        "a_ids",
        "b_ids",
        "a_cuts",
        "b_cuts",
        "overlap_starts",
        "overlap_ends",
    )

    def align_block(encoder: Encoder, texts: Texts) -> pa.StructArray:
        groups, ranks = _align(encoder, texts)
        a, text_offsets = groups.a, groups.offsets()
        ids = [(side.offsets, side.ids) for side in groups]
        group_ends = [
            (
                text_offsets,
                side.group_offsets()[1:]
                - side.offsets[offsets_to_run_ids(text_offsets)],
            )
            for side in groups
        ]
        b_text_starts = groups.b.offsets[offsets_to_run_ids(a.offsets)]
        overlaps = [
            (a.offsets, b_indices - b_text_starts)
            for b_indices in (np.append(0, ranks + a.closes)[:-1], ranks + 1)
        ]
        columns = (
            make_list_array(offsets, values.astype(np.int32))
            for offsets, values in ids + group_ends + overlaps
        )
        return make_struct_array(**dict(zip(column_names, columns)))

    schema = ", ".join(f"{name} array<int>" for name in column_names)
    return map_text_blocks_with_setup(
        _prepare_utf8_texts(docs),
        lambda: broadcast_tokenizers.value.encoder,
        align_block,
        schema,
        _BLOCK_BYTES,
    )


def _iter_unpacked_blocks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, AlignedGroups]]:
    """Split packed rows into size-bounded blocks and yield each block's other columns and unpacked groups."""
    for batch in batches:
        starts = unpack_binary(batch["a_closes"], bool)[0][:-1]
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(starts // _BLOCK_TOKENS)).tolist(),
                len(batch),
            ]
        ):
            rows = batch[start:end]
            sides = (
                GroupedTokens(
                    *unpack_binary(rows[f"{s}_ids"], id_type),
                    unpack_binary(rows[f"{s}_closes"], bool)[1],
                )
                for s in "ab"
            )
            yield rows.drop_columns(_PACKED_COLUMNS), AlignedGroups(*sides)
        release_memory()


class PairCounts(NamedTuple):
    """Lookup table of link counts, sorted by ``pairs``. A trailing sentinel entry gives zeros for missing pairs."""

    pairs: np.ndarray
    is_best: np.ndarray
    documents: np.ndarray

    @classmethod
    def of(cls, link_counts: DataFrame) -> "PairCounts":
        counts = link_counts.selectExpr(
            "shiftleft(bigint(a_id), 32) + b_id AS pair", "is_best", "documents"
        )
        columns = zip(
            counts.toArrow().sort_by("pair").columns, (np.iinfo(np.int64).max, False, 0)
        )
        return cls(
            *(np.append(column.to_numpy(), sentinel) for column, sentinel in columns)
        )

    def look_up(self, links: TokenLinks) -> tuple[np.ndarray, np.ndarray]:
        """Return ``is_best`` and ``documents`` for each entry of ``links``."""
        pairs, pair_indices = links.distinct()
        lookup_indices = np.searchsorted(self.pairs, pairs)
        lookup_indices[self.pairs[lookup_indices] != pairs] = -1
        return (
            self.is_best[lookup_indices][pair_indices],
            self.documents[lookup_indices][pair_indices],
        )


@dataclass(frozen=True)
class AlignedCorpus:
    """The aligned groups of every document, materialized in packed form, and the corpus-wide ``link_counts``.

    ``link_counts`` has ``a_id``, ``b_id``, ``documents`` (the pair's document frequency) and ``is_best`` (true if
    no B id has a higher document frequency with that ``a_id``).
    """

    packed: DataFrame
    link_counts: DataFrame
    id_type: np.dtype
    n_ids: int

    def links(self) -> DataFrame:
        """Return ``row``, ``doc_id``, ``a_id``, ``b_id`` and ``links``, the pair's link count in that document."""
        return self._links_except(None)

    def report(self, most_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return each document's ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and serialized ``groups``.

        ``n_best`` counts its links with ``is_best`` set, and ``count_sum`` sums ``documents`` over all its links.

        Counts for up to ``most_broadcast_pairs`` of the most frequent pairs are broadcast. Only links of any remaining
        rare pairs are joined, so a hot pair found in most documents is never a shuffle key.
        """
        min_documents = self._fewest_documents(most_broadcast_pairs)
        frequent_counts = PairCounts.of(
            self.link_counts.filter(col("documents") >= min_documents)
        )
        broadcast_counts = self.packed.sparkSession.sparkContext.broadcast(
            frequent_counts
        )
        id_type = self.id_type
        n_ids = self.n_ids

        def build_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids = pa.array(np.arange(4 * n_ids) // 4).cast(pa.string())
            delimiters = pa.array([",", "|", ";", ""] * n_ids)
            id_strings = pc.binary_join_element_wise(ids, delimiters, "")
            for rows, groups in _iter_unpacked_blocks(batches, id_type):
                links = groups.links()
                sizes = map(
                    np.diff, (groups.a.offsets, groups.b.offsets, groups.offsets())
                )
                frequent_support = map(
                    links.sums, broadcast_counts.value.look_up(links)
                )
                support = (
                    rows[name].to_numpy() + sums
                    for name, sums in zip(_SUPPORT_COLUMNS, frequent_support)
                )
                columns = [
                    rows["doc_id"],
                    *sizes,
                    links.sums(),
                    groups.written(id_strings),
                    *support,
                ]
                yield pa.record_batch(
                    columns, names=[str(i) for i in range(len(columns))]
                )

        if min_documents > 1:
            rare_support = (
                self._links_except(broadcast_counts)
                .join(self.link_counts, ["a_id", "b_id"])
                .groupBy("row")
            )
            rare_support = rare_support.agg(
                expr("sum(links * int(is_best)) AS n_best"),
                expr("sum(links * documents) count_sum"),
            )
            packed = self.packed.join(rare_support, "row", "left").fillna(
                0, list(_SUPPORT_COLUMNS)
            )
        else:
            packed = self.packed.withColumns(dict.fromkeys(_SUPPORT_COLUMNS, lit(0)))
        metrics_schema = "n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
        return packed.drop("row").mapInArrow(
            build_report, f"{self._doc_id()}, {metrics_schema}"
        )

    def _doc_id(self) -> str:
        return f"doc_id {dict(self.packed.dtypes)['doc_id']}"

    def _fewest_documents(self, max_pairs: int) -> int:
        """Return a power-of-two ``documents`` threshold met by at most ``max_pairs`` pairs, or 1 if all pairs fit."""
        histogram = (
            self.link_counts.groupBy(length(F.bin("documents"))).count().collect()
        )
        for bit_length, num_pairs in sorted(histogram, reverse=True):
            if (max_pairs := max_pairs - num_pairs) < 0:
                return 2**bit_length
        return 1

    def _links_except(self, excluded_pairs: Broadcast | None) -> DataFrame:
        id_type = self.id_type

        def explode_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, groups in _iter_unpacked_blocks(batches, id_type):
                links = groups.links()
                entries = pa.table(
                    {
                        "text": offsets_to_run_ids(links.offsets),
                        "pair": links.pairs,
                        "times": links.times,
                    }
                )
                if excluded_pairs:
                    _, doc_counts = excluded_pairs.value.look_up(links)
                    entries = entries.filter(doc_counts == 0)
                pair_totals = entries.group_by(
                    ["text", "pair"], use_threads=False
                ).aggregate([("times", "sum")])
                link_rows = (
                    pa.table(rows)
                    .take(pair_totals["text"])
                    .append_column("pair", pair_totals["pair"])
                )
                yield from link_rows.append_column(
                    "links", pair_totals["times_sum"]
                ).to_batches()

        links_df = self.packed.mapInArrow(
            explode_links, f"row long, {self._doc_id()}, pair long, links long"
        )
        return links_df.select("row", "doc_id", *_unpack_pair_ids(), "links")


def _unpack_pair_ids() -> list:
    return [
        expr("int(shiftright(pair, 32)) AS a_id"),
        expr(f"int(pair & {2**32 - 1}) AS b_id"),
    ]


def _count_links(packed: DataFrame, id_type: np.dtype) -> DataFrame:
    """Count documents per id pair. Blocks are pre-aggregated, so even a hot pair leaves a task as one row."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, groups in _iter_unpacked_blocks(batches, id_type):
            links = groups.links()
            pairs, pair_indices = links.distinct()
            doc_pair_keys = np.sort(
                offsets_to_run_ids(links.offsets) << 32 | pair_indices
            )
            yield pa.record_batch(
                {
                    "pair": pairs,
                    "documents": np.bincount(
                        doc_pair_keys[run_start_mask(doc_pair_keys)] & 2**32 - 1
                    ),
                }
            )

    counts = packed.select(*_PACKED_COLUMNS).mapInArrow(
        count_documents, "pair long, documents long"
    )
    counts = (
        counts.groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .select(*_unpack_pair_ids(), "documents")
    )
    # Each window partition is bounded by the size of B's vocabulary.
    return counts.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def align_corpus(docs: DataFrame, tokenizer_pair: TokenizerPair) -> AlignedCorpus:
    """Align each of ``docs`` (``doc_id``, ``text``) as in :func:`align_tokens`, and count links across the corpus.

    Every row is treated as a document and gets a unique ``row`` id, even if its ``doc_id`` is null or duplicated.
    Other columns are ignored. Texts are tokenized once, without truncation, and are never shuffled.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(tokenizer_pair)

    def pack_groups(encoder: Encoder, texts: Texts) -> pa.StructArray:
        groups, _ = _align(encoder, texts)
        columns = (
            pack_binary(side.offsets, values)
            for side in groups
            for values in (side.ids, side.closes)
        )
        return make_struct_array(**dict(zip(_PACKED_COLUMNS, columns)))

    texts = _prepare_utf8_texts(docs.select("doc_id", "text"))
    schema = ", ".join(f"{name} binary" for name in _PACKED_COLUMNS)
    aligned = map_text_blocks_with_setup(
        texts,
        lambda: broadcast_tokenizers.value.encoder,
        pack_groups,
        schema,
        _BLOCK_BYTES,
    )
    packed = stored(
        aligned.select(
            monotonically_increasing_id().alias("row"), "doc_id", *_PACKED_COLUMNS
        )
    )
    counts = stored(_count_links(packed, tokenizer_pair.id_type))
    return AlignedCorpus(
        packed, counts, tokenizer_pair.id_type, max(map(len, tokenizer_pair.spellings))
    )
