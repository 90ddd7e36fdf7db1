"""Near-duplicate clustering with weighted MinHash: TF-IDF shingles, LSH banding and exact weighted Jaccard.

Exact duplicates are removed first, so each distinct text is one *node* and counts once in the document
frequencies. Nodes that share an LSH bucket are candidates, and are verified without materializing pairs:

1. Each node is assigned to a *tile*, a bounded-size partition of nodes whose buckets suggest they are similar. A
   task verifies the candidates within a tile, skips those already connected, and returns a spanning forest.
2. If a bucket spans several tiles, its pivot (the most typical node) is replicated to all of them. This connects a
   large group of near-duplicates in linear time.
3. If such a bucket still contains several clusters, each node outside its largest cluster is replicated to every
   tile that an exact bound cannot prune, so every candidate that could merge two clusters is verified.

A tile's *residents* are the nodes assigned to it; its *visitors* are the nodes replicated to it for comparison.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from railgauge.llm.arrays import factorize_hashes, look_up, lengths_to_offsets
from railgauge.llm.components import connected_components
from railgauge.llm.shards import (
    SHARD_BYTES,
    shard_count,
    hash_shard_id,
    stored,
    map_shards_with_global_counts,
)
from railgauge.llm.texts import text_or_empty
from railgauge.llm.weighted_minhash import VECTOR_SCHEMA, SimilarityConfig
from railgauge.operators.lookups import broadcast_if_small
from railgauge.runtime import checkpoint, checkpoint_and_measure

ENTRIES_PER_TILE = 400_000

# Fixed cost per node on top of its shingles, which caps the number of very short texts in a tile.
_NODE_OVERHEAD_ENTRIES = 1_000
_NODE_TYPE = pa.struct({"doc_id": pa.int64(), "digest": pa.binary()})
_BOUND_COLUMNS = ("weight", "heaviest", "first_class", "last_class")
_EDGES_SCHEMA = (
    "a struct<doc_id:long,digest:binary>, b struct<doc_id:long,digest:binary>"
)


class Vector(NamedTuple):
    tile: int
    is_visitor: bool
    node: dict
    shared_weight: float
    own_weight: float
    buckets: list[int]
    shingles: bytes
    weights: bytes


class Tile:
    """In-memory index of a tile's residents, in ascending order. A cluster's ID is the index of its lowest member."""

    def __init__(self, residents: list[Vector], similarity: SimilarityConfig):
        self.residents = residents
        self.similarity = similarity
        self.buckets = np.array([vector.buckets for vector in residents])
        self.shared = np.array([vector.shared_weight for vector in residents])
        self.total = self.shared + [vector.own_weight for vector in residents]
        self.weights = [np.frombuffer(vector.weights) for vector in residents]
        shingles = np.frombuffer(
            b"".join(vector.shingles for vector in residents), np.uint64
        )
        self.shingles, columns = factorize_hashes(shingles)
        self.columns = [
            columns[start:end]
            for start, end in pairwise(lengths_to_offsets(list(map(len, self.weights))))
        ]
        self.all_columns, self.dense = np.arange(len(self.shingles)), np.zeros(
            len(self.shingles) + 1
        )
        self.classes = np.arange(len(residents))

    def classes_near(self, vector: Vector, among_first: int | None = None) -> list[int]:
        """Return the clusters with a resident that shares a bucket with ``vector`` and meets the threshold."""
        total_weight = vector.shared_weight + vector.own_weight
        band_matches = (self.buckets == np.array(vector.buckets)).sum(axis=1)
        max_overlap = np.minimum(self.shared, vector.shared_weight)
        is_candidate = (band_matches > 0) & self.similarity.is_reached(
            max_overlap, self.total + total_weight - max_overlap
        )
        candidates = np.flatnonzero(is_candidate[:among_first])
        if not len(candidates):
            return []
        candidates = candidates[np.argsort(-band_matches[candidates], kind="stable")]

        columns = look_up(
            self.shingles,
            self.all_columns,
            np.frombuffer(vector.shingles, np.uint64),
            missing=-1,
        )
        self.dense[columns] = np.frombuffer(vector.weights)
        matched_clusters = set()
        for candidate, cluster_id in zip(
            candidates.tolist(), self.classes[candidates].tolist()
        ):
            if cluster_id not in matched_clusters:
                overlap = np.minimum(
                    self.dense[self.columns[candidate]], self.weights[candidate]
                ).sum()
                if self.similarity.is_reached(
                    overlap, self.total[candidate] + total_weight - overlap
                ):
                    matched_clusters.add(cluster_id)
        self.dense[columns] = 0
        return sorted(matched_clusters)

    def link_residents(self) -> Iterator[dict]:
        for index, vector in enumerate(self.residents):
            if matched_clusters := self.classes_near(vector, among_first=index):
                self.classes[np.isin(self.classes, [*matched_clusters, index])] = (
                    matched_clusters[0]
                )
        for index, cluster_id in enumerate(self.classes.tolist()):
            if index != cluster_id:
                yield {
                    "a": self.residents[index].node,
                    "b": self.residents[cluster_id].node,
                }

    def link_visitor(self, vector: Vector) -> Iterator[dict]:
        return (
            {"a": vector.node, "b": self.residents[cluster_id].node}
            for cluster_id in self.classes_near(vector)
        )


def _verify_candidates(
    vectors: DataFrame,
    assignments: DataFrame,
    replicas: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges that span the clusters within each tile. Residents are held in memory; visitors are streamed."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        vector_stream = (Vector(**row) for chunk in chunks for row in chunk.to_pylist())
        for (_, is_visitor), group in groupby(
            vector_stream, key=lambda vector: (vector.tile, vector.is_visitor)
        ):
            if not is_visitor:
                tile = Tile(list(group), similarity)
                yield from tile.link_residents()
            else:
                yield from (
                    edge for vector in group for edge in tile.link_visitor(vector)
                )

    def generate_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, edges in groupby(
            enumerate(generate_edges(batches)),
            key=lambda indexed_edge: indexed_edge[0] // 10_000,
        ):
            yield pa.RecordBatch.from_pylist(
                [edge for _, edge in edges],
                pa.schema({"a": _NODE_TYPE, "b": _NODE_TYPE}),
            )

    node_tiles = assignments.withColumn("is_visitor", lit(False)).unionByName(
        replicas.withColumn("is_visitor", lit(True))
    )
    node_tiles = node_tiles.groupBy("node", "tile").agg(
        F.min("is_visitor").alias("is_visitor")
    )
    tiled_vectors = vectors.join(node_tiles, "node").select(*Vector._fields)
    return (
        tiled_vectors.repartition("tile")
        .sortWithinPartitions("tile", "is_visitor", "node")
        .mapInArrow(generate_edge_batches, _EDGES_SCHEMA)
    )


def _bucket_members(vectors: DataFrame) -> DataFrame:
    """Return the members of each multi-node bucket with its ``pivot``, the node with the lowest ``own_weight``."""
    members = vectors.select(
        explode("buckets").alias("bucket"), "node", "entries", "own_weight"
    )
    pivot_agg = F.min(
        struct(struct("own_weight", "node").alias("pivot"), "bucket")
    ).alias("first")
    pivots = (
        members.groupBy("bucket")
        .agg(pivot_agg, count("*").alias("size"))
        .filter("size > 1")
    )
    return members.drop("own_weight").join(pivots.select("first.*"), "bucket")


def _assign_tiles(members: DataFrame, tile_entries: int) -> DataFrame:
    """Assign each node a ``tile``: group by minimum pivot (``family``), then hash each group into enough tiles."""
    cost = (first("entries") + _NODE_OVERHEAD_ENTRIES).alias("cost")
    nodes = checkpoint(
        members.groupBy("node").agg(xxhash64(F.min("pivot")).alias("family"), cost)
    )
    n_tiles = ceil(F.sum("cost") / tile_entries).alias("tiles")
    tile_counts = (
        nodes.groupBy(col("family").alias("key"))
        .agg(first("family").alias("family"), n_tiles)
        .drop("key")
    )
    tile = xxhash64("family", pmod(xxhash64("node"), col("tiles")))
    return nodes.join(tile_counts, "family").select("node", tile.alias("tile"))


def _unresolved_buckets(clustered_members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple clusters and multiple tiles, each with its ``largest`` cluster."""
    cluster_sizes = clustered_members.groupBy("bucket", "root").agg(
        count("*").alias("size"), F.min("tile"), F.max("tile")
    )
    is_unresolved = (count("*") > 1) & (F.min("min(tile)") < F.max("max(tile)"))
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.max(struct("size", "root")).root.alias("largest"), is_unresolved.alias("open")
    )
    return buckets.filter("open").select("bucket", "largest")


def _aggregate_bounds(
    openings: DataFrame, *keys: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate by ``keys`` to the loosest weight bounds and the range of cluster IDs in each group."""
    bounds = (
        F.min("weight"),
        F.max("heaviest"),
        F.min("first_class"),
        F.max("last_class"),
        *extra_aggs.values(),
    )
    return (
        openings.groupBy(*keys).agg(*bounds).toDF(*keys, *_BOUND_COLUMNS, *extra_aggs)
    )


def _prune_candidates(
    openings: DataFrame, bounds: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Join to ``bounds`` on ``key``, adding ``extra_columns``, and keep rows that could match another cluster."""
    nested_bounds = bounds.select(
        key, *extra_columns, struct(*_BOUND_COLUMNS).alias("offer")
    )
    is_other_cluster = (
        "(offer.first_class != first_class OR offer.last_class != last_class)"
    )
    is_candidate = (
        f"offer.weight <= heaviest AND weight <= offer.heaviest AND {is_other_cluster}"
    )
    return openings.join(nested_bounds, key).filter(is_candidate).drop("offer")


def _outsider_visits(vectors: DataFrame, members: DataFrame) -> DataFrame:
    """Pair the nodes outside each unresolved bucket's largest cluster with the tiles that may hold a near-duplicate.

    This is prefix filtering: near-duplicates share a prefix shingle (``openings``) at which each is within the
    other's weight bound. The bound is checked first against all nodes with that shingle at once, which prunes pages
    that share only a template, and then per tile. The shingles of a large group occur in the same set of tiles,
    fingerprinted as ``reach``, so a node is joined to each set of tiles only once.
    """
    is_outsider = expr("bool_or(root != largest AND node != pivot) AS is_outsider")
    nodes = members.groupBy("node", "tile", xxhash64("root").alias("first_class")).agg(
        is_outsider
    )
    weighted_nodes = vectors.selectExpr(
        "node", "shared_weight + own_weight AS weight", "openings"
    ).join(nodes, "node")
    weighted_nodes = stored(weighted_nodes.repartition("tile"))
    openings = weighted_nodes.selectExpr(
        "* EXCEPT (openings)", "first_class AS last_class", "inline(openings)"
    )
    tile_bounds = stored(_aggregate_bounds(openings, "shingle", "tile"))
    shingle_bounds = _aggregate_bounds(
        tile_bounds, "shingle", reach=bit_xor("tile"), tiles=count("*")
    )
    shingle_bounds = stored(
        shingle_bounds.filter(
            "tiles > 1 AND first_class < last_class AND weight <= heaviest"
        )
    )
    candidates = _aggregate_bounds(
        _prune_candidates(
            openings.filter("is_outsider"), shingle_bounds, "shingle", "reach"
        ),
        "node",
        "reach",
    )
    tile_set_bounds = stored(
        _aggregate_bounds(
            tile_bounds.join(shingle_bounds.select("shingle", "reach"), "shingle"),
            "reach",
            "tile",
        )
    )
    return _prune_candidates(candidates, tile_set_bounds, "reach", "tile").select(
        "node", "tile"
    )


def _find_cluster_roots(
    vectors: DataFrame, similarity: SimilarityConfig, tile_entries: int
) -> DataFrame:
    """Return ``node`` and its cluster's ``root`` for each node that is connected to a lower one."""
    members = checkpoint(_bucket_members(vectors))
    assignments = checkpoint(_assign_tiles(members, tile_entries))
    members = checkpoint(
        members.join(assignments, "node").selectExpr(
            "bucket", "node", "pivot.node AS pivot", "tile"
        )
    )
    roots = connected_components(
        _verify_candidates(
            vectors,
            assignments,
            members.selectExpr("pivot AS node", "tile"),
            similarity,
        )
    )

    clustered_members = checkpoint(
        members.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    unresolved_buckets, n_unresolved = checkpoint_and_measure(
        _unresolved_buckets(clustered_members), "count(*)"
    )
    if not n_unresolved:
        return roots
    unresolved_members = checkpoint(
        clustered_members.join(unresolved_buckets, "bucket")
    )
    affected_assignments = assignments.join(
        unresolved_members.select("tile"), "tile", "left_semi"
    )
    edges = _verify_candidates(
        vectors,
        affected_assignments,
        _outsider_visits(vectors, unresolved_members),
        similarity,
    )
    return connected_components(edges.union(roots))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256).substr(1, 32)).alias("digest")


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, shard_bytes: int, tile_entries: int
) -> DataFrame:
    """Return the row count (``rows``) and cluster ``root`` for each distinct ``doc_id`` and ``digest``."""
    documents = checkpoint(
        docs.groupBy("doc_id", _text_digest()).agg(count("*").alias("rows"))
    )
    doc_key = struct(col("doc_id").cast("long").alias("doc_id"), "digest")
    canonical_nodes = (
        documents.groupBy("digest")
        .agg(F.min(doc_key).alias("node"))
        .select("node", "node.digest")
    )
    documents = documents.join(canonical_nodes, "digest").withColumn(
        "is_first", col("node") == doc_key
    )
    documents, n_texts = checkpoint_and_measure(documents, "count_if(is_first)")

    # Drop exact duplicates per shard to avoid skew: shuffling by text would send a large group of them to one task.
    n_shards = shard_count(docs, shard_bytes)
    shard = hash_shard_id(n_shards, "doc_id", "digest")
    doc_hash = xxhash64("digest", "doc_id")
    duplicates = (
        documents.filter(~col("is_first"))
        .groupBy(shard)
        .agg(collect_list(doc_hash).alias("copies"))
    )
    texts = docs.select(
        "doc_id", _text_digest(), make_valid_utf8(text_or_empty()).alias("text")
    )
    texts = texts.select(shard, "*").join(
        duplicates.hint("shuffle_hash"), "shard", "left"
    )
    texts = texts.filter(~coalesce(array_contains("copies", doc_hash), lit(False)))
    shards = texts.select(
        "shard", col("doc_id").cast("long").alias("doc_id"), "digest", "text"
    )

    def deduplicate_by_digest(rows: pa.Table) -> pa.Table:
        digests = rows["digest"].combine_chunks().dictionary_encode()
        return rows.take(np.unique(digests.indices.to_numpy(), return_index=True)[1])

    vectors = map_shards_with_global_counts(
        shards,
        n_shards,
        lambda rows: similarity.document_frequencies(deduplicate_by_digest(rows)),
        lambda rows, frequencies: similarity.vectors(
            deduplicate_by_digest(rows), frequencies, n_texts
        ),
        VECTOR_SCHEMA,
    )
    clustered_docs = documents.join(
        _find_cluster_roots(stored(vectors), similarity, tile_entries), "node", "left"
    )
    is_representative = (col("is_first") & col("root").isNull()).alias(
        "is_representative"
    )
    return clustered_docs.select(
        "doc_id",
        "digest",
        "rows",
        coalesce("root", "node").alias("root"),
        is_representative,
    )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
    tile_entries: int = ENTRIES_PER_TILE,
) -> DataFrame:
    """Cluster ``docs`` (integer ``doc_id``, ``text``) and return ``doc_id``, ``class_id`` and ``is_representative``.

    A cluster contains the documents connected by identical text or by a weighted Jaccard similarity at or above
    the threshold. Its representative is the document with the lowest ID, which is also the ``class_id``. Tokens are
    lowercased runs of letters, digits and non-ASCII characters, or single characters in scripts without spaces.
    A text shorter than the shingle size yields one shingle. Texts are never truncated.

    Null text is treated as empty, and a text without tokens matches only its exact duplicates. Null IDs sort
    first, and ties on ID are broken by text digest. Rows with the same ID and text count as one document.
    Other columns are ignored. ``shard_bytes`` and ``tile_entries`` limit memory use and never affect the result.
    """
    clusters = _cluster_documents(docs, similarity, shard_bytes, tile_entries)
    return clusters.select(
        "doc_id", col("root.doc_id").alias("class_id"), "is_representative"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
    tile_entries: int = ENTRIES_PER_TILE,
) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per cluster found by :func:`near_duplicate_classes`."""
    duplicates = _cluster_documents(docs, similarity, shard_bytes, tile_entries).filter(
        "NOT is_representative OR rows > 1"
    )
    duplicates, n_repeated_representatives = checkpoint_and_measure(
        duplicates, "count_if(is_representative)"
    )

    def join_docs(doc_keys: DataFrame, how: str) -> DataFrame:
        join_condition = col("docs.doc_id").eqNullSafe(col("listed.doc_id")) & (
            _text_digest() == col("listed.digest")
        )
        doc_keys = broadcast_if_small(doc_keys.select("doc_id", "digest"))
        return docs.alias("docs").join(doc_keys.alias("listed"), join_condition, how)

    deduplicated = join_docs(duplicates, "left_anti")
    if n_repeated_representatives:
        deduplicated = deduplicated.union(
            join_docs(
                duplicates.filter("is_representative"), "left_semi"
            ).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated
