"""Build a trie of shared conversation prefixes, which shows what prefix caching or tree training would save.

A conversation may be a *fork*: the first turns of another conversation, followed by its own later turns. Forks are
never materialized. Each stored prefix is fingerprinted with a monoid product (see :mod:`turn_products`), and a
fork's fingerprints are derived as ``head * (own first turns)**-1 * (own prefix)``. Prefixes with equal products
form a node. If a node's members reference different stored turns, those turns are fetched and compared, so
correctness never depends on a hash.

No task has to hold a whole conversation or node in memory, and the number of passes is independent of trie depth.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from railgauge.llm.arrays import run_start_mask
from railgauge.llm.shards import stored
from railgauge.llm.texts import text_or_empty
from railgauge.llm.turn_products import PRODUCT_SCHEMA, Monoid
from railgauge.operators.columns import create_small_dataframe
from railgauge.operators.lookups import broadcast_if_small, join_busy_keys_apart
from railgauge.operators.ordering import top_row_per_key

log = logging.getLogger(__name__)

TURNS_PER_BLOCK = 256
TIEBREAK_CHARS = 64
FORKS_SCHEMA = "conv_id long, base_id long, head_turns long"


@dataclass(frozen=True)
class Trie:
    """A prefix trie. Nodes are keyed by ``conv_id`` (the lowest member ID) and ``depth``; the root has depth 0 and no turn.

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs`` (member count), ``n_children``,
    ``n_leaves`` (leaves in the subtree, including the node itself) and ``saved_bytes`` (text saved by prefix sharing
    in that subtree). ``source_conv_id`` and the 1-based ``source_position`` locate the node's last turn in the input.

    ``ends`` maps each conversation (``member``) to the ``conv_id`` and ``depth`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def _with_digests(turns: DataFrame) -> DataFrame:
    role = coalesce("role", lit("")).alias("role")
    normalized = turns.select(
        col("conv_id").cast("long").alias("source"),
        "turn",
        role,
        text_or_empty().alias("text"),
    )
    digest = expr("unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))")
    return normalized.filter("source IS NOT NULL").withColumn("digest", digest)


def _compute_prefix_products(turns: DataFrame, monoid: Monoid) -> DataFrame:
    """Return each turn's ``source``, ``digest`` and ``size``, and the cumulative product of its conversation.

    A global sort splits the turns into balanced partitions, regardless of conversation boundaries. Each partition is
    scanned independently, then its first conversation is combined with the product carried over from earlier ones.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row = None
        for batch in filter(len, batches):
            turn_products = monoid.of_turns(batch["digest"], batch["size"].to_numpy())
            rows = batch.append_column("prefix", turn_products.to_arrow())
            rows = rows if last_row is None else pa.concat_batches([last_row, rows])
            prefixes = monoid.running(
                monoid.read(rows["prefix"]), run_start_mask(rows["source"].to_numpy())
            )
            rows = batch.append_column("prefix", prefixes.to_arrow()[-len(batch) :])
            last_row = rows[-1:]
            yield rows

    sort_keys = [
        "source",
        "turn",
        "role",
        f"left(text, {TIEBREAK_CHARS})",
        "digest",
        "spark_partition_id()",
    ]
    keyed_turns = turns.selectExpr(*sort_keys, "octet_length(text) AS size")
    sorted_turns = keyed_turns.orderBy(*range(1, len(sort_keys) + 1))
    sorted_turns = sorted_turns.select(
        "source", "digest", "size", spark_partition_id().alias("part")
    )
    local_prefixes = stored(
        sorted_turns.mapInArrow(
            scan_partition,
            f"source long, digest binary, size int, part int, prefix {PRODUCT_SCHEMA}",
        )
    )

    # Only one row per partition is collected to the driver.
    last_rows = (
        local_prefixes.groupBy("part")
        .agg(F.max(struct("source", "prefix")).alias("tail"))
        .select("part", "tail.*")
    )
    partition_ids, source_ids, last_prefixes = (
        column.combine_chunks()
        for column in last_rows.toArrow().sort_by("part").columns
    )
    if len(partition_ids) < 2:
        return local_prefixes.drop("part")
    cumulative_products = monoid.running(
        monoid.read(last_prefixes), run_start_mask(source_ids.to_numpy())
    ).to_arrow()
    carryover = pa.table(
        {
            "part": partition_ids[1:],
            "source": source_ids[:-1],
            "before": cumulative_products[:-1],
        }
    )
    carryover = broadcast(turns.sparkSession.createDataFrame(carryover))
    adjusted = local_prefixes.join(carryover, ["part", "source"]).withColumn(
        "prefix", monoid.joined("before", "prefix")
    )
    unchanged = local_prefixes.join(carryover, ["part", "source"], "left_anti")
    return unchanged.unionByName(stored(adjusted.drop("before"))).drop("part")


def _resolve_forks(prefixes: DataFrame, forks: DataFrame, monoid: Monoid) -> DataFrame:
    """Express each conversation as the first ``taken`` turns of ``base_id`` plus its ``own`` turns after ``dropped``.

    Left-multiplying one of its stored prefixes by ``shift`` gives the product of the spliced prefix that ends at the
    same turn.
    """
    turn_counts = stored(prefixes.groupBy("source").count())
    forks = forks.select(
        *(
            col(name).cast("long").alias(name)
            for name in ("conv_id", "base_id", "head_turns")
        )
    )
    forks = top_row_per_key(
        forks.filter("conv_id IS NOT NULL"), ["conv_id"], ["base_id", "head_turns"]
    )
    conversations = turn_counts.toDF("conv_id", "own").join(forks, "conv_id", "full")
    conversations = conversations.selectExpr(
        "conv_id",
        "zeroifnull(own) AS own",
        "coalesce(base_id, conv_id) AS base_id",
        "IF(base_id IS NULL, 0, greatest(head_turns, 0)) AS head_turns",
    )
    conversations = conversations.join(
        turn_counts.toDF("base_id", "of_base"), "base_id", "left"
    ).selectExpr(
        "*",
        "least(head_turns, zeroifnull(of_base)) AS taken",
        "least(head_turns, own) AS dropped",
    )
    for join_keys, name in (
        (["base_id", "taken"], "head"),
        (["conv_id", "dropped"], "replaced"),
    ):
        products = prefixes.select("source", "prefix.turns", "prefix").toDF(
            *join_keys, name
        )
        conversations = conversations.join(products, join_keys, "left").withColumn(
            name, coalesce(name, monoid.empty())
        )
    shift = monoid.joined("head", "replaced", invert_second=True).alias("shift")
    length = expr("taken + own - dropped AS length")
    return stored(
        conversations.select(
            "conv_id", length, "base_id", "taken", "dropped", "own", shift
        )
    )


def _expand_paths(
    prefixes: DataFrame, conversations: DataFrame, monoid: Monoid, block_turns: int
) -> DataFrame:
    """Return one row per conversation and ``node`` on its path from the root, with a reference to the stored turn."""
    head = struct("base_id", lit(0), "taken", monoid.empty())
    suffix = struct("conv_id", "dropped", "own", "shift")
    segment_type = (
        f"struct<source:long,skipped:long,through:long,shift:{PRODUCT_SCHEMA}>"
    )
    segments = conversations.select(
        "conv_id",
        "length",
        inline(array(head.cast(segment_type), suffix.cast(segment_type))),
    )
    # Adding the block to the join key spreads a long conversation across tasks and lets forks skip unused turns.
    blocks = expr(
        f"explode(sequence(skipped DIV {block_turns}, (through - 1) DIV {block_turns}))"
    )
    segments = segments.filter("skipped < through").withColumn("block", blocks)
    indexed_prefixes = prefixes.selectExpr(
        "*",
        "prefix.turns AS position",
        f"(prefix.turns - 1) DIV {block_turns} AS block",
    )
    path_nodes = join_busy_keys_apart(segments, indexed_prefixes, ["source", "block"])
    path_nodes = path_nodes.filter("position > skipped AND position <= through")
    node = monoid.joined("shift", "prefix").alias("node")
    path_nodes = path_nodes.select(
        "conv_id", "length", node, "size", "source", "position", "digest"
    )
    roots = conversations.select(
        "conv_id", "length", monoid.empty().alias("node"), lit(0).alias("size")
    )
    return stored(path_nodes.unionByName(roots, allowMissingColumns=True))


def _shared_node_members(paths: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the path rows of nodes with multiple members, with each node's ``owner`` and other attributes.

    Rows for hot keys are not shuffled in the join. The root, shared by all conversations, is handled without a join.
    """
    path_nodes = paths.filter("node.turns > 0")
    nodes = path_nodes.groupBy("node").agg(
        F.min("conv_id").alias("owner"),
        count("*").alias("members"),
        expr("bool_or(node.turns < length) AS has_children"),
        expr(
            "min(source) < max(source) OR min(position) < max(position) AS has_several_turns"
        ),
    )
    owner, has_children = conversations.selectExpr(
        "min(conv_id)", "max(length) > 0"
    ).first()
    root_columns = {
        "owner": lit(owner),
        "has_children": lit(has_children),
        "has_several_turns": lit(False),
    }
    shared_members = join_busy_keys_apart(
        path_nodes, stored(nodes.filter("members > 1").drop("members")), ["node"]
    )
    return shared_members.unionByName(
        paths.filter("node.turns = 0").withColumns(root_columns)
    )


def _count_hash_collisions(members: DataFrame, turns: DataFrame) -> int:
    """Count the nodes whose members end with different turns.

    Members with equal products and equal last turns also have equal products one turn earlier. By induction, a
    count of zero means that all prefixes in each node are identical back to the root.
    """
    turn_refs = stored(
        members.filter("has_several_turns")
        .select("node", "source", "digest")
        .distinct()
    )
    join_keys = ["source", "digest"]
    referenced_turns = turns.join(
        broadcast_if_small(turn_refs.select(*join_keys)), join_keys, "left_semi"
    )
    turn_contents = referenced_turns.select(
        struct(*join_keys, struct("role", "text").alias("said")).alias("turn")
    ).distinct()
    turns_by_node = turn_refs.join(turn_contents.select("turn.*"), join_keys).groupBy(
        "node"
    )
    return (
        turns_by_node.agg(expr("min(said) < max(said) AS differs"))
        .filter("differs")
        .count()
    )


def _find_branch_points(members: DataFrame) -> DataFrame:
    """Find the last node that each conversation shares with a lower ``conv_id``, and whether it owns a leaf."""
    last_shared = expr(
        "max(IF(owner != conv_id, struct(node.turns, node.bytes, owner), NULL)) AS shared"
    )
    owns_no_leaf = expr(
        "bool_or(node.turns = length AND (owner != conv_id OR has_children)) AS owns_no_leaf"
    )
    return stored(members.groupBy("conv_id").agg(last_shared, owns_no_leaf))


def _aggregate_nodes(paths: DataFrame, branch_points: DataFrame) -> DataFrame:
    """Compute subtree statistics as simple aggregates over each node's members.

    The member with the lowest ID *owns* a node, and therefore every deeper node on its path. Each node in a subtree
    is thus counted once, by its owner, and a member's saved bytes are the text from this node to its branch point.
    """
    path_nodes = paths.join(branch_points, "conv_id", "left").selectExpr(
        "*", "node.turns AS depth", "coalesce(shared.turns, -1) AS last_shared"
    )
    aggregations = {
        "conv_id": "min(conv_id)",
        "depth": "min(depth)",
        "parent_conv_id": """max(CASE WHEN depth = last_shared + 1 THEN shared.owner
                                      WHEN depth > last_shared THEN conv_id END)""",
        "n_convs": "count(*)",
        "n_children": "count_if(depth >= last_shared AND depth < length)",
        "n_leaves": "count_if(owns_no_leaf IS NOT TRUE)",
        "saved_bytes": "sum(IF(depth <= last_shared, shared.bytes - node.bytes + size, 0))",
        "source_conv_id": "max(IF(depth > last_shared, source, NULL))",
        "source_position": "max(IF(depth > last_shared, position, NULL))",
    }
    return (
        path_nodes.groupBy("node")
        .agg(
            *(expr(expression).alias(name) for name, expression in aggregations.items())
        )
        .drop("node")
    )


def build_trie(
    turns: DataFrame,
    forks: DataFrame | None = None,
    monoid: Monoid = Monoid(),
    block_turns: int = TURNS_PER_BLOCK,
) -> Trie:
    """Build the prefix trie of the conversations in ``turns`` (integer ``conv_id``, ``turn``, ``role``, ``text``).

    A row of ``forks`` (``conv_id``, ``base_id``, ``head_turns``) replaces a conversation's first ``head_turns``
    turns with the same number of stored turns from its base, or all of them if the base is shorter. A fork does not
    need stored turns of its own.

    Turns are ordered by ``turn``, nulls first. Ties are broken by role, the first 64 characters of the text, then its
    digest. Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are compared in
    full. Rows with a null ``conv_id`` and any other columns are ignored. A fork has no effect without a base and a
    positive ``head_turns``. If a conversation has several forks, the one with the highest (``base_id``,
    ``head_turns``) is used. Empty input produces no nodes.

    If two different prefixes collide on the same product, the trie is rebuilt with a wider ``monoid``.
    """
    forks = (
        create_small_dataframe(turns.sparkSession, [], FORKS_SCHEMA)
        if forks is None
        else forks
    )
    hashed_turns = _with_digests(turns)
    prefixes = _compute_prefix_products(hashed_turns, monoid)
    conversations = _resolve_forks(prefixes, forks, monoid)
    paths = _expand_paths(prefixes, conversations, monoid, block_turns)
    members = _shared_node_members(paths, conversations)
    if n_collisions := _count_hash_collisions(members, hashed_turns):
        log.warning(
            "%d fingerprints of %d lanes stand for several prefixes; widening them",
            n_collisions,
            monoid.lanes,
        )
        return build_trie(turns, forks, monoid.wider(), block_turns)
    branch_points = _find_branch_points(members)
    terminal_nodes = conversations.join(branch_points, "conv_id", "left").selectExpr(
        "conv_id AS member",
        "IF(shared.turns = length, shared.owner, conv_id) AS conv_id",
        "length AS depth",
    )
    return Trie(_aggregate_nodes(paths, branch_points), terminal_nodes)
