"""DuckDB SQL for the conversation trie. It reads views named after the input tables and materializes every prefix."""

NUMBERED_TURNS_SQL = """
SELECT conv_id, {'role': role, 'text': text} AS said, row_number() OVER (
           PARTITION BY conv_id
           ORDER BY turn NULLS FIRST, role, left(text, 64), sha256(concat(length(role), ':', role, text))) AS position
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
WHERE conv_id IS NOT NULL
"""

# Expects a ``sequences`` relation with one row per conv_id and its ordered list of turns.
TRIE_FROM_SEQUENCES_SQL = """
WITH steps AS (SELECT conv_id, turns, unnest(range(len(turns) + 1)) AS depth FROM sequences),
members AS (SELECT conv_id, depth, turns[:depth] AS prefix, depth = len(turns) AS ends FROM steps),
nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs, bool_and(ends) AS is_leaf,
           sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends), '')) AS ends_sha256
    FROM members GROUP BY prefix, depth),
ancestors AS (SELECT *, unnest(range(depth + 1)) AS level FROM nodes),
subtrees AS (
    SELECT prefix[:level] AS top, count(*) FILTER (depth = level + 1) AS n_children,
           count(*) FILTER (is_leaf) AS n_leaves,
           coalesce(sum((n_convs - 1) * strlen(prefix[-1].text)), 0)::BIGINT AS saved_tokens
    FROM ancestors GROUP BY top)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children, n_leaves, saved_tokens,
       node.ends_sha256
FROM nodes node JOIN subtrees ON top = node.prefix
LEFT JOIN nodes parent ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:node.depth - 1]
"""

CONVERSATION_TRIE_SQL = f"""
WITH sequences AS (SELECT conv_id, list(said ORDER BY position) AS turns FROM ({NUMBERED_TURNS_SQL}) GROUP BY conv_id)
FROM ({TRIE_FROM_SEQUENCES_SQL})
"""
