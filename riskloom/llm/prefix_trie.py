"""Build a trie of conversation prefixes to measure the savings from a shared prompt cache or tree packing.

The implementation is a burst trie (Heinz, Zobel and Williams, 2002). Each head node has one container per distinct
next turn, holding the suffixes of the conversations on that branch. An oversized container is burst: it becomes
a head node, and its conversations are partitioned into new containers by their next turn. The remaining containers
are hash-partitioned, sorted and scanned to produce nodes. Head nodes are only ever aggregated, so a system prompt
or an entire conversation shared by a third of the dataset causes no task skew.

A node is keyed by its minimum ``conv_id`` and its depth. Head nodes store that id in the ``head`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import named
from riskloom.llm import container_sweep
from riskloom.llm.batches import map_stream, sanitize_text
from riskloom.llm.container_sweep import ENDS_SCHEMA, NODE_COLUMNS, SWEEP_SCHEMA
from riskloom.operators.running import (
    group_sum,
    with_window_aggregates,
    running_count,
    running_min,
    running_sum,
)
from riskloom.operators.tables import Lookup, union_all
from riskloom.sources.checkpoints import checkpoint, checkpoint_with_metrics

# Maximum suffixes per container and turns per suffix, which cap a container at about four million turns.
CONTAINER_CAPACITY = 256
SEGMENT_TURNS = 16_384

# Each burst pass multiplies the depth by up to this factor, so long shared prefixes need few passes.
DEPTH_GROWTH = 4

# Ids of conversations that end at a head node are serialized in chunks whose ids differ only in this many low bits.
_PIECE_BITS = 12

_HEAD_KEYS = ["head", "depth"]


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    capacity: int = CONTAINER_CAPACITY,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build the trie from ``(conv_id, turn, role, text)`` rows, returning one row per distinct prefix plus the root.

    - ``conv_id``, ``depth``: the minimum conversation id with this prefix, and the prefix length in turns.
    - ``parent_conv_id``: the parent's ``conv_id``, null for the root.
    - ``n_convs``, ``n_children``: the number of conversations with this prefix, and the number of child nodes.
    - ``n_leaves``: the number of leaves in the subtree rooted at this node.
    - ``saved_tokens``: the sum over that subtree of each node's code point count times ``n_convs - 1``.
    - ``ends_sha256``: the digest of the ascending, comma-joined ids of the conversations that end here.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. A null ``turn``
    sorts first, a null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Rows with
    the same ``turn``, including duplicates, all count and are ordered deterministically by content. Other columns
    are ignored, and the result is empty if there are no conversations. Turns are compared by 128-bit hashes, so
    texts of any length are read once and never shuffled. Conversations of any length are processed in segments of
    ``segment_turns`` turns.
    """
    if min(capacity, segment_turns) < 1:
        raise ValueError(
            "a container must have room for at least one suffix of one turn"
        )
    segments = checkpoint(_segments(turns, segment_turns))
    length_dfs = [segments.select("conv_id", "length")]
    if conversations is not None:
        length_dfs.append(
            conversations.selectExpr(
                "bigint(conv_id) AS conv_id", "0L AS length"
            ).dropna()
        )
    conv_lengths = (
        union_all(length_dfs).groupBy("conv_id").agg(F.max("length").alias("length"))
    )

    memberships = _burst_containers(conv_lengths, segments, capacity, segment_turns)
    container_nodes = checkpoint(_sweep_containers(memberships, segments))
    return (
        _build_head_nodes(memberships, container_nodes.where("under_head"))
        .select(*NODE_COLUMNS)
        .union(container_nodes.select(*NODE_COLUMNS))
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the last turn's ``role`` and ``text`` to any nodes of the trie of ``turns``. Both are null at the root.

    The full trie stores each shared turn once, and a prefix can be reconstructed by following parent links. A null
    role or text is treated as empty, as in the trie, and existing ``role`` and ``text`` columns are overwritten.
    The join key is ``(conv_id, depth)``, which is unique no matter how many conversations share a turn.
    """
    annotated_turns = _annotate_turns(turns, "role", "text").select(
        "conv_id", "depth", "role", "text"
    )
    return nodes.drop("role", "text").join(
        annotated_turns.hint("merge"), ["conv_id", "depth"], "left"
    )


def _annotate_turns(turns: DataFrame, *kept: str) -> DataFrame:
    """Compute each turn's ``depth``, conversation ``length`` and ``content`` hash, retaining the ``kept`` columns."""
    hashed = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text(),
    )
    hashed = hashed.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "unhex(left(sha2(length(role) || ':' || role || text, 256), 32)) AS content",
        "length(text) AS n_tokens",
        "monotonically_increasing_id() AS serial",
        *kept,
    )
    window_aggs = {"depth": running_count(), "length": group_sum("1")}
    return with_window_aggregates(
        hashed, ["conv_id"], ["turn", "content", "serial"], window_aggs
    )


def _segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations into ``(conv_id, length, start, turns)`` segments, each beginning at depth ``start``.

    A turn's id is a cumulative hash within its segment, so a single id identifies a whole sequence of turns.
    """
    annotated_turns = _annotate_turns(turns)
    running_window = (
        "OVER (PARTITION BY conv_id, start ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    hash_exprs = (
        f"bit_xor(xxhash64({seed}, depth, content)) {running_window} AS id_{seed}"
        for seed in (0, 1)
    )
    return (
        annotated_turns.selectExpr(
            "*", f"(depth - 1) div {segment_turns} * {segment_turns} AS start"
        )
        .selectExpr(
            "conv_id",
            "length",
            "start",
            "depth",
            f"struct({', '.join(hash_exprs)}, n_tokens) AS turn",
        )
        .groupBy("conv_id", "length", "start")
        .agg(*named({"turns": "sort_array(collect_list(struct(depth, turn))).turn"}))
    )


def _burst_containers(
    conv_lengths: DataFrame, segments: DataFrame, capacity: int, segment_turns: int
) -> DataFrame:
    """Burst oversized containers top-down, and return one row per (head node, conversation) pair.

    Each row has the head node's own contribution to the totals: ``saved`` tokens, and ``leaves``, which is 1 if no
    conversation continues. A container is oversized if it exceeds ``capacity``, or if it holds multiple
    conversations and at least one extends past the current segment.
    """
    conv_lengths, root_metrics = checkpoint_with_metrics(
        conv_lengths,
        head="coalesce(min(conv_id), 0)",
        leaves="coalesce(int(max(length) = 0), 0)",
    )
    root_values = {
        "depth": 0,
        "head": root_metrics["head"],
        "saved": 0,
        "leaves": root_metrics["leaves"],
    }
    membership_dfs = [
        conv_lengths.withColumns(
            {name: F.lit(value).cast("long") for name, value in root_values.items()}
        )
    ]
    depth = 0
    while True:
        start = depth - depth % segment_turns
        target_depth = min(max(DEPTH_GROWTH * depth, 1), start + segment_turns)
        frontier = (
            membership_dfs[-1]
            .where(f"depth = {depth}")
            .selectExpr("conv_id", "head AS above")
        )
        explode_expr = f"posexplode(slice(turns, {depth - start + 1}, {target_depth - depth})) AS (step, turn)"
        next_turns = segments.where(f"start = {start}").join(
            frontier.hint("merge"), "conv_id"
        )
        next_turns = next_turns.selectExpr("conv_id", "length", "above", explode_expr)
        next_turns = next_turns.selectExpr(
            "* EXCEPT (step)", f"{depth + 1}L + step AS depth"
        )

        container_keys = ["above", "depth", "turn"]
        container_aggs = {
            "n_convs": "count(*)",
            "head": "min(conv_id)",
            "longest": "max(length)",
        }
        is_oversized = (
            f"n_convs > {capacity} OR n_convs > 1 AND longest > {start + segment_turns}"
        )
        contributions = {
            "saved": "(n_convs - 1) * turn.n_tokens",
            "leaves": "bigint(longest = depth)",
        }
        heads = (
            next_turns.groupBy(container_keys)
            .agg(*named(container_aggs))
            .where(is_oversized)
            .select(*container_keys, "head", *named(contributions))
        )
        heads = Lookup.of(
            heads, unfinished=f"count_if(depth = {target_depth} AND leaves = 0)"
        )
        if heads.found["n"]:
            membership_dfs.append(
                checkpoint(
                    next_turns.join(heads.for_join, container_keys).select(
                        membership_dfs[0].columns
                    )
                )
            )
        if not heads.found["unfinished"]:
            return union_all(membership_dfs)
        depth = target_depth


def _sweep_containers(memberships: DataFrame, segments: DataFrame) -> DataFrame:
    """Build all nodes below the head nodes. Each later segment of an unshared suffix gets its own container."""
    # The minimum conv_id never decreases with depth, so both maxima come from the deepest head node.
    deepest_heads = memberships.groupBy("conv_id").agg(
        *named({"last_head": "max(head)", "last_depth": "max(depth)"})
    )
    suffixes = (
        segments.join(deepest_heads.hint("merge"), "conv_id")
        .where("start + size(turns) > last_depth")
        .selectExpr(
            "conv_id",
            "start <= last_depth AS under_head",
            "if(start <= last_depth, last_head, conv_id) AS head",
            "greatest(start, last_depth) AS depth",
            "slice(turns, int(greatest(last_depth - start, 0)) + 1, size(turns)) AS turns",
            "start + size(turns) < length AS goes_on",
        )
    )
    sorted_suffixes = suffixes.repartition(
        *_HEAD_KEYS, F.expr("turns[0]")
    ).sortWithinPartitions(*_HEAD_KEYS, "turns", "conv_id")
    return map_stream(sorted_suffixes, container_sweep.sweep, SWEEP_SCHEMA)


def _build_head_nodes(memberships: DataFrame, container_roots: DataFrame) -> DataFrame:
    """Build the head nodes and their subtree totals without a separate pass per level.

    The totals of each head node and container are attributed to its minimum ``conv_id``, then accumulated bottom-up
    along that conversation's path. Summing over a head node's conversations thus counts each descendant exactly once.
    """
    column_mapping = {"head": "conv_id", "saved": "saved_tokens", "leaves": "n_leaves"}
    path_nodes = union_all(
        [
            memberships,
            container_roots.select("conv_id", "depth", *named(column_mapping)),
        ]
    )
    window_aggs = {
        "saved_below": running_sum("if(conv_id = head, saved, 0)"),
        "leaves_below": running_sum("if(conv_id = head, leaves, 0)"),
        "smallest_from": running_min("if(conv_id = head, depth, NULL)"),
    }
    running_totals = with_window_aggregates(
        path_nodes.selectExpr("*", "-depth AS height"),
        ["conv_id"],
        ["height"],
        window_aggs,
    )
    node_aggs = {
        "n_convs": "count(*)",
        "n_children": "count_if(depth < length AND smallest_from <= depth + 1)",
        "n_leaves": "sum(leaves_below)",
        "saved_tokens": "sum(saved_below)",
    }
    parents = memberships.selectExpr(
        "conv_id AS head", "depth + 1 AS depth", "head AS parent_conv_id"
    )
    return (
        running_totals.where("length IS NOT NULL")
        .groupBy(_HEAD_KEYS)
        .agg(*named(node_aggs))
        .join(parents.hint("merge"), _HEAD_KEYS, "left")
        .join(_compute_end_digests(memberships).hint("merge"), _HEAD_KEYS, "left")
        .withColumns(
            {
                "conv_id": F.col("head"),
                "ends_sha256": F.expr("coalesce(ends_sha256, sha2('', 256))"),
            }
        )
    )


def _compute_end_digests(memberships: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for the head nodes where at least one conversation ends.

    The ids are sorted and serialized in bounded chunks across the cluster. SHA-256 is sequential, so a single task
    then streams each head node's chunks through the hash.
    """
    chunks = (
        memberships.where("depth = length")
        .groupBy(*_HEAD_KEYS, *named({"piece": f"shiftright(conv_id, {_PIECE_BITS})"}))
        .agg(*named({"ids": "array_join(sort_array(collect_list(conv_id)), ',')"}))
    )
    sorted_chunks = (
        chunks.repartition(*_HEAD_KEYS)
        .sortWithinPartitions(*_HEAD_KEYS, "piece")
        .drop("piece")
    )
    return map_stream(sorted_chunks, container_sweep.hash_ends, ENDS_SCHEMA)
