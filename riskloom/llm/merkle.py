"""Merkle manifest for a dataset: a root hash that commits to every row, plus a short inclusion proof per row.

Each row is a leaf. The leaves of a partition (e.g. a language) are sorted by id and hashed level by level
into its subroot. The subroots, sorted by partition, are hashed into the root in the same way. A parent is the
SHA-256 of the concatenated hex digests of ``arity`` consecutive nodes; the last sibling group may be smaller.

Each level is built by self-joining nodes ``(tree, index)`` on their computed sibling indices, after which the
first node of each sibling group emits the parent. At most ``arity`` nodes share a join key, so uneven
partition sizes do not skew the joins. Nodes are stored with their sibling digests, and proofs are assembled
top-down, which shuffles about one proof per leaf in total.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, count
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, named, quoted
from riskloom.operators.tables import Lookup, union_all
from riskloom.sources.checkpoints import checkpoint
from riskloom.sources.outputs import Outputs

# Broadcast a level with up to this many digests, including siblings. Nodes are fixed-size, so a count is enough.
BROADCAST_DIGESTS = 40_000

_MANIFEST_FILE = "manifest.json"
_ROWS, _PARTITIONS = "rows", "partitions"
_NODE_COLUMNS = ("tree", "index", "width", "digest", "before", "after")


@dataclass(frozen=True)
class TreeLayout:
    """The ordered columns hashed into a leaf, the sort and partition columns, and the number of children per node."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    partition_column: str = "lang"
    arity: int = 2

    def __post_init__(self) -> None:
        if self.arity < 2:
            raise ValueError(
                f"a node needs room for at least two children, got {self.arity}"
            )

    @property
    def leaf(self) -> str:
        """SQL expression for a row's digest. Values are encoded as ``<UTF-8 byte length>:<value>``, nulls as ``-``."""
        string_exprs = (f"string({quoted(name)})" for name in self.columns)
        fields = (
            f"coalesce(octet_length({expr}) || ':' || {expr}, '-')"
            for expr in string_exprs
        )
        return f"unhex(sha2(concat({', '.join(fields)}), 256))"


class Level(NamedTuple):
    n_nodes: int
    n_roots: int


@dataclass(frozen=True)
class _MerkleForest:
    """Merkle trees stored as one table per level. ``width`` is a tree's node count at that level, so 1 marks its root.

    ``before`` and ``after`` hold the concatenated digests of a node's left and right siblings.
    """

    folder: Outputs
    name: str
    arity: int
    levels: list[Level]

    @classmethod
    def grow(
        cls, folder: Outputs, name: str, arity: int, nodes: DataFrame, n_nodes: int
    ) -> Self:
        """Write all levels bottom-up from leaves ``(tree, index, width, digest)``. Level 0 keeps any extra columns."""
        forest = cls(folder, name, arity, [])
        emits_parent = f"width > 1 AND index % {arity} = 0"
        for height in count():
            observation = Observation()
            metrics = {
                "roots": "count_if(width = 1)",
                "parents": f"count_if({emits_parent})",
            }
            level = forest._with_siblings(nodes, n_nodes)
            level.observe(observation, *named(metrics)).write.parquet(
                forest._path(height)
            )
            forest.levels.append(Level(n_nodes, observation.get["roots"]))
            if not (n_nodes := observation.get["parents"]):
                return forest
            nodes = (
                folder.spark.read.schema(level.schema)
                .parquet(forest._path(height))
                .where(emits_parent)
            )
            nodes = nodes.selectExpr(
                "tree",
                f"index div {arity} AS index",
                f"(width + {arity - 1}) div {arity} AS width",
                "unhex(sha2(lower(hex(digest || after)), 256)) AS digest",
            )

    def level(self, height: int) -> DataFrame:
        return self.folder.spark.read.parquet(self._path(height))

    def roots(self) -> DataFrame:
        """Return ``(tree, height, digest)`` for the root of each tree."""
        heights = [
            height for height, level in enumerate(self.levels) if level.n_roots
        ] or [0]
        return union_all(
            self.level(height)
            .where("width = 1")
            .selectExpr("tree", f"{height} AS height", "digest")
            for height in heights
        )

    def with_proofs(self, leaves: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Add a ``proof`` column to level 0 rows: the path to their tree's root, followed by that root's own proof.

        ``root_proofs`` has rows ``(tree, height, proof, ...)``. Its extra columns are propagated to the leaves.
        """
        inherited_columns = root_proofs.drop("tree", "height").columns
        parent_dfs = []
        for height, level in reversed(list(enumerate(self.levels))):
            if level.n_roots or not parent_dfs:
                parent_dfs.append(
                    root_proofs.where(f"height = {height}").selectExpr(
                        "tree", "0L AS parent", *inherited_columns
                    )
                )
            parents = union_all(parent_dfs)
            nodes = (self.level(height) if height else leaves).withColumn(
                "parent", F.expr(f"index div {self.arity}")
            )
            if height:
                nodes = parents.join(
                    self._for_join(nodes, level.n_nodes), ["tree", "parent"]
                )
            else:
                nodes = nodes.join(parents.hint("merge"), ["tree", "parent"], "left")
            nodes = nodes.withColumn(
                "proof",
                F.expr("if(width > 1, array(struct(before, after)) || proof, proof)"),
            )
            parent_dfs = [
                nodes.selectExpr("tree", "index AS parent", *inherited_columns)
            ]
        return nodes

    def _with_siblings(self, nodes: DataFrame, n_nodes: int) -> DataFrame:
        """Add the ``before`` and ``after`` sibling digests to each node, using one self-join per sibling."""
        slot = f"index % {self.arity}"
        sibling_slots = range(self.arity - 1)
        level = nodes.coalesce(1) if self._is_small(n_nodes) else nodes
        for i in sibling_slots:
            sibling_index = (
                "index ^ 1"
                if self.arity == 2
                else f"index - {slot} + {i} + int({slot} <= {i})"
            )
            siblings = nodes.selectExpr(
                "tree", "index AS sibling", f"digest AS other_{i}"
            )
            level = level.withColumn("sibling", F.expr(sibling_index))
            level = level.join(
                self._for_join(siblings, n_nodes), ["tree", "sibling"], "left"
            )
        sibling_exprs = {
            side: " || ".join(
                f"coalesce(if({slot} {operator} {i}, other_{i}, NULL), X'')"
                for i in sibling_slots
            )
            for side, operator in (("before", ">"), ("after", "<="))
        }
        return level.select(*nodes.columns, *named(sibling_exprs))

    def _is_small(self, n_nodes: int) -> bool:
        return n_nodes * self.arity <= BROADCAST_DIGESTS

    def _for_join(self, nodes: DataFrame, n_nodes: int) -> DataFrame:
        return nodes.hint("broadcast" if self._is_small(n_nodes) else "merge")

    def _path(self, height: int) -> str:
        return self.folder.path(f"{self.name}-{height:02d}")


@dataclass(frozen=True)
class Manifest:
    """A stored Merkle manifest. Only ``root`` needs to be published; it is None for an empty dataset."""

    layout: TreeLayout
    root: str | None
    _rows: _MerkleForest
    _partitions: _MerkleForest

    @classmethod
    def build(
        cls, rows: DataFrame, folder: str, layout: TreeLayout = TreeLayout()
    ) -> Self:
        """Hash all rows in a single scan and write their manifest to a new folder.

        Only digests are shuffled, so long texts add only scan cost. Null and empty values hash differently, and
        columns outside the layout are ignored. Null partitions and ids sort first, and strings sort by their
        UTF-8 bytes. Rows that share an id, including exact duplicates, each get a leaf, ordered by digest.
        """
        outputs = Outputs(rows.sparkSession, folder)
        arity = layout.arity
        leaf_exprs = {
            "partition": quoted(layout.partition_column),
            "id": quoted(layout.id_column),
            "digest": layout.leaf,
        }
        # The serial number is a tiebreaker that lets duplicate rows spread across range partitions.
        leaves = checkpoint(
            rows.select(
                *named(leaf_exprs), F.monotonically_increasing_id().alias("serial")
            )
        )
        leaves, n_leaves = _with_global_position(leaves, leaves.columns)

        tree_aggs = {"tree": "min(position)", "width": "count(*)"}
        trees = Lookup.of(
            leaves.groupBy(F.col("partition").alias("name")).agg(*named(tree_aggs))
        )
        nodes = leaves.join(trees.for_join, F.expr("partition <=> name"))
        nodes = nodes.selectExpr(
            "tree", "position - tree AS index", "width", "digest", "id"
        )
        row_forest = _MerkleForest.grow(outputs, _ROWS, arity, nodes, n_leaves)

        subroots, n_trees = _with_global_position(
            row_forest.roots().join(trees.for_join, "tree"), ["tree"]
        )
        node_exprs = {
            "tree": "0L",
            "index": "position",
            "width": f"{n_trees}L",
            "digest": "digest",
        }
        metadata_exprs = {
            "subtree": "tree",
            "subtree_height": "height",
            "name": "name",
            "n_rows": "width",
        }
        partition_forest = _MerkleForest.grow(
            outputs,
            _PARTITIONS,
            arity,
            subroots.select(*named(node_exprs | metadata_exprs)),
            n_trees,
        )

        root = partition_forest.roots().first().digest.hex() if n_trees else None
        levels = {
            forest.name: forest.levels for forest in (row_forest, partition_forest)
        }
        outputs.write_document(
            _MANIFEST_FILE, {"root": root, "layout": asdict(layout), "levels": levels}
        )
        return cls(layout, root, row_forest, partition_forest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        outputs = Outputs(spark, folder)
        if not outputs.has(_MANIFEST_FILE):
            raise FileNotFoundError(
                f"{folder} holds no manifest that was written to its end"
            )
        metadata = outputs.read_document(_MANIFEST_FILE)
        layout = TreeLayout(**metadata["layout"])
        forests = (
            _MerkleForest(
                outputs,
                name,
                layout.arity,
                [Level(*counts) for counts in metadata["levels"][name]],
            )
            for name in (_ROWS, _PARTITIONS)
        )
        return cls(layout, metadata["root"], *forests)

    def subroots(self) -> DataFrame:
        """Return ``partition``, ``n_rows`` and ``subroot``, which identify the partitions that differ between versions."""
        return self._partitions.level(0).selectExpr(
            "name AS partition", "n_rows", "lower(hex(digest)) AS subroot"
        )

    def proofs(self) -> DataFrame:
        """Return the id, ``leaf``, ``subroot``, ``root`` and inclusion ``proof`` of each leaf.

        A proof has one ``(before, after)`` step per level. Hashing ``before || digest || after`` gives the parent.
        """
        return self._proven(self._rows.level(0))

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify each row independently by rehashing it and recomputing the root from the stored proof for its id.

        Returns one row per input row, with the ``proofs`` columns, ``folded_root`` and ``verified`` (whether it
        equals the root). If an id has several leaves, the matching one is used, falling back to the first. For an
        unknown id, ``verified`` is false and all other columns except the id and the root are null.
        """
        leaves = self._rows.level(0).selectExpr(
            "id AS leaf_id", "digest", f"struct({', '.join(_NODE_COLUMNS)}) AS place"
        )
        leaf_by_digest = leaves.groupBy("leaf_id", "digest").agg(
            F.min("place").alias("matching")
        )
        first_leaf_by_id = leaves.groupBy("leaf_id").agg(F.min("place").alias("first"))
        # AQE can split a skewed id only if the other side of the join is materialized.
        leaf_by_digest, first_leaf_by_id = (
            checkpoint(df).hint("merge") for df in (leaf_by_digest, first_leaf_by_id)
        )
        input_leaves = (
            rows.select(
                *named(
                    {"id": quoted(self.layout.id_column), "presented": self.layout.leaf}
                )
            )
            .join(
                leaf_by_digest, F.expr("id <=> leaf_id AND presented = digest"), "left"
            )
            .drop("leaf_id", "digest")
            .join(first_leaf_by_id, F.expr("id <=> leaf_id"), "left")
            .selectExpr("id", "presented", "coalesce(matching, first) AS place")
            .select("id", "presented", "place.*")
        )
        root_expr = "aggregate(proof, lower(hex(presented)), (own, step) -> sha2(step.before || own || step.after, 256))"
        recomputed = self._proven(input_leaves, "presented").withColumn(
            "folded_root", F.expr(root_expr)
        )
        return recomputed.drop("presented").withColumn(
            "verified", F.expr("coalesce(folded_root = root, false)")
        )

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the id and ``leaf`` of each manifest entry whose id is missing from ``rows``."""
        present_ids = rows.select(
            F.col(quoted(self.layout.id_column)).alias("present")
        ).distinct()
        missing_leaves = self._rows.level(0).join(
            present_ids, F.expr("id <=> present"), "left_anti"
        )
        return missing_leaves.select(
            *named({self.layout.id_column: "id", "leaf": "lower(hex(digest))"})
        )

    def changes_since(self, previous: Self) -> DataFrame:
        """Return the ids whose rows changed since a previous manifest, without reading either dataset.

        ``n_added`` and ``n_removed`` count an id's leaves that exist on only one side, including duplicates.
        ``change`` is ``added``, ``removed`` or, if both apply, ``changed``. Partitions with the same subroot on
        both sides are skipped, so their leaves are not shuffled.
        """
        if (self.layout.leaf, self.layout.id_column) != (
            previous.layout.leaf,
            previous.layout.id_column,
        ):
            raise ValueError(
                "only manifests of the same columns and id can be compared"
            )
        weighted_dfs = [
            self._leaves_unlike(previous, weight=1),
            previous._leaves_unlike(self, weight=-1),
        ]
        deltas = (
            union_all(weighted_dfs)
            .groupBy("id", "name", "digest")
            .agg(F.sum("weight").alias("net"))
            .where("net <> 0")
        )
        count_aggs = {
            "n_added": "sum(greatest(net, 0))",
            "n_removed": "sum(greatest(-net, 0))",
        }
        change_type = "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'changed' END"
        output_exprs = {self.layout.id_column: "id", "change": change_type}
        return (
            deltas.groupBy("id")
            .agg(*named(count_aggs))
            .select(*named(output_exprs), *count_aggs)
        )

    def _leaves_unlike(self, other: Self, weight: int) -> DataFrame:
        """Return ``(id, name, digest, weight)`` for leaves whose partition subroot is missing or differs in ``other``."""
        other_subroots = other._partitions.level(0).selectExpr(
            "name AS their_name", "digest AS their_subroot"
        )
        same_subroot = F.expr("name <=> their_name AND digest = their_subroot")
        changed_trees = (
            self._partitions.level(0)
            .join(other_subroots, same_subroot, "left_anti")
            .selectExpr("subtree AS tree", "name")
        )
        leaves = self._rows.level(0).join(Lookup.of(changed_trees).for_join, "tree")
        return leaves.selectExpr("id", "name", "digest", f"{weight} AS weight")

    def _proven(self, leaves: DataFrame, *kept: str) -> DataFrame:
        partition_forest = self._partitions
        root_proof = partition_forest.folder.spark.range(1, numPartitions=1).selectExpr(
            "id AS tree",
            f"{len(partition_forest.levels) - 1} AS height",
            "cast(array() AS array<struct<before: binary, after: binary>>) AS proof",
        )
        subroot_proofs = partition_forest.with_proofs(
            partition_forest.level(0), root_proof
        )
        subroot_proofs = subroot_proofs.selectExpr(
            "subtree AS tree", "subtree_height AS height", "proof", "digest AS subroot"
        )
        before, after = (
            f"lower(hex(step.{side})) AS {side}" for side in ("before", "after")
        )
        output_exprs = {
            self.layout.id_column: "id",
            "leaf": "lower(hex(digest))",
            "subroot": "lower(hex(subroot))",
            "root": f"string({literal(self.root)})",
            "proof": f"transform(proof, step -> struct({before}, {after}))",
        }
        return self._rows.with_proofs(leaves, checkpoint(subroot_proofs)).select(
            *named(output_exprs), *kept
        )


def _with_global_position(
    rows: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the sorted, checkpointed rows with a zero-based global ``position``, and the row count.

    The position is the row's index in its range partition plus that partition's offset, so only one count per task is collected.
    """
    position_columns = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id() % (1 << 33),
    }
    sorted_rows = checkpoint(rows.orderBy(*order).withColumns(position_columns))
    partition_sizes = dict(sorted_rows.groupBy("range").count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    position = F.expr(f"array({', '.join(map(str, offsets))})[range] + place")
    return (
        sorted_rows.withColumn("position", position).drop(*position_columns),
        offsets[-1],
    )
