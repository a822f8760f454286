"""Near-duplicate clustering using a chosen-path set similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are routed down independent chosen-path trees, where only oversized nodes are split further.
3. Leaves are grouped by a pivot document, so a text is shuffled once for all leaves it shares with that
   pivot. Each group is compared pairwise on full shingle sets, and only spanning edges are emitted.
4. A group too large for one task is split into blocks, with the pivot replicated to each. Members that match
   the pivot are connected through it, so a large group of near duplicates takes linear work. If the unmatched
   members fit in a few blocks, those are compared with every other block.
5. Otherwise, as with pages generated from one template, the group is split by prefix filtering: each member
   selects its smallest non-template shingles, and members that share one form a new group. Two members that share
   none can match only if they consist almost entirely of the template, so only those are compared block by block.

Steps 4 and 5 do not reduce recall.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import named
from riskloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    segment_unique,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from riskloom.llm.batches import (
    Columns,
    flat_map_batches,
    id_and_text_columns,
    map_groups,
)
from riskloom.llm.chosen_path import (
    N_TOKENS,
    ForestConfig,
    find_leaf_members,
    compute_minhash_tokens,
)
from riskloom.llm.components import connected_components
from riskloom.llm.tables import materialize_for_skew_join, without
from riskloom.llm.words import Words
from riskloom.operators.tables import Lookup, union_all
from riskloom.sources.checkpoints import checkpoint, checkpoint_with_metrics

BLOCK_DOCUMENTS = 500
BLOCK_SHINGLES = 500_000

# Splitting a group shuffles each text about twice and runs many small jobs, so it pays off only above this many probe blocks.
MAX_PROBE_BLOCKS = 3

# A group's template is the set of shingles shared by at least two of PANEL_SIZE sampled members. Groups are split
# at most MAX_BRANCHINGS times; any that are still oversized are compared block by block.
PANEL_SIZE = 8
MAX_BRANCHINGS = 8

_OWN_BLOCK = "pmod(xxhash64(doc_id), blocks)"
_EVERY_BLOCK = "sequence(0L, blocks - 1)"
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-grams have a Jaccard similarity of at least ``similarity``."""

    shingle_words: int = 5
    similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "a shingle has at least one word, and the similarity lies in (0, 1]"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text as a flat array, and the per-text offsets."""
        words = Words.split(pc.ascii_lower(texts))
        sizes = np.maximum(words.ngram_counts(self.shingle_words), words.counts > 0)
        shingles = words.ngrams(self.shingle_words)[
            concat_ranges(words.bounds[:-1], sizes)
        ]
        offsets = sizes_to_offsets(sizes)
        short_rows = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        counts = words.counts[short_rows]
        positional_hashes = mix64(
            words.hashes[concat_ranges(words.bounds[short_rows], counts)]
            + concat_ranges(0, counts).view(np.uint64)
        )
        shingles[offsets[short_rows]] = segment_sums(
            positional_hashes, sizes_to_offsets(counts), np.uint64
        )
        return segment_unique(shingles, offsets)

    def linked(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the adjacency matrix of sets that meet the similarity threshold, using exact intersection sizes."""
        sizes = np.diff(offsets)
        _, columns, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[columns] > 1
        rows = offsets_to_parent_indices(offsets)[is_shared]
        columns = np.cumsum(doc_freqs > 1)[columns[is_shared]] - 1
        n_columns = np.count_nonzero(doc_freqs > 1)
        chunk_width = max(_MATRIX_CELLS // len(sizes), 1)
        intersections = np.zeros((len(sizes), len(sizes)), np.int64)
        for start in range(0, n_columns, chunk_width):
            in_chunk = (columns >= start) & (columns < start + chunk_width)
            incidence = np.zeros(
                (len(sizes), min(chunk_width, n_columns - start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        threshold = Fraction(self.similarity).limit_denominator(10_000)
        return threshold.denominator * intersections >= threshold.numerator * (
            sizes[:, None] + sizes - intersections
        )


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept`` per row.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle uses its
    whole word sequence as its only shingle. Every match is verified on the full shingle sets.

    A null, empty or blank text has an empty set and matches nothing. A row with a null ``doc_id`` also matches
    nothing and is kept with a null component. Duplicate rows each get the same result. Other columns are
    ignored, and empty input gives empty output. Each text is shingled in full by a single task, in time and
    memory linear in its length.
    """
    texts = docs.select(*id_and_text_columns())
    sketches = _compute_sketches(texts, likeness)
    load_expr = f"greatest(n_shingles, {BLOCK_SHINGLES // block_documents}) AS load"
    representatives = sketches.where("is_first AND n_shingles > 0").selectExpr(
        "doc_id", "tokens", load_expr
    )
    members = checkpoint(
        find_leaf_members(representatives, likeness.similarity, forest)
    )
    candidates = Lookup.of(members.select("doc_id").distinct()).for_join
    edges = _links(
        members,
        checkpoint(texts.join(candidates, "doc_id", "left_semi").distinct()),
        likeness,
    )
    components = connected_components(edges).withColumnRenamed(
        "doc_id", "representative"
    )
    return (
        sketches.join(components, "representative", "left")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, representative) AS component_id",
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` marks as ``kept``, with all their columns."""
    return without(
        docs, near_duplicate_groups(docs, likeness, forest).where("NOT kept")
    )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return checkpointed MinHash sketches ``(doc_id, n_shingles, tokens, representative, is_first)``.

    ``representative`` is the minimum id with the same shingle set. ``is_first`` flags exactly one of its rows, even if duplicated.
    """

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = likeness.sets(batch["text"])
        tokens = compute_minhash_tokens(shingles, offsets).view(np.int16)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "high": segment_sums(shingles, offsets, np.uint64).view(np.int64),
            "low": segment_sums(mix64(shingles), offsets, np.uint64).view(np.int64),
            "tokens": to_list_array(tokens.ravel(), N_TOKENS * np.arange(len(offsets))),
        }

    schema = "doc_id long, n_shingles long, high long, low long, tokens array<short>"
    sketches = checkpoint(
        flat_map_batches(texts, sketch_batch, schema).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    by_fingerprint = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "high", "low"
    )
    dedup_aggs = {
        "first_id": "min(doc_id)",
        "first_serial": "min_by(serial, doc_id)",
        "copies": "count(*)",
    }
    return checkpoint(
        sketches.join(
            materialize_for_skew_join(
                by_fingerprint.agg(*named(dedup_aggs)).where("copies > 1")
            ),
            ["high", "low"],
            "left",
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "tokens",
            "if(first_id < doc_id, first_id, doc_id) AS representative",
            "coalesce(serial = first_serial, doc_id IS NOT NULL) AS is_first",
        )
    )


def _links(
    members: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    remaining_splits: int = MAX_BRANCHINGS,
) -> DataFrame:
    """Return verified edges that span the connected components within each pivot's group."""

    def compare_cells(cells: DataFrame) -> DataFrame:
        rows = cells.select(
            F.xxhash64("pivot", "block", "part").alias("cell"), "pivot", "doc_id"
        ).join(texts, "doc_id")
        sort_keys = [F.expr("doc_id <> pivot"), "doc_id"]
        schema = "pivot long, doc_id long, root long"
        return map_groups(
            rows,
            "cell",
            sort_keys,
            lambda batch: _link_cell_components(likeness, batch),
            schema,
        )

    large_groups, metrics = checkpoint_with_metrics(
        _count_blocks_per_pivot(members, "blocks").where("blocks > 1")
    )
    members = checkpoint(
        members.join(large_groups, "pivot", "left").fillna({"blocks": 1})
    )
    block_expr = (
        f"explode(if(doc_id = pivot, {_EVERY_BLOCK}, array({_OWN_BLOCK}))) AS block"
    )
    edge_dfs = [
        compare_cells(members.selectExpr("pivot", "doc_id", block_expr, "0L AS part"))
    ]
    if metrics["n"] == 0:
        return edge_dfs[0].select("doc_id", "root")

    edge_dfs, targets = [checkpoint(edge_dfs[0])], members.where(
        "blocks > 1 AND doc_id <> pivot"
    )
    probes = checkpoint(
        targets.join(
            edge_dfs[0].where("root = pivot"), ["pivot", "doc_id"], "left_anti"
        )
    )
    probe_block_counts, metrics = checkpoint_with_metrics(
        _count_blocks_per_pivot(probes, "parts"),
        crowded=f"count_if(parts > {MAX_PROBE_BLOCKS})",
    )
    if metrics["crowded"] and remaining_splits:
        oversized_groups = members.join(
            probe_block_counts.where(f"parts > {MAX_PROBE_BLOCKS}"),
            "pivot",
            "left_semi",
        )
        subgroups, excess = _group_by_shared_shingle(oversized_groups, texts, likeness)
        if not subgroups.isEmpty():
            edge_dfs.append(_links(subgroups, texts, likeness, remaining_splits - 1))
        targets, probes = _filter_template_candidates(
            targets, probes, excess
        ), _filter_template_candidates(probes, targets, excess)
        targets = targets.drop("blocks").join(
            checkpoint(_count_blocks_per_pivot(targets, "blocks")), "pivot"
        )
        probe_block_counts = checkpoint(_count_blocks_per_pivot(probes, "parts"))
        probes = probes.drop("blocks").join(
            checkpoint(targets.select("pivot", "blocks").distinct()), "pivot"
        )
    probes = probes.join(probe_block_counts, "pivot").selectExpr(
        "pivot",
        "doc_id",
        f"explode({_EVERY_BLOCK}) AS block",
        "pmod(xxhash64(doc_id), parts) AS part",
    )
    targets = targets.join(probe_block_counts, "pivot").selectExpr(
        "pivot",
        "doc_id",
        f"{_OWN_BLOCK} AS block",
        "explode(sequence(0L, parts - 1)) AS part",
    )
    return union_all(
        df.select("doc_id", "root")
        for df in [*edge_dfs, compare_cells(probes.unionByName(targets))]
    )


def _count_blocks_per_pivot(members: DataFrame, name: str) -> DataFrame:
    return members.groupBy("pivot").agg(
        F.expr(f"least(count(*), ceil(sum(load) / {BLOCK_SHINGLES})) AS {name}")
    )


def _group_by_shared_shingle(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the subgroups that share a prefix shingle, and each member's ``excess`` for a template-only match."""
    in_sample = f"row_number() OVER (PARTITION BY pivot ORDER BY xxhash64(doc_id, pivot)) <= {PANEL_SIZE}"
    sample = (
        members.where(f"{_OWN_BLOCK} = 0")
        .selectExpr("*", f"{in_sample} AS in_panel")
        .where("in_panel")
    )
    cells = union_all(
        [
            sample.selectExpr("*", f"explode({_EVERY_BLOCK}) AS block"),
            members.selectExpr("*", "false AS in_panel", f"{_OWN_BLOCK} AS block"),
        ]
    )
    rows = cells.withColumn("cell", F.xxhash64("pivot", "block")).join(texts, "doc_id")
    schema = "pivot long, doc_id long, load long, token long, excess double"
    selected_tokens = checkpoint(
        map_groups(
            rows, "cell", [], lambda batch: _select_tokens(likeness, batch), schema
        )
    )

    prefix_tokens = selected_tokens.where("token IS NOT NULL")
    token_aggs = {"size": "count(*)", "first_id": "min(doc_id)", "least": "min(excess)"}
    shared_tokens = (
        prefix_tokens.groupBy("pivot", "token")
        .agg(*named(token_aggs))
        .where("size > 1 AND least <= 0")
    )
    subgroups = prefix_tokens.join(
        materialize_for_skew_join(shared_tokens), ["pivot", "token"]
    ).where("excess + least <= 0")
    subgroups = subgroups.selectExpr("first_id AS pivot", "doc_id", "load").distinct()
    excess = (
        selected_tokens.where("token IS NULL")
        .groupBy("pivot", "doc_id")
        .agg(F.min("excess").alias("excess"))
    )
    return checkpoint(subgroups), checkpoint(excess)


def _select_tokens(likeness: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    """Emit each member's prefix of non-template shingles, plus a null ``token`` that represents its cell's template.

    Every shingle before the first one that two documents share is in their symmetric difference, which for matching
    sets is at most a fixed fraction of their combined size. ``excess`` is a token's rank minus that fraction of the
    document's size, so a matching pair's ``excess`` values at their first shared token sum to at most 0.
    """
    shingles, offsets = likeness.sets(batch["text"])
    in_sample, rows = np.asarray(batch["in_panel"]), offsets_to_parent_indices(offsets)
    is_eligible = ~in_sample[rows]
    for start, end in pairwise(offsets[find_run_offsets(batch["cell"].to_numpy())]):
        cell_shingles = shingles[start:end]
        sample_shingles, doc_freqs = np.unique(
            cell_shingles[~is_eligible[start:end]], return_counts=True
        )
        is_eligible[start:end] &= ~np.isin(
            cell_shingles, sample_shingles[doc_freqs > 1]
        )
    n_eligible = np.bincount(rows[is_eligible], minlength=batch.num_rows)
    sizes = np.diff(offsets)
    # Add an epsilon so that rounding never excludes a pair exactly at the threshold.
    max_unshared = (1 - likeness.similarity) * sizes + 1e-6
    slack = max_unshared / (1 + likeness.similarity)

    rows, ranks, member_rows = (
        rows[is_eligible],
        concat_ranges(0, n_eligible),
        np.flatnonzero(~in_sample),
    )
    in_prefix = ranks <= max_unshared[rows]
    tokens = pa.concat_arrays(
        [
            pa.array(shingles[is_eligible][in_prefix].view(np.int64)),
            pa.nulls(len(member_rows), pa.int64()),
        ]
    )
    rows, ranks = np.append(rows[in_prefix], member_rows), np.append(
        ranks[in_prefix], n_eligible[member_rows]
    )
    member_columns = {
        name: batch[name].take(rows) for name in ("pivot", "doc_id", "load")
    }
    return {**member_columns, "token": tokens, "excess": ranks - slack[rows]}


def _filter_template_candidates(
    members: DataFrame, others: DataFrame, excess: DataFrame
) -> DataFrame:
    """Keep members that could match one of ``others`` on the template alone. Groups that were not split are kept in full."""
    min_excess = (
        others.join(excess, ["pivot", "doc_id"])
        .groupBy("pivot")
        .agg(F.min("excess").alias("least"))
    )
    excluded = excess.join(materialize_for_skew_join(min_excess), "pivot").where(
        "excess + least > 0"
    )
    return checkpoint(members.join(excluded, ["pivot", "doc_id"], "left_anti"))


def _link_cell_components(likeness: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    """Compare all pairs within each cell, and link each document to the first row of its connected component."""
    shingles, offsets = likeness.sets(batch["text"])
    roots = np.arange(batch.num_rows)
    for start, end in pairwise(find_run_offsets(batch["cell"].to_numpy())):
        adjacency = likeness.linked(
            shingles[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        roots[start:end] = start + _label_components(adjacency)
    non_root_rows = np.flatnonzero(roots != np.arange(batch.num_rows))
    doc_ids = batch["doc_id"].to_numpy()
    return {
        "pivot": batch["pivot"].take(non_root_rows),
        "doc_id": doc_ids[non_root_rows],
        "root": doc_ids[roots[non_root_rows]],
    }


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
