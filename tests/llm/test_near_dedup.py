import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import near_dedup
from riskloom.llm.chosen_path import ForestConfig, descend, compute_minhash_tokens
from riskloom.llm.components import connected_components
from riskloom.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from tests.llm.support import (
    collect_column,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import create_df


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def brute_force_clusters(texts):
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)), strict=False))
        for text in texts
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j])
    ]
    return reference_connected_components(len(texts), edges)


def test_groups_pair_at_similarity_threshold_but_not_below(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(size + 4))
        for prefix, size in zip("aabb", (100, 80, 100, 79))
    ]
    assert collect_column(
        near_duplicate_groups(documents(spark, texts)), "component_id"
    ) == [0, 0, 2, 3]


@pytest.mark.parametrize(
    "forest", [ForestConfig(leaf_size=4), ForestConfig(leaf_size=4, broadcast_nodes=0)]
)
def test_large_group_split_across_blocks_matches_brute_force(spark, forest):
    rng = random.Random(8)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    texts = [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:40]] + [
        f"{boilerplate} {generate_text(rng, 25)}" for _ in range(100)
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    groups_df = near_duplicate_groups(
        documents(spark, texts), forest=forest, block_documents=20
    )
    assert (
        collect_column(groups_df, "component_id") == expected
        and 110 < len(set(expected)) < 200
    )


def test_finds_near_duplicates_in_templated_pages_with_linear_cost(spark, monkeypatch):
    comparison_counts = []
    original_map_groups = near_dedup.map_groups

    def map_groups_spy(rows, key, order, kernel, fields):
        if "root" in fields:
            comparison_counts[-1] += sum(
                group["count"] ** 2 for group in rows.groupBy(key).count().collect()
            )
        return original_map_groups(rows, key, order, kernel, fields)

    monkeypatch.setattr(near_dedup, "map_groups", map_groups_spy)
    rng = random.Random(9)
    template = generate_text(rng, 160)
    for size in (2_000, 4_000):
        texts = [f"{template} {generate_text(rng, 40)}" for _ in range(size)]
        docs = documents(
            spark, texts + [apply_random_edits(rng, text, 1) for text in texts[:20]]
        )
        comparison_counts.append(0)
        groups_df = near_duplicate_groups(
            docs, SimilarityConfig(3, 0.85), block_documents=100
        )
        assert collect_column(groups_df, "component_id") == [*range(size), *range(20)]
    assert comparison_counts[1] < 3 * comparison_counts[0]


def test_heavily_duplicated_row_is_compared_once(spark):
    text = generate_text(random.Random(10), 200)
    docs = create_df(
        spark,
        "doc_id bigint, text string",
        [(1, text)] * 30_000 + [(2, f"{text} more")],
    )
    assert near_duplicate_groups(docs).groupBy("component_id").count().collect() == [
        (1, 30_001)
    ]


@pytest.mark.parametrize(
    ("recall", "shared", "slack"),
    [(0.6, 80, 0.03), (0.95, 80, 0.03), (ForestConfig.recall, 85, 0.002)],
)
def test_forest_meets_target_recall_at_similarity_threshold(recall, shared, slack):
    sizes = (50, 40) if shared == 80 else (100, shared)
    texts = [
        " ".join(f"{pair_id}w{i}" for i in range(size))
        for pair_id in range(1000)
        for size in sizes
    ]
    tokens = compute_minhash_tokens(
        *SimilarityConfig(shingle_words=1).sets(pa.array(texts))
    )
    forest = ForestConfig(recall)
    rows, roots = np.divmod(
        np.arange(len(texts) * forest.n_trees(shared / 100)),
        forest.n_trees(shared / 100),
    )
    rows, nodes = descend(
        tokens, rows, roots.astype(np.uint64), shared / 100, forest.max_depth
    )
    has_collision = np.isin(nodes[rows % 2 == 0], nodes[rows % 2 == 1])
    assert len(set(rows[rows % 2 == 0][has_collision])) / 1000 >= recall - slack


def test_connected_components_on_long_chains_and_stars(spark):
    ids = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(ids[:99], ids[1:100], strict=True),
        *((ids[100], neighbor) for neighbor in ids[101:]),
        (5, 5),
    ]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges * 2)
    )
    assert collect_column(
        components_df, "component_id"
    ) == reference_connected_components(300, edges)
