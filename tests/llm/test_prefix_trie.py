"""Tests for the burst trie against a tuple-based reference trie. All chat turns are synthetic."""

import random
from collections import Counter

import pytest

from riskloom.llm import prefix_trie as module
from riskloom.llm.prefix_trie import build_prefix_trie, with_last_turns
from tests.llm.plain_trees import build_trie_nodes
from tests.support import create_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURNS = [
    ("user", "hi"),
    ("assistant", "hi"),
    ("user", "olá 😀"),
    ("use", "rhi"),
    ("", ""),
]


def build_turn_rows(conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return rows


def collect_trie_nodes(spark, rows, **options):
    return sorted(
        map(
            tuple,
            build_prefix_trie(
                create_df(spark, SCHEMA, rows).repartition(3), **options
            ).collect(),
        )
    )


@pytest.fixture(scope="module")
def conversations():
    """Return short random conversations, many duplicates, and a long one with others branching off at every depth."""
    rng = random.Random(3)
    base_chat = rng.choices(TURNS, k=19)
    chats = [rng.choices(TURNS, k=rng.randint(1, 6)) for _ in range(150)] + [
        base_chat[:7]
    ] * 90
    chats += [
        base_chat[:depth] + rng.choices(TURNS, k=rng.randrange(12))
        for depth in range(1, 20)
    ] + [base_chat] * 5
    return dict(zip(rng.sample(range(-20_000, 20_000), len(chats)), chats, strict=True))


@pytest.mark.parametrize(
    "options", [{}, {"capacity": 1}, {"capacity": 20, "segment_turns": 6}]
)
def test_nodes_match_reference_trie_for_any_burst_threshold(
    spark, conversations, options
):
    assert collect_trie_nodes(
        spark, build_turn_rows(conversations), **options
    ) == build_trie_nodes(conversations)


def test_respects_container_capacity_and_splits_long_conversations(
    strained_spark, conversations, monkeypatch
):
    captured_dfs = []
    original_map_stream = module.map_stream
    monkeypatch.setattr(
        module,
        "map_stream",
        lambda rows, *args: captured_dfs.append(rows)
        or original_map_stream(rows, *args),
    )
    chats = conversations | {50_000: random.Random(1).choices(TURNS, k=700)}
    assert collect_trie_nodes(
        strained_spark, build_turn_rows(chats), capacity=10, segment_turns=64
    ) == build_trie_nodes(chats)
    suffixes = captured_dfs[0].collect()
    assert (
        max(Counter((row.head, row.depth, row.turns[0]) for row in suffixes).values())
        <= 10
    )
    assert max(len(row.turns) for row in suffixes) == 64


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "ação " * 600_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "user", long_text),
        (2, 6, "user", long_text),
    ]
    turns_df = create_df(spark, SCHEMA, [*rows, (None, 0, "user", "nobody's")])
    conversations_df = create_df(
        spark, "conv_id int", [(0,), (0,), (1,), (7,), (None,)]
    )
    trie_df = build_prefix_trie(
        turns_df.selectExpr("*", "1 AS depth", "2 AS length", "3 AS content"),
        conversations_df,
    )
    shared_prefix = [("", ""), ("user", long_text)]
    assert sorted(map(tuple, trie_df.collect())) == build_trie_nodes(
        {0: [], 1: shared_prefix, 2: [*shared_prefix, shared_prefix[1]], 7: []}
    )


def test_turn_order_ties_are_broken_by_content(spark):
    tied_rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in ((1, "abc"), (2, "cab"))
        for text in texts
    ]
    assert collect_trie_nodes(spark, tied_rows) == build_trie_nodes(
        dict.fromkeys((1, 2), [("user", text) for text in "abc"])
    )


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(spark):
    assert collect_trie_nodes(spark, []) == []
    assert collect_trie_nodes(
        spark, [], conversations=create_df(spark, "conv_id int", [(4,), (3,)])
    ) == build_trie_nodes({3: [], 4: []})


def test_nodes_with_last_turns_reconstruct_each_prefix_exactly_once(
    spark, conversations
):
    rows = [
        *build_turn_rows(conversations),
        (70_000, None, None, None),
        (70_000, 1, "user", None),
        (None, 0, "user", "hi"),
    ]
    turns_df = create_df(spark, SCHEMA, rows).selectExpr("*", "-1 AS depth")
    trie_df = build_prefix_trie(turns_df).selectExpr("*", "0 AS text")
    prefix_by_node = {}
    for node in sorted(
        with_last_turns(trie_df, turns_df).collect(), key=lambda node: node.depth
    ):
        parent_prefix = (
            prefix_by_node[node.parent_conv_id, node.depth - 1] if node.depth else ()
        )
        prefix_by_node[node.conv_id, node.depth] = (
            *parent_prefix,
            (node.role, node.text),
        )
    chats = [*conversations.values(), [("", ""), ("user", "")]]
    expected_prefixes = {
        ((None, None), *chat[:depth])
        for chat in chats
        for depth in range(len(chat) + 1)
    }
    assert Counter(prefix_by_node.values()) == Counter(expected_prefixes)
    assert (
        with_last_turns(trie_df.where("false"), turns_df.where("false")).collect() == []
    )
