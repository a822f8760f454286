"""Tests for the dataset manifest against pure-Python reference Merkle trees. All rows are synthetic."""

from dataclasses import replace
from functools import partial

import pytest

from riskloom.llm import merkle
from riskloom.llm.merkle import TreeLayout, Manifest
from riskloom.session import run_concurrently
from tests.llm.plain_trees import compute_root_from_proof, leaf_of, build_merkle_entries
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import create_df, new_session_with_conf

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"

# Partitions of 1 to 21 rows, including two whose keys sort differently in UTF-8 and UTF-16.
ROWS_PER_LANGUAGE = {"en": 21, None: 2, "": 1, "de": 4, "～": 3, "😀": 5}
LANGUAGES = [
    language for language, size in ROWS_PER_LANGUAGE.items() for _ in range(size)
]
ROWS = [
    (
        i * 37 % 101 - 20,
        [None, "", "-", "web"][i % 4],
        language,
        i % 5 or None,
        EDGE_CASE_TEXTS[i % 12],
    )
    for i, language in enumerate(LANGUAGES)
]
EDGE_CASE_ROWS = [
    *ROWS,
    ROWS[3],
    ROWS[3],
    (ROWS[3][0], "web", "en", 1, "ação " * 600_000),
    (None, None, None, None, None),
]


def normalize_entries(rows):
    return sorted(((*row[:4], list(map(tuple, row[4]))) for row in rows), key=repr)


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    conflicting_columns_df = create_df(spark, SCHEMA, EDGE_CASE_ROWS).selectExpr(
        "*", "1 AS id", "2 AS digest", "3 AS partition", "4 AS leaf"
    )
    Manifest.build(conflicting_columns_df.repartition(3), manifest_dir)
    return Manifest.load(spark, manifest_dir)


def test_proofs_match_reference_tree(manifest):
    expected = build_merkle_entries(EDGE_CASE_ROWS)
    assert normalize_entries(manifest.proofs().collect()) == normalize_entries(expected)
    assert {
        compute_root_from_proof(leaf, proof) for _, leaf, _, _, proof in expected
    } == {manifest.root}
    subroots = manifest.subroots().collect()
    assert {row.partition: row.n_rows for row in subroots} == ROWS_PER_LANGUAGE | {
        "en": 24,
        None: 3,
    }
    assert {row.subroot for row in subroots} == {entry[2] for entry in expected}


def test_proofs_match_reference_for_each_arity_with_shuffled_levels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merkle, "BROADCAST_DIGESTS", 12)
    session = new_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )

    def assert_matches_reference(arity):
        manifest = Manifest.build(
            create_df(session, SCHEMA, ROWS),
            str(tmp_path / str(arity)),
            TreeLayout(arity=arity),
        )
        assert normalize_entries(manifest.proofs().collect()) == normalize_entries(
            build_merkle_entries(ROWS, arity)
        )

    run_concurrently(
        session, *(partial(assert_matches_reference, arity) for arity in (2, 3, 5))
    )


def test_only_changed_and_unknown_rows_fail_verification(spark, manifest):
    changed_rows = [(*ROWS[0][:4], ""), (ROWS[8][0], ROWS[8][1], "de", *ROWS[8][3:])]
    unknown_row = (999, "web", "en", 1, "new")
    results = manifest.verify(
        create_df(spark, SCHEMA, [*EDGE_CASE_ROWS, *changed_rows, unknown_row])
    ).collect()
    failed_by_id = {row.doc_id: row for row in results if not row.verified}
    assert len(results) == len(EDGE_CASE_ROWS) + 3 and sum(
        row.verified for row in results
    ) == len(EDGE_CASE_ROWS)
    assert tuple(failed_by_id.pop(999)) == (
        999,
        None,
        None,
        manifest.root,
        None,
        None,
        False,
    )
    for row, original in zip(changed_rows, (ROWS[0], ROWS[8]), strict=True):
        assert failed_by_id[row[0]].leaf == leaf_of(original)
        assert failed_by_id[row[0]].folded_root == compute_root_from_proof(
            leaf_of(row), failed_by_id[row[0]].proof
        )


def test_reports_deleted_row_as_missing(spark, manifest):
    assert list(
        map(
            tuple,
            manifest.missing(create_df(spark, SCHEMA, EDGE_CASE_ROWS[1:])).collect(),
        )
    ) == [(-20, leaf_of(ROWS[0]))]


@pytest.mark.parametrize("rows", [[], ROWS[:1]])
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(
    spark, tmp_path, rows
):
    manifest = Manifest.build(create_df(spark, SCHEMA, rows), str(tmp_path))
    assert manifest.root == (leaf_of(rows[0]) if rows else None)
    [result] = manifest.verify(create_df(spark, SCHEMA, ROWS[:1])).collect()
    assert (result.proof, result.verified) == (([], True) if rows else (None, False))


def test_loading_incomplete_manifest_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Manifest.load(spark, str(tmp_path))


def test_diff_reports_added_changed_and_removed_rows(spark, manifest, tmp_path):
    edited_row = ROWS[0]
    moved_row = ROWS[21]
    deleted_row = ROWS[23]
    current_rows = [
        row
        for row in EDGE_CASE_ROWS[:-1]
        if row not in (edited_row, moved_row, deleted_row)
    ]
    current_rows += [
        (*edited_row[:4], "new text"),
        (*moved_row[:2], "pt", *moved_row[3:]),
        ROWS[3],
        (500, "web", "pt", 2, "oi"),
    ]
    current_manifest = Manifest.build(
        create_df(spark, SCHEMA, current_rows), str(tmp_path)
    )
    assert {
        row[0]: row[1:] for row in current_manifest.changes_since(manifest).collect()
    } == {
        edited_row[0]: ("changed", 1, 1),
        moved_row[0]: ("changed", 1, 1),
        deleted_row[0]: ("removed", 0, 1),
        None: ("removed", 0, 1),
        ROWS[3][0]: ("added", 1, 0),
        500: ("added", 1, 0),
    }
    assert {
        row.name for row in current_manifest._leaves_unlike(manifest, 1).collect()
    } == {"en", None, "pt"}
    assert manifest.changes_since(manifest).collect() == []


def test_diff_from_empty_manifest_adds_all_rows_and_rejects_column_mismatch(
    spark, manifest, tmp_path
):
    empty_manifest = Manifest.build(create_df(spark, SCHEMA, []), str(tmp_path))
    changes = manifest.changes_since(empty_manifest).collect()
    assert {row.change for row in changes} == {"added"} and sum(
        row.n_added for row in changes
    ) == len(EDGE_CASE_ROWS)
    with pytest.raises(ValueError, match="same columns"):
        manifest.changes_since(
            replace(empty_manifest, layout=TreeLayout(columns=("doc_id", "text")))
        )
