"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import pytest

import corpus_pipeline
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.queries import read_table
from riskloom.sources.checkpoints import checkpoint
from tests.llm.support import apply_random_edits, generate_text, write_corpus
from tests.support import index_by_key, read_json

CLEAN, JUNK = range(30), range(30, 40)
SHORT, NULL, NEAR_COPY, LEAK, EXACT_COPY = range(40, 45)
FOOTER = "A line that many documents share"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = random.Random(16)
    bodies = [generate_text(rng, 150) for _ in CLEAN]
    benchmark_text = generate_text(rng, 30)
    texts = [f"{body}\n{FOOTER}" for body in bodies] + [
        generate_text(rng, 60).replace(" ", "### ") for _ in JUNK
    ]
    texts += [
        "too short",
        None,
        apply_random_edits(rng, bodies[3], 1),
        f"{generate_text(rng, 90)} {benchmark_text}",
        bodies[4],
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN)}
        for doc_id in range(0, 40, 2)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return (
        write_corpus(
            corpus_dir,
            texts,
            labels=labels,
            benchmark=[{"item_id": 1, "text": benchmark_text}],
        ),
        bodies,
    )


def test_stages_filter_in_sequence_and_resume_after_failure(
    spark, corpus, tmp_path, monkeypatch
):
    (corpus_dir, bodies), removed_ids = corpus, []
    docs = read_table(spark, corpus_dir, "documents").selectExpr(
        "*", "'mine' AS kept", "7 AS n_lines", "0 AS document"
    )
    input_dtypes = docs.dtypes
    before = index_by_key(docs, "doc_id")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, corpus_dir))
        after = index_by_key(docs, "doc_id")
        removed_ids.append(before.keys() - after.keys())
        assert docs.dtypes == input_dtypes and {
            (row["kept"], row["n_lines"]) for row in after.values()
        } == {("mine", 7)}
        before = after

    assert removed_ids == [{*JUNK, SHORT, NULL}, set(), {NEAR_COPY}, {LEAK}]
    assert [after[doc_id]["text"] for doc_id in (*CLEAN, EXACT_COPY)] == [
        f"{bodies[0]}\n{FOOTER}",
        *bodies[1:],
        "",
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in after.values())

    processor = PieceModel.load().processor()
    *upstream_stages, final_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*upstream_stages, (final_stage[0], lambda *args: 1 / 0)],
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, lambda *args: 1 / 0) for name, _ in upstream_stages), final_stage],
    )
    resumed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    report = read_json(tmp_path / "report.json")
    token_ids_by_doc = {row.doc_id: row.ids for row in resumed_df.collect()}
    assert (list(report["removed"].values()), report["emptied"]) == (
        [*map(len, removed_ids), 0],
        1,
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.filter_trainable_documents(resumed_df).collect()
    ) == list(CLEAN)
    assert token_ids_by_doc == {
        doc_id: processor.encode(row["text"], add_bos=True, add_eos=True)
        for doc_id, row in after.items()
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
