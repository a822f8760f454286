from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from riskloom.sources.extract import Extract
from riskloom.sources.folders import ensure_shared_folder
from riskloom.sources.outputs import Outputs
from tests.support import assert_same_rows, parse_timestamp, create_df, collect_records


def test_views_expose_typed_tables(spark, unruly_dir):
    session = spark.newSession()
    Extract(session, unruly_dir).create_views()
    assert session.sql(
        "SELECT count_if(isnan(renda_anual)), count(*) FROM base_cadastral"
    ).first() == (0, 52)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "",
        None,
        " padded ",
        'a "quote"',
        '"',
        "a;b",
        "two\nlines",
        "dos\r\nlines",
        "back\\",
        "#hash",
        "ação 😀",
    ]
    df = create_df(
        spark,
        "text string, p double",
        [(text, p) for text in texts for p in (0.1 + 0.2, 5e-324, None)],
    )
    outputs = Outputs(spark, str(tmp_path))
    outputs.write_csv("table.csv", df, sep=";")
    assert_same_rows(
        outputs.read_csv("table.csv", df.schema, sep=";", line_breaks=True),
        df,
        tolerance=0,
    )


def test_rerun_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    outputs = Outputs(spark, str(tmp_path))
    outputs.write_document(
        "other.json", {"day": date(2024, 1, 1), "nested": {"auc": None}}
    )
    for num_rows in (5, 1):
        outputs.write_csv("table.csv", spark.range(num_rows))
    assert collect_records(outputs.read_csv("table.csv", "id bigint")) == [{"id": 0}]
    assert outputs.read_document("other.json") == {
        "day": "2024-01-01",
        "nested": {"auc": None},
    }
    assert (tmp_path / "notes.txt").read_text() == "kept"


@pytest.mark.parametrize("name", ["", ".", "..", "../up", "a/b", "*"])
def test_output_path_rejects_unsafe_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Outputs(spark, str(tmp_path)).path(name)


def make_fake_session(master, conf, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert [ensure_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(make_fake_session(master, {}, []))
