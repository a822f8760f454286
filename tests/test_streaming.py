"""Test stream restarts, source data corrections and the persisted sink table."""

import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from riskloom import DEFAULTS
from riskloom.jobs.label_refresh import label_snapshot_refresh
from riskloom.jobs.label_refresh_sql import REFRESHED_LABELS
from riskloom.operators.submission import SUBMISSION_SCHEMA
from riskloom.plans.intake_sql import INSTALLMENTS_LATEST
from riskloom.settings import Paths
from riskloom.sources.schemas import CONTRACTS
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    read_extract,
    collect_records,
    run_sql,
    write_extract,
    write_table,
)


def list_stored_files(folder):
    return set(folder.rglob("bucket=*/*.parquet"))


def read_contract_ids(files):
    return sorted(
        contract_id
        for path in files
        for contract_id in pq.ParquetFile(path).read()["id_contrato"].to_pylist()
    )


def test_refresh_removes_label_of_canceled_contract(spark, unruly_dir, tmp_path):
    settings = replace(DEFAULTS, paths=Paths(output_dir=str(tmp_path / "out")))
    tables = read_extract(unruly_dir)
    before = collect_records(label_snapshot_refresh(spark, unruly_dir, settings))
    canceled_id, reassigned_id = [
        row["id_contrato"] for row in before if row["change_type"] == "unchanged"
    ][:2]
    corrections = {
        canceled_id: {"status_contrato": "Canceled"},
        reassigned_id: {"id_cliente": 77},
    }
    contracts = [
        row | corrections.get(row["id_contrato"], {}) for row in tables[CONTRACTS]
    ]
    folder = write_extract(tmp_path / "data", **tables | {CONTRACTS: contracts})
    after = collect_records(label_snapshot_refresh(spark, folder, settings))
    assert len(after) == len(before) - 1
    assert_same_rows(after, run_sql(REFRESHED_LABELS, folder))
