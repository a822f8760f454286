"""Helpers for building small tables and comparing results."""

import json
import math
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.session import run_concurrently
from riskloom.settings import DEFAULTS
from riskloom.sources.schemas import CONTRACTS, SCHEMAS

parse_timestamp = datetime.fromisoformat


def new_session_with_conf(spark, conf):
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def run_queries_concurrently(spark, data_dir, *queries, settings=DEFAULTS):
    """Run the queries concurrently and return their collected rows, keyed by query name."""
    tasks = (
        partial(lambda query: collect_records(query(spark, data_dir, settings)), query)
        for query in queries
    )
    return {
        query.__name__: rows
        for query, rows in zip(queries, run_concurrently(spark, *tasks), strict=True)
    }


def pairwise_auc(p, y):
    """Compute the AUC by brute force over all pairs of a positive (bad) and a negative (good) row."""
    p, y = np.asarray(p), np.asarray(y)
    return (np.sign(p[y == 1, None] - p[None, y != 1]).mean() + 1) / 2


def read_score_groups(data_dir, *keys):
    """Read an extract's score log into one pandas DataFrame per group, keeping only scores in [0, 1]."""
    scores = pq.read_table(Path(data_dir) / "scored.parquet").to_pandas()
    return dict(list(scores[scores.p.between(0, 1)].groupby(list(keys))))


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_table(path, name, rows):
    """Write dictionaries to a table's Parquet file. Omitted columns are null; contract dates are stored as strings."""
    schema = to_arrow_schema(SCHEMAS[name])
    if name == CONTRACTS:
        schema = pa.schema(
            field.with_type(pa.string()) if field.type == pa.date32() else field
            for field in schema
        )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extract(data_dir, **tables):
    """Write a complete extract and return its path. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_extract(data_dir):
    return {
        name: pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def read_csv(output_dir):
    return pd.concat(
        pd.read_csv(part, float_precision="round_trip")
        for part in sorted(output_dir.glob("part-*"))
    )


def read_json_lines(output_dir):
    return [
        json.loads(line)
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def read_json(output_dir):
    [document] = read_json_lines(output_dir)
    return document


def collect_records(df):
    return [row.asDict() for row in df.collect()]


def index_by_key(rows, *keys):
    """Index the rows of a DataFrame or list by one or more columns, asserting that the key is unique."""
    records = rows if isinstance(rows, list) else collect_records(rows)
    records_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in records
    }
    assert len(records_by_key) == len(records), f"{keys} is not a key"
    return records_by_key


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns, types and values match, ignoring row order. Floats are compared with a relative tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_records(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)

    def sort_key(row):
        non_floats = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_floats, [value for value in row.values() if isinstance(value, float)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[column], float):
                matches = math.isclose(
                    actual_row[column], value, rel_tol=tolerance, abs_tol=1e-12
                )
            else:
                matches = actual_row[column] == value and type(
                    actual_row[column]
                ) is type(value)
            assert (
                matches
            ), f"{column}: {actual_row[column]!r} instead of {value!r} in {actual_row}"


def get_final_plan(df):
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
