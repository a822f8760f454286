"""Test that operations on wide tables run column-wise and return exact results."""

import math

import numpy as np
import pytest

from riskloom.models.encoding import profile_numeric_columns
from riskloom.operators import quantiles


@pytest.mark.parametrize("accuracy", [3, quantiles.SKETCH_ACCURACY])
def test_medians_are_exact_when_sketch_input_is_sampled(spark, monkeypatch, accuracy):
    columns = {
        "spread": "sin(id) * id",
        "rising": "double(id)",
        "sparse": "if(id % 50 = 0, cos(id), NULL)",
        "tied": "double(id % 3)",
        "single": "if(id = 9, 4D, NULL)",
    }
    df = spark.range(70_000, numPartitions=3).selectExpr(
        *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    samples = []
    original_sampler = quantiles.thinned_cells
    monkeypatch.setattr(
        quantiles,
        "thinned_cells",
        lambda *args: samples.append(original_sampler(*args)) or samples[-1],
    )
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    profile_df = profile_numeric_columns(
        df.selectExpr("*", "double(NULL) AS empty"), [*columns, "empty"]
    )
    pandas_df = df.toPandas()
    assert {
        row.feature: row.fill_value for row in profile_df.collect()
    } == pytest.approx(dict(pandas_df.median()), rel=1e-12)
    assert samples[0].count() < pandas_df.count().sum() / 10
