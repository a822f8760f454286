"""Test that tree training reads a materialized training table without copying or shuffling it."""

from riskloom.models import growth
from riskloom.models.default_model import build_training_matrix
from riskloom.models.encoding import Encoder, NumericInput
from riskloom.operators.labels import PRIMARY_LABEL, SECONDARY_LABEL
from riskloom.settings import Boosting


def test_matrix_is_not_rematerialized_and_yields_same_trees_as_sorted_copy(spark):
    training_df = spark.range(0, 1200, 1, 3).selectExpr(
        "id AS id_contrato",
        "array('train', 'train', 'val', 'test')[id % 4] AS split",
        "'Cash loans' AS tipo_contrato",
        f"int(id % 7 + id % 11 > 11) AS {PRIMARY_LABEL}",
        f"0 AS {SECONDARY_LABEL}",
        "id % 7 AS few",
        "id % 11 AS more",
    )
    encoder = Encoder(
        [NumericInput(name, 0.0, 0.0, 1.0) for name in ("few", "more")],
        [],
        spark.range(0),
    )
    matrix = build_training_matrix(training_df, encoder)
    boosting = Boosting(max_rounds=4, max_depth=2, min_rows_per_leaf=20)
    plan = matrix.rows._jdf.queryExecution().executedPlan().toString()
    assert (
        "Range" in plan
        and "Exchange" not in plan
        and (matrix.n, matrix.n_val) == (600, 300)
    )
    assert list(growth.grow(matrix, boosting)) == list(
        growth.grow(matrix.laid_out(), boosting)
    )
