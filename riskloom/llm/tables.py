"""Helpers for joining results and aggregates back to their source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.operators.tables import Lookup
from riskloom.sources.checkpoints import checkpoint


def materialize_for_skew_join(aggregates: DataFrame) -> DataFrame:
    """Prepare an aggregate whose size grows with the input for a join on a skewed key.

    The checkpoint is needed because adaptive query execution cannot split a join directly on an aggregation.
    The merge hint prevents a broadcast, because Spark cannot estimate a kernel's output row count.
    """
    return checkpoint(aggregates).hint("merge")


def join_results_as_struct(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``results`` on ``doc_id`` as a struct column, which is null for unmatched documents.

    Returns the joined DataFrame and the struct column's name, chosen to avoid collisions with existing columns.
    """
    result_col = "findings"
    while result_col in map(str.lower, docs.columns):
        result_col += "_"
    result_structs = results.select(
        "doc_id", F.struct(*results.drop("doc_id").columns).alias(result_col)
    )
    return (
        docs.join(result_structs, "doc_id", "left").select(
            *map(quoted, docs.columns), result_col
        ),
        result_col,
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join ``docs`` with ``excluded`` on ``doc_id``. No text is shuffled if the ids are small enough to broadcast."""
    ids = Lookup.of(excluded.select("doc_id")).for_join
    return docs.join(ids, "doc_id", "left_anti").select(*map(quoted, docs.columns))
