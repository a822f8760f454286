"""Isotonic calibration: fit the optimal non-decreasing mapping of a score for any number of groups at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.as_of import as_of_join
from riskloom.operators.kernels import pool_adjacent
from riskloom.operators.metrics import count_classes_by_score
from riskloom.operators.running import running_max
from riskloom.operators.search import SortedList
from riskloom.operators.slices import SLICE_COLUMN, slice_skewed_groups
from riskloom.operators.tables import Lookup

# Up to this many steps are inlined in the query; larger mappings use an as-of join, which requires a shuffle.
MAX_INLINE_STEPS = 20_000

# Number of adjacent slices pooled together at each merge level.
MERGED_SLICES = 128

STEP_FIELDS = ("start", "low", "from_rate", "rate")


def fit_isotonic(scored: DataFrame, keys: Sequence[str]) -> Lookup:
    """Fit each group's mapping as steps that interpolate from ``from_rate`` at ``start`` to ``rate`` at ``low``.

    Adjacent violators can be pooled in any order, so each slice is first pooled independently. The resulting blocks
    have strictly increasing bad rates, are far fewer than the rows, and are merged with adjacent slices level by level.
    """
    points = count_classes_by_score(scored, keys).selectExpr(
        *keys, "p AS low", "p AS high", "bads", "bads + goods AS n"
    )
    schema = "low double, high double, bads bigint, n bigint"
    sliced = slice_skewed_groups(points, keys, ["low"])
    blocks = sliced.apply(pool_adjacent, ["low"], schema)
    last_slice = sliced.n_cuts
    while last_slice:
        merged = sliced._replace(
            rows=blocks.withColumn(
                SLICE_COLUMN, F.expr(f"{SLICE_COLUMN} div {MERGED_SLICES}")
            )
        )
        blocks = merged.apply(pool_adjacent, ["low"], schema)
        last_slice = last_slice // MERGED_SLICES
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY low)"
    steps = blocks.selectExpr(
        *keys,
        f"lag(high, 1, -1D) {window} AS start",
        "low",
        f"coalesce(lag(bads / n) {window}, bads / n) AS from_rate",
        "bads / n AS rate",
    )
    return Lookup.of(steps)


def apply_isotonic(scored: DataFrame, steps: Lookup, keys: Sequence[str]) -> DataFrame:
    """Add ``p_calibrated``, dropping rows whose group has no mapping."""
    fraction = "(p - step.start) / (step.low - step.start)"
    interpolated = (
        f"least(step.from_rate + (step.rate - step.from_rate) * {fraction}, step.rate)"
    )
    return _with_step(scored, steps, keys).selectExpr(
        *scored.columns, f"if(p >= step.low, step.rate, {interpolated}) AS p_calibrated"
    )


def _with_step(scored: DataFrame, steps: Lookup, keys: Sequence[str]) -> DataFrame:
    """Add ``step``, the group's last step that starts below ``p``."""
    if steps.found["n"] > MAX_INLINE_STEPS:
        events = steps.rows.selectExpr(
            *keys, "start AS p", f"struct({', '.join(STEP_FIELDS)}) AS candidate"
        )
        return as_of_join(
            scored, events, keys, "p", {"step": running_max("candidate")}
        ).where("step IS NOT NULL")

    sorted_steps = SortedList.of(steps.rows.select(*keys, *STEP_FIELDS))
    probe = F.struct(
        *keys,
        F.col("p").alias("start"),
        *(F.expr(f"double(NULL) AS {name}") for name in STEP_FIELDS[1:]),
    )
    same_group = " AND ".join(
        ["step IS NOT NULL", *(f"step.{key} = {key}" for key in keys)]
    )
    ranked = sorted_steps.with_rank(scored, probe, "_rank")
    return ranked.withColumn(
        "step", F.get(sorted_steps.constant(), F.col("_rank") - 1)
    ).where(same_group)
