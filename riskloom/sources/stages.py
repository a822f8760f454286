"""Persistent cache of job stage results, reused across runs while the inputs are unchanged."""

import hashlib
import logging
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.folders import list_data_files
from riskloom.sources.outputs import Outputs

log = logging.getLogger(__name__)

# Bump this to invalidate the cache whenever a stage's result or storage format changes for the same inputs.
STAGE_VERSION = 2

_MANIFEST = "stage.json"


class Saveable(Protocol):
    def save(self, outputs: Outputs) -> None: ...


def digest(*values: object) -> str:
    """Hash settings and upstream keys into a cache key. Each value's ``repr`` must include its full content."""
    return hashlib.sha256(repr((STAGE_VERSION, values)).encode()).hexdigest()


def compute_fingerprint(
    spark: SparkSession, table_paths: Iterable[str], *values: object
) -> str:
    """Return a ``digest`` of ``values`` and the path, size and modification time of every file in the tables."""
    files_df = reduce(
        lambda acc, df: acc.union(df),
        (list_data_files(spark, path) for path in table_paths),
    )
    [summary] = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(uri, size, modified))"
    ).collect()
    return digest(*summary, *values)


def load_or_build_stage[T](
    outputs: Outputs,
    key: str,
    build: Callable[[Outputs], T],
    load: Callable[[Outputs], T],
) -> T:
    """Load the cached result if a build completed under ``key``; otherwise call ``build`` to write and return it.

    The manifest is invalidated before a rebuild and written afterwards, so an interrupted build is never reused.
    """
    if outputs.has(_MANIFEST):
        if outputs.read_document(_MANIFEST)["key"] == key:
            log.info(
                "reusing %s, whose inputs and settings have not changed", outputs.folder
            )
            return load(outputs)
        outputs.write_document(_MANIFEST, {"key": None})
    result = build(outputs)
    outputs.write_document(_MANIFEST, {"key": key})
    return result


def load_or_fit_model[T: Saveable](
    outputs: Outputs, key: str, fit: Callable[[], T], load: Callable[[Outputs], T]
) -> T:
    """Load a cached model, or fit and save it. See ``load_or_build_stage``."""

    def fit_and_save(_: Outputs) -> T:
        model = fit()
        model.save(outputs)
        return model

    return load_or_build_stage(outputs, key, fit_and_save, load)


def load_or_compute_table(
    outputs: Outputs, key: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a cached table, computing and writing it first on a cache miss. See ``load_or_build_stage``."""
    load_or_build_stage(
        outputs, key, lambda _: outputs.write_table("rows", compute()), lambda _: None
    )
    return outputs.read_table("rows")
