"""Read and write job outputs, such as CSV tables and JSON documents, in an output folder."""

import json
import logging
import re
from collections.abc import Mapping
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.settings import Settings
from riskloom.sources.folders import (
    join_path,
    is_write_complete,
    generate_folder_path,
    read_small_text,
)

log = logging.getLogger(__name__)

_OUTPUT_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

# A non-empty nullValue makes the CSV reader distinguish an empty field (null) from "" (empty string).
_NULL_SENTINEL = "\uffff"


def validate_output_name(name: str) -> None:
    """Reject names that could resolve to anything other than a direct subfolder."""
    if not _OUTPUT_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"an output name may hold only letters, digits, '_', '.' and '-': {name!r}"
        )


class Outputs:
    """An output folder. Each output is a named subfolder of part files that is overwritten on rerun.

    The folder itself and its other contents are not modified.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def for_run(cls, spark: SparkSession, settings: Settings, job_name: str) -> Self:
        """Return the job's subfolder of the configured output folder, or a new shared folder if none is set."""
        root = settings.paths.output_dir
        folder = (
            join_path(root, job_name) if root else generate_folder_path(spark, job_name)
        )
        log.info("%s publishes to %s", job_name, folder)
        return cls(spark, folder)

    def path(self, name: str) -> str:
        validate_output_name(name)
        return join_path(self.folder, name)

    def subfolder(self, name: str) -> Self:
        return type(self)(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the named output was written successfully."""
        return is_write_complete(self.spark, self.path(name))

    def write_csv(self, name: str, df: DataFrame, sep: str = ",") -> None:
        df.write.csv(
            self.path(name),
            mode="overwrite",
            sep=sep,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_CSV_DIALECT,
        )

    def read_csv(
        self,
        name: str,
        schema: StructType | str,
        sep: str = ",",
        line_breaks: bool = False,
    ) -> DataFrame:
        """Read a CSV output. ``line_breaks`` allows multiline fields but makes the files non-splittable."""
        return self.spark.read.csv(
            self.path(name),
            schema=schema,
            sep=sep,
            multiLine=line_breaks,
            nullValue=_NULL_SENTINEL,
            **_CSV_DIALECT,
        )

    def csv_header(self, name: str) -> list[str]:
        return self.spark.read.csv(self.path(name), **_CSV_DIALECT).columns

    def write_records(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as JSON Lines."""
        df.write.json(self.path(name), mode="overwrite", ignoreNullFields=False)

    def write_document(self, name: str, document: Mapping[str, Any]) -> None:
        """Write one small nested JSON object."""
        json_col = F.lit(json.dumps(document, default=str))
        self.spark.range(1, numPartitions=1).select(json_col).write.mode(
            "overwrite"
        ).text(self.path(name))

    def read_records(self, name: str, schema: StructType | str) -> DataFrame:
        """Read JSON records or a JSON document as a DataFrame."""
        return self.spark.read.json(self.path(name), schema=schema, mode="FAILFAST")

    def read_document(self, name: str) -> dict[str, Any]:
        return json.loads(read_small_text(self.spark, self.path(name)))

    def write_table(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self.path(name), mode="overwrite")

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
