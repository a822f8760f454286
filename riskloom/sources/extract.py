"""Readers for a data extract: a folder with one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from riskloom.functions.dates import parse_strict_date
from riskloom.functions.probability import is_probability
from riskloom.functions.sql import quoted
from riskloom.settings import DEFAULTS, Files, Settings
from riskloom.sources.folders import join_path
from riskloom.sources.schemas import DATE_COLUMN_PREFIX, RAW_TABLES, SCHEMAS, SCORE_LOG


def nan_to_null_sql(field: StructField) -> str:
    """Return SQL that replaces NaN with null. Apply it first, because Spark orders NaN above every number."""
    column = quoted(field.name)
    return (
        f"nanvl({column}, NULL)"
        if isinstance(field.dataType, DoubleType | FloatType)
        else column
    )


def safe_cast_sql(field: StructField, target_type: DataType) -> str:
    """Return SQL that casts a source column to ``target_type``. Values that fail to cast become null."""
    expr = nan_to_null_sql(field)
    if field.dataType == target_type:
        return expr
    if field.name.startswith(DATE_COLUMN_PREFIX) and isinstance(
        field.dataType, StringType
    ):
        expr = parse_strict_date(expr)
    return f"try_cast({expr} AS {target_type.simpleString()})"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a batch or streaming DataFrame to ``schema``. Missing columns are skipped and extra columns are kept."""
    target_types = {field.name: field.dataType for field in schema}
    return df.selectExpr(
        *(
            f"{safe_cast_sql(field, target_types.get(field.name, field.dataType))} AS {quoted(field.name)}"
            for field in df.schema
        )
    )


class Extract:
    """Lazy access to the tables of one data folder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, files: Files = DEFAULTS.files
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._files = files
        self._stored: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return join_path(self.data_dir, getattr(self._files, name))

    def stored(self, name: str) -> DataFrame:
        """Return a table with its source columns, types and values unchanged."""
        if name not in self._stored:
            self._stored[name] = self.spark.read.parquet(self.path(name))
        return self._stored[name]

    def typed(self, name: str) -> DataFrame:
        """Return a table cast to its declared schema, with date strings parsed and NaN replaced by null."""
        return conform_to_schema(self.stored(name), SCHEMAS[name])

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return the four raw tables as stored, keyed by name."""
        return {name: self.stored(name) for name in RAW_TABLES}

    def typed_tables(self) -> dict[str, DataFrame]:
        """Return the four raw tables cast to their declared schemas for downstream jobs, keyed by name."""
        return {name: self.typed(name) for name in RAW_TABLES}

    def create_views(self) -> None:
        """Register the four typed tables as temporary views under their table names."""
        for name, df in self.typed_tables().items():
            df.createOrReplaceTempView(name)


def read_score_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the score log, keeping only rows where ``p`` is a valid probability."""
    scores_df = spark.read.schema(SCHEMAS[SCORE_LOG]).parquet(
        join_path(data_dir, settings.files.scored)
    )
    return scores_df.where(is_probability("p"))
