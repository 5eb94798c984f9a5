"""Locating input tables: one Parquet dataset per table name under a base folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_OBJECTS = "raw_objects"
CATALOG_PAGES = "catalog_pages"
STATS_RESPONSES = "stats_responses"
INGEST_LOG = "ingest_log"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table, or an empty one with `schema` when nothing is stored yet. Any other
    reason why the table cannot be read is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
