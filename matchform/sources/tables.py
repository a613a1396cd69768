"""Read the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchform.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its explicit schema.

    A declared schema keeps types stable across files and lets the Parquet
    reader prune columns and push filters without inferring anything.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None, **options: str) -> DataFrame | None:
    """A table that earlier runs may have written; None only where nothing lies at ``path``.

    Any other failure is raised, so that a store that can't be read just now is
    never taken for an empty one.
    """
    reader = spark.read.options(**options)
    reader = reader.schema(schema) if schema else reader
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
