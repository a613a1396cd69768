"""Shared steps of the operators: stored intermediate tables and row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.session import new_work_dir, ship_package

#: Rows that one numbering task sorts, on average.
ROWS_PER_BLOCK = 250_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and see the
    same rows however often they read them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, groups: list[str], order: list[str], to: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    Groups may hold any share of the table: rows are dealt into blocks by a
    hash of ``order``, numbered within their block, and moved up by the number
    of rows in the earlier blocks of their group.  ``df`` must be a stored
    table, since it is read twice.
    """
    blocks = 1 + df.count() // ROWS_PER_BLOCK
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(*groups, "_block").count()
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    own = Window.partitionBy(*groups, "_block").orderBy(*order)
    local = dealt.withColumn(to, F.row_number().over(own).cast("long") - 1)
    return local.join(offsets, [*groups, "_block"]).withColumn(to, F.col(to) + F.col("_offset")).drop("_block", "_offset")
