"""Whole-table writes that also cut the lineage of what is read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back, with the
    same columns in the same order. A path that exists already is an error."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_if_written(spark: SparkSession, path: str, schema: str | StructType,
                    base: str | None = None) -> DataFrame | None:
    """The table at ``path``, or the partition if ``base`` is the table's path; None if nothing
    has been written there."""
    try:
        return spark.read.schema(schema).option("basePath", base or path).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_partition(rows: DataFrame, path: str, **values: str | int) -> None:
    """Write ``rows`` as the partition of the table at ``path`` that ``values`` name, unless it
    is there already: what is written again after a failure changes nothing.

    Spark puts a partition in place as a whole, once everything is written."""
    folder = "/".join([path, *[f"{name}={value}" for name, value in values.items()]])
    if read_if_written(rows.sparkSession, folder, rows.schema, path) is None:
        (rows.withColumns({name: F.lit(value) for name, value in values.items()})
         .write.partitionBy(*values).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(path))
