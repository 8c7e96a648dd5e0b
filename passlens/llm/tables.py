"""Reading the text tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passlens.plans.workspace import job_dir
from passlens.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name, spark))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the cluster's shared
    checkpoint folder and read it back. Cuts the lineage like a checkpoint,
    but stays compressed and columnar, which suits wide or text-heavy rows."""
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
