"""Loading raw play files into the season-partitioned plays table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from passlens import schemas
from passlens.sources import storage
from passlens.sources.tables import _with_seasons, conform_schema, read_merged


def union_seasons(frames: Iterable[DataFrame]) -> DataFrame:
    """Append per-season (or per-file) play tables, keeping duplicates;
    each frame is conformed to the declared schema first."""
    frames = [conform_schema(f, schemas.PLAYS) for f in frames]
    if not frames:
        raise ValueError("no play tables given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_play_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read play files with the declared schema. Each path is conformed on
    its own before the union, so files whose columns differ in presence or
    type (one season's file without a column, another with integers where
    doubles are declared) combine cleanly; NaN becomes NULL."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no play files given")
    return union_seasons(read_merged(spark, p, schemas.PLAYS) for p in paths)


def write_season_partitions(
    df: DataFrame, table_path: str, columns: tuple[str, ...] = ("season",), replace_all: bool = False,
    scope: Iterable[tuple] = (),
) -> None:
    """Write ``df`` partitioned by ``columns`` (the season by default),
    replacing exactly the partitions it contains and leaving every other
    partition of the table as it was.

    The rows are rebalanced by the partition columns first, so each output
    folder is written by few tasks into files of the adaptive advisory
    size, with large folders split across tasks rather than one task per
    folder, and small ones not scattered over every task.

    With ``replace_all`` the whole folder is replaced instead, and Spark
    leaves its ``_SUCCESS`` marker at the top once every task committed.

    ``scope`` lists partitions (values of ``columns``) that ``df`` speaks
    for: those it has no rows for are replaced by an empty one, so that no
    old rows stay. ``df`` is then evaluated twice; pass a materialized one."""
    spark = df.sparkSession
    folders = {tuple(p): "/".join([table_path, *(f"{c}={v}" for c, v in zip(columns, p))]) for p in scope}
    stored = {p: folder for p, folder in folders.items() if storage.exists(spark, folder)}
    filled = {tuple(r) for r in df.select(*columns).distinct().collect()} if stored else set()
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(*columns)
        .parquet(table_path)
    )
    empty = spark.createDataFrame([], df.drop(*columns).schema)
    for partition in sorted(set(stored) - filled):
        empty.write.mode("overwrite").parquet(stored[partition])


def read_season_table(spark: SparkSession, table_path: str, schema: T.StructType = schemas.PLAYS) -> DataFrame:
    """Read a partitioned table back with its declared schema and column
    order. A table that was never written, or holds no partition yet,
    reads as empty."""
    if not storage.exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())


def ingest_plays(
    spark: SparkSession, sources: str | Iterable[str], table_path: str, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Load raw play files into the plays table, keeping every delivery as
    received. With ``seasons``, only those seasons are loaded and replaced.
    Returns the table as written."""
    chosen = None if seasons is None else sorted({int(s) for s in seasons})
    rows = _with_seasons(read_play_files(spark, sources), chosen)
    write_season_partitions(rows, table_path, scope=[(s,) for s in chosen or ()])
    return read_season_table(spark, table_path)
