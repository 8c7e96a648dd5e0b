"""Readers of the four input tables.

Each reader loads a Parquet file or folder (a season-partitioned table works
the same way) and conforms it to the declared schema, so that later
operators never see a missing column, an unexpected type or a NaN. Season
filters are applied to the conformed ``season`` column, which is passed
through unchanged, so Spark prunes partitions and row groups at the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passlens import schemas
from passlens.sources import storage

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _conform_column(df: DataFrame, field: T.StructField) -> Column:
    present = {f.name: f.dataType for f in df.schema.fields}
    name, target = field.name, field.dataType
    if name not in present:
        return F.lit(None).cast(target).alias(name)
    source = present[name]
    c = F.col(f"`{name}`")
    if isinstance(source, (T.FloatType, T.DoubleType)):
        # A floating NaN is a missing value.
        c = F.nanvl(c, F.lit(None).cast(source))
    if source == target:
        return c.alias(name)
    if isinstance(target, T.BooleanType):
        if isinstance(source, _NUMERIC):
            # Only a value equal to 1 is true; other numbers are false.
            return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c == 1).alias(name)
        # Text such as 'True' is not a boolean value.
        return F.lit(None).cast("boolean").alias(name)
    cast = c.try_cast(target)
    if isinstance(source, _NUMERIC) and isinstance(target, _WHOLE):
        # A flag of 0.5 is not 0: what a whole number cannot hold is missing.
        cast = F.when(cast == c, cast)
    return cast.alias(name)


def _lost_values(df: DataFrame, schema: T.StructType) -> Column:
    """The received values, as text by column name, that ``schema`` has no
    value for."""
    received = {f.name: f.dataType for f in df.schema.fields}
    lost = []
    for field in schema.fields:
        if received.get(field.name, field.dataType) != field.dataType:
            raw = F.col(f"`{field.name}`")
            given = raw.isNotNull() & (F.lit(True) if not isinstance(received[field.name], (T.FloatType, T.DoubleType)) else ~F.isnan(raw))
            lost.append(F.when(given & _conform_column(df, field).isNull(), F.struct(F.lit(field.name), raw.cast("string"))))
    if not lost:
        return F.create_map().cast("map<string,string>")
    return F.map_from_entries(F.array_compact(F.array(*lost)))


def conform_schema(df: DataFrame, schema: T.StructType, lost: str | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: absent columns become NULL, extra
    columns are dropped, types are cast where they differ and NaN becomes
    NULL, as does a value that the declared type cannot hold. Columns that
    already match pass through untouched. ``lost`` names a further column
    for a map of the values that could not be held."""
    extra = [_lost_values(df, schema).alias(lost)] if lost else []
    return df.select(*[_conform_column(df, f) for f in schema.fields], *extra)


def read_merged(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, lost: str | None = None, base: str | None = None
) -> DataFrame:
    """Read files, or a folder whose files may differ, with ``schema``. A
    column that only some files have is NULL on the others' rows, whichever
    file comes first. Where types cannot be merged, files of the same schema
    are conformed together. ``base`` is the folder that a partitioned table's
    files lie in, when ``paths`` names the files."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = lambda: spark.read.option("basePath", base) if base else spark.read
    try:
        return conform_schema(reader().option("mergeSchema", "true").parquet(*paths), schema, lost)
    except (PySparkException, Py4JJavaError) as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
    files = reader().parquet(*paths).inputFiles()
    base = base or (paths[0] if len(paths) == 1 and files != paths else None)
    alike: dict[str, list[str]] = {}
    for file in files:
        alike.setdefault(reader().parquet(file).schema.json(), []).append(file)
    return reduce(DataFrame.unionByName, [conform_schema(reader().parquet(*group), schema, lost) for group in alike.values()])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_merged(spark, path, schema)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _with_seasons(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    if seasons is None:
        return df
    seasons = sorted({int(s) for s in seasons})
    if not seasons:
        raise ValueError("at least one season must be selected")
    return df.where(F.col("season").isin(seasons))


def table_path(tables_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Path of a named table inside a folder of tables: ``name.parquet`` if
    present, else a folder called ``name``. With a session the check goes
    through Hadoop's file system, so it works on any store Spark reads."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    alt = os.path.join(tables_dir, name)
    if spark is not None:
        if not storage.exists(spark, candidate) and storage.exists(spark, alt):
            return alt
        return candidate
    if tables_dir.startswith(("/", "file:")) and not os.path.exists(candidate.removeprefix("file:")):
        if os.path.exists(alt.removeprefix("file:")):
            return alt
    return candidate


def read_plays(spark: SparkSession, path: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """All deliveries of plays, conformed to the declared 26 columns."""
    return _with_seasons(_read(spark, path, schemas.PLAYS), seasons)


def read_schedules(spark: SparkSession, path: str, seasons: Iterable[int] | None = None) -> DataFrame:
    return _with_seasons(_read(spark, path, schemas.SCHEDULES), seasons)


def read_rosters(spark: SparkSession, path: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Weekly rosters. A missing roster table or season gives no rows;
    unreadable data still fails."""
    try:
        df = _read(spark, path, schemas.ROSTERS)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return _empty(spark, schemas.ROSTERS)
        raise
    return _with_seasons(df, seasons)


def read_teams(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.TEAMS)


class Tables:
    """The four input tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name, self.spark)

    def plays(self, seasons: Iterable[int] | None = None) -> DataFrame:
        return read_plays(self.spark, self.path("plays"), seasons)

    def schedules(self, seasons: Iterable[int] | None = None) -> DataFrame:
        return read_schedules(self.spark, self.path("schedules"), seasons)

    def rosters(self, seasons: Iterable[int] | None = None) -> DataFrame:
        return read_rosters(self.spark, self.path("rosters"), seasons)

    def teams(self) -> DataFrame:
        return read_teams(self.spark, self.path("teams"))
