"""CSV export of report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that make Spark's CSV a plain spreadsheet file: a header line,
# quotes doubled inside quoted values, and an empty string kept distinct
# from a missing value (written as "" and as nothing, respectively).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of CSV part files with plain values."""
    writer = df.write.mode(mode)
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared types; ``""`` is the empty
    string and an empty field is NULL."""
    reader = spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"').option("multiLine", "true")
    return reader.option("emptyValue", "").option("nullValue", None).option("mode", "FAILFAST").csv(path)
