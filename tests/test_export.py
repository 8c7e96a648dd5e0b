"""CSV export round trip."""

from __future__ import annotations

import glob

from pyspark.sql import types as T

from passlens.sources.export import export_csv, read_csv_export

SCHEMA = T.StructType(
    [
        T.StructField("headshot_url", T.StringType()),
        T.StructField("QB", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("epa_per_play", T.DoubleType()),
    ]
)


def test_round_trip_keeps_empty_strings_nulls_and_quotes(spark, scratch):
    # Made-up names with awkward characters for the test.
    rows = [
        ("", 'Q."Quote" Jr.', 12, 0.12),
        (None, "Comma, Name", 3, None),
        ("img/x.png", "Plain", 0, -0.05),
    ]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    path = f"{scratch}/out"
    export_csv(df, path)
    back = read_csv_export(spark, path, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = open(glob.glob(f"{path}/part-*.csv")[0], encoding="utf-8").read().splitlines()
    assert text[0] == "headshot_url,QB,attempts,epa_per_play"
    assert '"","Q.""Quote"" Jr.",12,0.12' in text
    assert ',"Comma, Name",3,' in text
