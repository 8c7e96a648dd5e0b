"""Scalar expressions: rounding, records, labels and display formats."""

from __future__ import annotations

import numpy as np

from passlens.functions.expressions import format_metric, passer_label, record_string, round_half_even


def test_round_half_even_matches_numpy(spark):
    values = [i / 1000 for i in range(-5000, 5001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(v) + 0.0 for v in np.round(values, 2)]


def test_display_formats_match_python(spark):
    values = [i / 1000 for i in range(-2000, 2001, 7)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    styles = {"signed2": "{:+.2f}", "signed1": "{:+.1f}", "signed3": "{:+.3f}", "fixed1": "{:.1f}", "fixed3": "{:.3f}"}
    for style, fmt in styles.items():
        got = [r[0] for r in df.select(format_metric("x", style)).collect()]
        assert got == [fmt.format(v) if v is not None else "—" for v in values], style
    got = [r[0] for r in df.select(format_metric("x", "percent1")).collect()]
    assert got == [f"{v:.1%}" if v is not None else "—" for v in values]
    got = [r[0] for r in df.select(format_metric("x", "seconds2")).collect()]
    assert got == [f"{v:.2f}s" if v is not None else "—" for v in values]
    big = spark.createDataFrame([(12345.678,)], "x double")
    assert big.select(format_metric("x", "fixed1")).first()[0] == "12345.7"


def test_records_and_labels(spark):
    df = spark.createDataFrame([(9, 8, 0, "A.Bee", "XYZ", 2025), (2, 0, 1, "C.Dee", "ABC", 2024)],
                               "w int, l int, t int, QB string, Team string, season int")
    rec = [r[0] for r in df.select(record_string("w", "l", "t")).collect()]
    assert rec == ["9-8", "2-0-1"]
    out = df.withColumn("record", record_string("w", "l", "t"))
    labels = [r[0] for r in out.select(passer_label()).collect()]
    assert labels == ["A.Bee  ·  XYZ  (9-8)", "C.Dee  ·  ABC  (2-0-1)"]
    multi = [r[0] for r in out.select(passer_label(season="season")).collect()]
    assert multi[0] == "A.Bee  ·  XYZ  (9-8)  2025"
