"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"  # shown for a missing record or a missing formatted value
LABEL_GAP = "  "  # two spaces between the parts of a passer label
LABEL_DOT = "·"


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, exact halves going to the even digit.

    ``rint`` rounds half to even on the scaled value, which is how NumPy and
    pandas round; adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**digits)
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def flag_sum(col: str) -> Column:
    """Sum of a 0/1 flag, with NULLs and all-NULL groups counting as 0."""
    return F.coalesce(F.sum(F.col(col).cast("long")), F.lit(0).cast("long"))


def record_string(w: Column | str, l: Column | str, t: Column | str) -> Column:
    """``W-L``, or ``W-L-T`` when there are ties."""
    w, l, t = (F.col(c) if isinstance(c, str) else c for c in (w, l, t))
    return F.concat_ws("-", w.cast("string"), l.cast("string"), F.when(t > 0, t.cast("string")))


def with_default(col: Column | str, value: str) -> Column:
    """Replace a missing value by a fixed text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(value))


def passer_label(qb: Column | str = "QB", team: Column | str = "Team", record: Column | str = "record",
                 season: Column | str | None = None) -> Column:
    """``QB  ·  Team  (record)``, plus ``  season`` when several seasons are shown."""
    qb, team, record = (F.col(c) if isinstance(c, str) else c for c in (qb, team, record))
    parts = [qb, F.lit(LABEL_GAP + LABEL_DOT + LABEL_GAP), team, F.lit(LABEL_GAP + "("), record, F.lit(")")]
    if season is not None:
        s = F.col(season) if isinstance(season, str) else season
        parts += [F.lit(LABEL_GAP), s.cast("string")]
    return F.concat(*parts)


def side_of(diff: Column) -> Column:
    """``above``, ``at`` or ``below`` by the sign of a difference."""
    return F.when(diff > 0, "above").when(diff < 0, "below").when(diff == 0, "at")


# Display formats of the report, as SQL ``format_number`` patterns. A
# positive and a negative sub-pattern give the explicit sign.
FORMATS = {
    "signed2": "+0.00;-0.00",
    "signed1": "+0.0;-0.0",
    "signed3": "+0.000;-0.000",
    "fixed1": "0.0",
    "fixed2": "0.00",
    "fixed3": "0.000",
}


def _format_number(c: Column, pattern: str) -> Column:
    return F.call_function("format_number", c, F.lit(pattern))


def format_metric(col: Column | str, style: str) -> Column:
    """Format a measure as text; NULL becomes a dash.

    Styles: ``signed1``-``signed3`` (explicit sign), ``fixed1``-``fixed3``,
    ``percent1`` (times 100, one decimal and ``%``) and ``seconds2`` (two
    decimals and ``s``). ``format_number`` rounds the exact double value
    half to even and writes no thousands separator with these patterns.
    """
    c = F.col(col) if isinstance(col, str) else col
    if style == "percent1":
        text = F.concat(_format_number(c * F.lit(100.0), FORMATS["fixed1"]), F.lit("%"))
    elif style == "seconds2":
        text = F.concat(_format_number(c, FORMATS["fixed2"]), F.lit("s"))
    else:
        text = _format_number(c, FORMATS[style])
    return F.when(c.isNull(), F.lit(DASH)).otherwise(text)
