"""Scalar column expressions used across the jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ideology groups from a mean left-right position: code, label, in display order.
IDEOLOGY_LEVELS = [(-1, "Left"), (0, "Center"), (1, "Right")]
SECONDS_PER_DAY = 86_400

# Main category feature columns: "per" followed by exactly three digits.
FEATURE_PATTERN = re.compile(r"^per\d{3}$")


def utc_date(moment: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The timestamp at which a date begins in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def feature_columns(df: DataFrame, pattern: re.Pattern = FEATURE_PATTERN) -> list[str]:
    """Names of the columns matching ``pattern``, in table order."""
    return [c for c in df.columns if pattern.search(c)]


def select_by_pattern(df: DataFrame, pattern: str, keep: bool = True) -> DataFrame:
    """Keep (or drop) the columns whose name contains a match of ``pattern``, in table order."""
    rx = re.compile(pattern)
    return df.select(*[c for c in df.columns if bool(rx.search(c)) == keep])


def drop_checked(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, failing on an unknown name (Spark itself ignores unknown names)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*names)


def ideology_code(lrgen: Column, left_max: float = 4.0, right_min: float = 6.0) -> Column:
    """-1 at or below ``left_max``, 1 at or above ``right_min``, 0 in between, NULL for NULL/NaN."""
    valid = lrgen.isNotNull() & ~F.isnan(lrgen)
    return (F.when(valid & (lrgen <= left_max), F.lit(-1))
            .when(valid & (lrgen >= right_min), F.lit(1))
            .when(valid, F.lit(0)))


def ideology_label(code: Column) -> Column:
    """Left / Center / Right for the codes -1 / 0 / 1."""
    expr = None
    for value, label in IDEOLOGY_LEVELS:
        expr = (F.when(code == value, F.lit(label)) if expr is None else expr.when(code == value, F.lit(label)))
    return expr


def sign_label(rounded: Column) -> Column:
    """'+' when the (already rounded) value is above 0, '-' otherwise, NULL for NULL."""
    return F.when(rounded > 0, F.lit("+")).when(rounded <= 0, F.lit("-"))


def rescale(col: Column, lo: Column | float, hi: Column | float, top: float = 10.0) -> Column:
    """``top * (x - lo) / (hi - lo)``; NULL when the range is empty, never an error."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.lit(top) * F.try_divide(col - lo_c, hi_c - lo_c)


def reverse_scale(col: Column, lo: float, hi: float) -> Column:
    """Mirror a bounded scale: ``lo + hi - x`` (e.g. EU support 1-7 into scepticism)."""
    return F.lit(lo + hi) - col


def trimmed_code(col: str = "cmp_code") -> Column:
    """A category code with surrounding white space removed."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def main_code_of(code: Column) -> Column:
    """First three characters of a numeric code (``103.1`` -> ``103``), the code itself otherwise."""
    return F.when(code.rlike(r"^[0-9]{3}(\.[0-9])?$"), F.substring(code, 1, 3)).otherwise(code)


def normal_text(col: Column) -> Column:
    """Lower-cased text with white-space runs collapsed to one space and trimmed."""
    return F.trim(F.regexp_replace(F.lower(col), r"\s+", " "))
