"""Column expressions used inside the jobs: completeness, zero-fill, ratios."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as written in the exports: optional sign, digits with an
# optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def all_present(cols: list[str] | tuple[str, ...]) -> Column:
    """True when every named column is non-null (NaN counts as present)."""
    return reduce(and_, [F.col(c).isNotNull() for c in cols])


def complete_cases(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows whose named columns are all present."""
    return df.where(all_present(cols))


def split_by_presence(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Rows where ``col`` is set, and rows where it is null."""
    return df.where(F.col(col).isNotNull()), df.where(F.col(col).isNull())


def fill_zero(cols: list[str] | tuple[str, ...]) -> list[Column]:
    """Each measure with nulls read as 0.0, keeping its name."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]


def is_decimal(col: Column) -> Column:
    """True for a decimal number (sign allowed); null input stays null."""
    return col.rlike(DECIMAL_PATTERN)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Real division that gives null instead of failing on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def harmonic_mean(a: Column, b: Column) -> Column:
    """2ab / (a + b), null when undefined."""
    return ratio(F.lit(2.0) * a * b, a + b)


def gap(col: Column, anchor: Column) -> Column:
    """Absolute distance of a value from an anchor."""
    return F.abs(col - anchor)


def sql_literal(v, type_name: str) -> str:
    """SQL text of ``v`` as a literal of the given Spark SQL type."""
    if v is None:
        return f"CAST(NULL AS {type_name})"
    text = repr(v) if isinstance(v, float) else str(v)
    return "CAST('" + text.replace("\\", "\\\\").replace("'", "\\'") + f"' AS {type_name})"
