"""Helpers for writing DataFrame transformations as named Spark SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

NS_PER_MS = 1_000_000
MS_PER_DAY = 86_400_000


def named(**expressions: str) -> list[Column]:
    """Convert ``name="sql"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns given as ``name="sql"`` pairs."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_sql_columns_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, which re-evaluates
    expensive ones and can make the generated method too large for the JVM to compile. Using a
    single-row generator instead of a projection blocks the pushdown.
    """
    values = ", ".join(expressions.values())
    names = ", ".join(expressions)
    return df.selectExpr("*", f"stack(1, {values}) AS ({names})")


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null unless the denominator is positive."""
    return f"IF(({denominator}) > 0, try_divide({numerator}, {denominator}), NULL)"


def floor_to(value: str, step: int) -> str:
    """Return SQL that rounds the integer ``value`` down to a multiple of ``step``."""
    return f"({value} - pmod({value}, {step}))"


def utc_day(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date, ignoring the session time zone."""
    return (
        f"date_from_unix_date(int({floor_to(epoch_ms, MS_PER_DAY)} div {MS_PER_DAY}))"
    )


def call_site(stage_name: str) -> str:
    """Return SQL that truncates a stage name at its first colon to drop the line number."""
    return f"substring_index({stage_name}, ':', 1)"


def decimal_string_or_null(text: str) -> str:
    """Return SQL that yields ``text`` if it is a decimal number, else null (e.g. for 'NaN')."""
    return rf"IF({text} RLIKE r'\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z', {text}, NULL)"


def is_finite(value: str) -> str:
    """Return a SQL predicate that is true for finite doubles and false for null, NaN or infinity."""
    return f"coalesce(abs({value}) < double('Infinity'), false)"
