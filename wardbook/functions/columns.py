"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, transform, xxhash64

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Those containing maps or VARIANTs are cast to string, as Spark cannot hash them."""
    columns = [
        (col(quote_identifier(name)), "map<" in dtype or "variant" in dtype)
        for name, dtype in df.dtypes
    ]
    return xxhash64(
        *[
            column.cast("string") if needs_cast else column
            for column, needs_cast in columns
        ]
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` in a single-row generator. Use at most once per ``select``.

    Catalyst inlines an ordinary projection into every downstream filter that references it. It does
    not inline generators, so an expensive expression is evaluated once per row.
    """
    return explode(array(expression))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
