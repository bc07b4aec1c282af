"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once however often `func` uses it."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so downstream filters do not recompute it."""
    return F.explode(F.array(value))


def last_items(items: Column, count: int) -> Column:
    """Return the last `count` elements of an array, or all of them if it has fewer."""
    return F.reverse(F.slice(F.reverse(items), 1, count))
