"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    transform,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once per row, regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into one column per field. A null struct yields null columns.

    Unlike ``struct_col.*`` this is a generator, so predicate pushdown does not duplicate an expensive expression.
    """
    return inline(array(struct_col))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def nulls_last(*names: str) -> Column:
    """Build a struct sort key that orders by the named columns, with nulls last."""
    return struct(
        *[
            field
            for name in names
            for field in (col(name).isNull().alias(f"no_{name}"), col(name))
        ]
    )


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(
        *[when(condition, label) for label, condition in conditions.items()]
    )
