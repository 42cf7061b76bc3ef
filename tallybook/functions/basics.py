"""Basic column expressions for the loosely typed string fields of log records."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

ColumnOrName = Column | str

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Backtick-quote an arbitrary string for use as a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter condition matching text that is neither null nor ``''``."""
    return as_column(text) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def parse_integer(text: ColumnOrName, width: str = "int") -> Column:
    """Parse an integer from an optional sign and ASCII digits, allowing surrounding spaces.

    Returns null for any other input, or if the number overflows the Spark type ``width``.
    """
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(width))


def sum_or_zero(column: ColumnOrName) -> Column:
    return coalesce(F.sum(column), lit(0))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a SHA-256 hex digest of named columns, preserving column boundaries and distinguishing null from ``''``."""
    return sha2(to_json(struct(*columns), {"ignoreNullFields": "true"}), 256)


def wide_hash_columns(*columns: ColumnOrName) -> list[Column]:
    """Return ``hash0`` and ``hash1``: cheap 64-bit hashes of the non-null values, very unlikely to both collide."""
    return [xxhash64(lit(seed), *columns).alias(f"hash{seed}") for seed in range(2)]


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so it is evaluated only once. Use at most one per ``select``.

    Catalyst inlines a regular column's expression into every filter on it, so an expensive parse that is both
    filtered on and selected would run twice. The generator prevents that inlining.
    """
    return explode(array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly or in nested lambdas."""
    return transform(array(value), body)[0]
