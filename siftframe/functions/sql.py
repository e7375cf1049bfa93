"""Spark SQL expression builders for operators that generate one expression per column.

A wide table needs hundreds of expressions. Sending each to the JVM as one string is many times faster than building
it from ``Column`` calls, and keeps formulas readable. Throughout this library, "missing" means null or NaN; by
default, Spark treats NaN as a value larger than any other number.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from siftframe.functions.columns import get_column_type


def name(column: str) -> str:
    """Quote a column name as an identifier. Handles names containing dots, spaces or backticks."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> list[str]:
    return [name(column) for column in columns]


def text(content: str) -> str:
    """Return an escaped SQL string literal."""
    return (
        "'"
        + content.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(number: float | None) -> str:
    """Return a full-precision SQL double literal."""
    if number is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(number)!r}D)"
        if math.isfinite(number)
        else f"CAST('{float(number)}' AS DOUBLE)"
    )


def double_array_literal(numbers: Iterable[float | None]) -> str:
    return f"CAST(array({', '.join(double(number) for number in numbers)}) AS ARRAY<DOUBLE>)"


def label_at_index(index_expr: str, labels: Iterable[str]) -> str:
    """Look up the label at the zero-based index given by the SQL expression ``index_expr``."""
    return f"CAST(array({', '.join(map(text, labels))}) AS ARRAY<STRING>)[{index_expr}]"


def constant(content: str | int | float | None) -> str:
    """Convert a Python value to a SQL literal of the corresponding type."""
    if content is None:
        return "NULL"
    if isinstance(content, str):
        return text(content)
    return double(content) if isinstance(content, float) else f"({content})"


def map_codes(
    code_expr: str, labels: Mapping[str | int, str], default: str | None = None
) -> str:
    """Map the values of the SQL expression ``code_expr`` to labels. Unmapped codes, including null, get the default."""
    cases = " ".join(
        f"WHEN {constant(code)} THEN {constant(label)}"
        for code, label in labels.items()
    )
    return (
        f"CASE {code_expr} {cases} ELSE {constant(default)} END"
        if cases
        else constant(default)
    )


def value(df: DataFrame, column: str) -> str:
    """Reference the column in its original type, converting NaN to null."""
    return f"nanvl({name(column)}, NULL)" if _may_hold_nan(df, column) else name(column)


def number(df: DataFrame, column: str) -> str:
    """Cast the column to double, converting NaN to null."""
    return f"CAST({value(df, column)} AS DOUBLE)"


def is_not_missing(df: DataFrame, column: str) -> str:
    """Build a predicate that is true for non-missing values. It is never null and supports predicate pushdown."""
    not_null = f"{name(column)} IS NOT NULL"
    return (
        f"({not_null} AND NOT isnan({name(column)}))"
        if _may_hold_nan(df, column)
        else f"({not_null})"
    )


def all_not_missing(df: DataFrame, columns: Sequence[str]) -> str:
    return all_of([is_not_missing(df, column) for column in columns])


def is_zero(df: DataFrame, column: str) -> str:
    """Build a null-safe predicate that matches numeric zero or boolean false. Strings never match."""
    match get_column_type(df, column):
        case NumericType():
            return f"({name(column)} <=> 0)"
        case BooleanType():
            return f"({name(column)} <=> false)"
        case _:
            return "false"


def stable_dispersion(agg_function: str, expr: str) -> str:
    """Build a variance or standard deviation aggregate that is exactly 0 when all values are equal.

    Spark's built-in aggregates don't guarantee this: merging moments across partitions introduces rounding error.
    """
    return f"IF(min({expr}) = max({expr}), 0D, {agg_function}({expr}))"


def count_true(conditions: Sequence[str]) -> str:
    """Count the conditions that are true for each row."""
    return sum_terms([f"CAST({condition} AS INT)" for condition in conditions])


def sum_terms(terms: Sequence[str]) -> str:
    return _balanced_reduce(terms, "+", "0")


def all_of(conditions: Sequence[str]) -> str:
    return _balanced_reduce(conditions, "AND", "true")


def seeded_hash(
    df: DataFrame, key_columns: Sequence[str], seed: int, stream: int = 0
) -> str:
    """Build a uniform 64-bit hash of the seed and key columns, independent of partitioning and row order.

    Each ``stream`` gives an independent hash. ``xxhash64`` skips nulls, so a null indicator is hashed for each column.
    """
    hash_inputs = [
        f"{value(df, column)}, {is_not_missing(df, column)}" for column in key_columns
    ]
    return f"xxhash64({int(seed)}L, {int(stream)}, {', '.join(hash_inputs)})"


def salt(df: DataFrame, n_salts: int) -> str:
    """Build a salt in ``[0, n_salts)`` that spreads out the rows of a hot key.

    Hashing the partition id along with the row separates identical rows from different partitions. Unlike a random
    salt, it is stable across task retries, so losing an executor cannot make a shuffle drop or duplicate rows.
    """
    hashable_columns = [
        column
        for column, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return f"pmod(hash(spark_partition_id(), {', '.join(names(hashable_columns))}), {n_salts})"


def _may_hold_nan(df: DataFrame, column: str) -> bool:
    return isinstance(get_column_type(df, column), DoubleType | FloatType)


def _balanced_reduce(terms: Sequence[str], operator: str, identity: str) -> str:
    """Combine terms as a balanced tree. Chaining a thousand columns would overflow the stack in Spark's analyzer."""
    if len(terms) < 2:
        return f"({terms[0]})" if terms else identity
    mid = len(terms) // 2
    return f"({_balanced_reduce(terms[:mid], operator, identity)} {operator} {_balanced_reduce(terms[mid:], operator, identity)})"
