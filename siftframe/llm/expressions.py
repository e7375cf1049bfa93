"""Spark SQL expression builders and column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from siftframe.functions import sql
from siftframe.functions.columns import unique_column_name

# Word delimiters, listed individually because Java's regex engine matches a list faster than a range.
WHITESPACE_CHARS = r"\x20\t\n\x0B\f\r"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def content(column: str) -> str:
    """Reference a text column, coalescing null to the empty string."""
    return f"coalesce({sql.name(column)}, '')"


def matches(text_expr: str, pattern: str) -> str:
    """Extract all matches of a regular expression, in order."""
    return f"regexp_extract_all({text_expr}, {sql.text(pattern)}, 0)"


def split_words(text_expr: str) -> str:
    """Extract all matches of ``WORD_PATTERN``, using Java's equivalent built-in class because it is twice as fast."""
    return matches(text_expr, r"\S+")


def row_key(id_col: str, *columns: str) -> str:
    """Build a non-null key from the id and a content hash, to distinguish rows even with duplicate or null ids."""
    hash_inputs = ", ".join(
        f"{column}, {column} IS NULL" for column in sql.names(columns)
    )
    return f"concat_ws(':', {sql.name(id_col)}, hex(xxhash64({hash_inputs})))"


def let(body: str, /, **bindings: str) -> str:
    """Evaluate each binding once, then evaluate ``body`` with them in scope. A binding may reference earlier ones.

    Spark would otherwise re-evaluate an expression at every reference, and for every array element inside a lambda.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column that is evaluated once per row, however often it is read or filtered downstream.

    Exploding a single-element array acts as an optimizer barrier, blocking filter pushdown and expression inlining.
    """
    temp_col = unique_column_name(df, "costly")
    exploded_df = df.select("*", explode(array(value)).alias(temp_col))
    return exploded_df.withColumn(name, col(temp_col)).drop(temp_col)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add or replace one column per struct field, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "record")
    struct_df = with_column_once(df, temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
