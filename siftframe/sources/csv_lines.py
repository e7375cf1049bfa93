"""Validate and parse the raw lines of a CSV extract, one record per line.

Spark's CSV reader silently repairs broken quoting and parses numbers leniently. These functions validate each line
strictly instead, so that malformed lines can be quarantined with a reason. They expect the format that DataFrame
libraries export: a leading row index, integers that may end in ".0", and booleans written as True and False.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from siftframe.functions import sql
from siftframe.functions.literals import create_literal_df
from siftframe.operators.reshaping import aggregate, with_expressions, project

# A field is either quoted, with embedded quotes doubled, or unquoted and free of quotes and commas.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'

DIGITS_PATTERN = r"-?[0-9]++"
INTEGER = rf"{DIGITS_PATTERN}(?:\.0)?"
DECIMAL_PATTERN = r"-?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_lines(
    lines_df: DataFrame, schema: StructType, line_col: str = "line"
) -> DataFrame:
    """Add ``status``, ``reason`` and the typed columns of ``schema`` to each line, dropping empty lines and headers.

    The status is 'bad_shape' for invalid quoting or a wrong field count, 'bad_value' if a field cannot be parsed as its
    column type, and 'ok' otherwise. Typed columns are populated only for 'ok' lines, where empty fields become null.
    """
    passthrough_cols = {column: sql.name(column) for column in lines_df.columns}
    records_df = _split_fields(lines_df, schema.names, line_col)
    field_exprs = {f"_text{i}": f"get(_fields, {i + 1})" for i in range(len(schema))}
    fields_df = project(
        records_df,
        {**passthrough_cols, "_is_sound": "_fields IS NOT NULL", **field_exprs},
    )
    parsed_df = with_expressions(
        fields_df,
        {
            f"_value{i}": _parse_field_sql(f"_text{i}", field.dataType)
            for i, field in enumerate(schema)
        },
    )

    invalid_field_exprs = [
        f"IF(_text{i} != '' AND _value{i} IS NULL, {sql.text(name)}, NULL)"
        for i, name in enumerate(schema.names)
    ]
    validated_df = parsed_df.selectExpr(
        "*", f"concat_ws(', ', {', '.join(invalid_field_exprs)}) AS _misfits"
    )
    return project(
        validated_df,
        {
            **passthrough_cols,
            "status": "CASE WHEN NOT _is_sound THEN 'bad_shape' WHEN _misfits != '' THEN 'bad_value' ELSE 'ok' END",
            "reason": f"CASE WHEN NOT _is_sound THEN 'not {len(schema) + 1} soundly quoted fields'"
            " WHEN _misfits != '' THEN concat('value does not fit ', _misfits) END",
            **{
                name: f"IF(_misfits = '', _value{i}, NULL)"
                for i, name in enumerate(schema.names)
            },
        },
    )


def infer_types(
    lines_df: DataFrame, columns: Sequence[str], line_col: str = "line"
) -> DataFrame:
    """Infer the narrowest type of each column, returning field_no, column_name, inferred_type and n_values.

    Types are tried in the order bigint, double, boolean, string; a column with no values defaults to double. Lines
    with invalid quoting or a wrong field count are ignored.
    """
    fields_df = _split_fields(lines_df, columns, line_col).selectExpr(
        "posexplode_outer(_fields) AS (field_no, _text)"
    )
    non_empty_df = fields_df.filter("field_no > 0 AND _text != ''")
    cast_exprs = {
        "bigint": f"try_cast({_null_unless_match_sql('_text', DIGITS_PATTERN)} AS BIGINT)",
        "double": _parse_field_sql("_text", DoubleType()),
        "boolean": _parse_field_sql("_text", BooleanType()),
    }
    when_clauses = " ".join(
        f"WHEN count({expr}) = count(_text) THEN '{type_name}'"
        for type_name, expr in cast_exprs.items()
    )

    column_rows = [
        {"field_no": i, "column_name": column}
        for i, column in enumerate(columns, start=1)
    ]
    columns_df = create_literal_df(
        lines_df.sparkSession, column_rows, "field_no INT, column_name STRING"
    )
    inferred_df = aggregate(
        non_empty_df,
        ["field_no"],
        {"_type": f"CASE {when_clauses} ELSE 'string' END", "_n": "count(*)"},
    )
    return columns_df.join(inferred_df, "field_no", "left").selectExpr(
        "field_no",
        "column_name",
        "coalesce(_type, 'double') AS inferred_type",
        "coalesce(_n, 0) AS n_values",
    )


def _split_fields(
    lines_df: DataFrame, columns: Sequence[str], line_col: str
) -> DataFrame:
    """Drop empty lines and headers, and add ``_fields``: an array of field strings, or null for a malformed line."""
    line = sql.name(line_col)
    is_well_formed = _full_match_sql(
        line, f"(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{{len(columns)}}}+"
    )
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {sql.text(f'({FIELD_PATTERN}),')}, 1)"
    )
    quoted_split = f"IF({is_well_formed}, transform({raw_fields}, _field -> {_unquote_sql('_field')}), NULL)"
    n_commas = f"octet_length({line}) - octet_length(replace({line}, ','))"
    simple_split = f"IF({n_commas} = {len(columns)}, split({line}, ','), NULL)"
    records_df = lines_df.filter(
        f"{line} != '' AND NOT startswith({line}, {sql.text(f',{columns[0]},')})"
    )
    return records_df.selectExpr(
        "*", f"""IF(contains({line}, '"'), {quoted_split}, {simple_split}) AS _fields"""
    )


def _unquote_sql(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _full_match_sql(expr: str, pattern: str) -> str:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{expr} RLIKE {sql.text(anchored_pattern)}"


def _null_unless_match_sql(expr: str, pattern: str) -> str:
    """Build SQL that nulls out non-matching values. Apply it before a cast to avoid an exception per failed cast."""
    return f"IF({expr} != '' AND {_full_match_sql(expr, pattern)}, {expr}, NULL)"


def _parse_field_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that parses a field as ``data_type``, yielding null if the field is empty or invalid."""
    match data_type:
        case StringType():
            return f"IF({expr} = '', NULL, {expr})"
        case BooleanType():
            return f"CASE {expr} WHEN 'True' THEN true WHEN 'False' THEN false END"
        case IntegralType():
            return f"try_cast(substring_index({_null_unless_match_sql(expr, INTEGER)}, '.', 1) AS {data_type.simpleString()})"
        case DoubleType():
            double_expr = (
                f"try_cast({_null_unless_match_sql(expr, DECIMAL_PATTERN)} AS DOUBLE)"
            )
            return (
                f"IF(abs({double_expr}) < {sql.double(math.inf)}, {double_expr}, NULL)"
            )
        case DateType():
            return f"try_cast({_null_unless_match_sql(expr, DATE_PATTERN)} AS DATE)"
    raise TypeError(f"A CSV field cannot be read as {data_type.simpleString()}.")
