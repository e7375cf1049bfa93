"""Sort, preview and number rows.

A sort order maps column names to ``"asc"`` or ``"desc"``, most significant first. Missing values always sort last.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    spark_partition_id,
)

from siftframe.functions import sql
from siftframe.runtime.limits import MAX_SORT_ROWS
from siftframe.runtime.workspace import materialize, materialize_with_metrics

SortOrder = Mapping[str, Literal["asc", "desc"]]


def sort_rows(df: DataFrame, order: SortOrder) -> DataFrame:
    return df.orderBy(*_sort_keys(df, order))


def top_rows(
    df: DataFrame, order: SortOrder, n: int, row_number_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``row_number_col``. Each task keeps only its local top ``n``."""
    return _add_row_numbers(sort_rows(df, order).limit(n), order, row_number_col)


def head(
    df: DataFrame, key: Sequence[str], n: int = 5, row_number_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows in key order, numbered from 1."""
    return _add_row_numbers(
        _limit_by_key(df, key, n, "asc"), dict.fromkeys(key, "asc"), row_number_col
    )


def tail(
    df: DataFrame, key: Sequence[str], n: int = 5, row_number_col: str = "place"
) -> DataFrame:
    """Return the ``n`` rows with the largest keys, numbered from 1 in ascending key order."""
    return _add_row_numbers(
        _limit_by_key(df, key, n, "desc"), dict.fromkeys(key, "asc"), row_number_col
    )


def running_total(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    weight: str = "1",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of the SQL expression ``weight`` within each group. The default gives row numbers.

    The sort keys must be unique within a group, and the group columns must have no missing values. Input above the
    sort limit is range partitioned, summed per partition and then offset, so no task has to process a whole group.
    """
    materialized = materialize_with_metrics(df.selectExpr("*", "0 AS _whole"))
    by = by or ["_whole"]
    group_cols = sql.names(by)
    sort_keys = _sort_keys(df, order)
    if materialized.n_rows <= MAX_SORT_ROWS.get(df.sparkSession):
        ranges_df = materialized.table.selectExpr("*", "0 AS _range", "0 AS _offset")
    else:
        # Range boundaries come from a sample, so materialize the partitions to keep them stable across both reads.
        repartitioned_df = materialized.table.repartitionByRange(
            *group_cols, *sort_keys
        )
        partitioned_df = materialize(
            repartitioned_df.withColumn("_range", spark_partition_id())
        )
        sums_df = partitioned_df.groupBy(*group_cols, "_range").agg(
            expr(f"sum({weight}) AS _sum")
        )
        offset_window = Window.partitionBy(*group_cols).orderBy("_range")
        offsets_df = sums_df.select(
            *group_cols,
            "_range",
            (F.sum("_sum").over(offset_window) - col("_sum")).alias("_offset"),
        )
        ranges_df = partitioned_df.join(offsets_df, [*by, "_range"])
    cumsum_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranges_df.select(
        *sql.names(df.columns),
        (col("_offset") + F.sum(expr(weight)).over(cumsum_window)).alias(output_col),
    )


def _sort_keys(df: DataFrame, order: SortOrder) -> list[Column]:
    sort_functions = {"asc": asc_nulls_last, "desc": desc_nulls_last}
    return [
        sort_functions[direction](expr(sql.value(df, column)))
        for column, direction in order.items()
    ]


def _limit_by_key(
    df: DataFrame, key: Sequence[str], n: int, direction: Literal["asc", "desc"]
) -> DataFrame:
    """Return the first ``n`` rows sorted by key in the given direction.

    The leading key column is scanned on its own first, so only a few row groups of a wide table are read in full.
    """
    leading_col = col(sql.name(key[0]))
    leading_values = [
        row[0]
        for row in sort_rows(df.select(leading_col), {key[0]: direction})
        .limit(n)
        .collect()
    ]
    candidates_df = (
        df if None in leading_values else df.filter(leading_col.isin(leading_values))
    )
    return sort_rows(candidates_df, dict.fromkeys(key, direction)).limit(n)


def _add_row_numbers(
    limited_df: DataFrame, order: SortOrder, row_number_col: str
) -> DataFrame:
    """Add row numbers to a DataFrame that is already bounded by a limit."""
    key_fields = ", ".join(
        f"{sql.value(limited_df, column)} AS key{i}" for i, column in enumerate(order)
    )
    comparator_clauses = " ".join(
        f"WHEN NOT a.key{i} <=> b.key{i}"
        f" THEN IF(b.key{i} IS NULL OR a.key{i} {'<' if direction == 'asc' else '>'} b.key{i}, -1, 1)"
        for i, direction in enumerate(order.values())
    )
    rows_expr = f"collect_list(struct({key_fields}, struct({', '.join(sql.names(limited_df.columns))}) AS content))"
    return (
        limited_df.selectExpr(
            f"array_sort({rows_expr}, (a, b) -> CASE {comparator_clauses} ELSE 0 END) AS ordered"
        )
        .selectExpr("posexplode(ordered)")
        .selectExpr(f"pos + 1 AS {sql.name(row_number_col)}", "col.content.*")
    )
