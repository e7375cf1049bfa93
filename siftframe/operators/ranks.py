"""Rank rows across a table without a global sort or a window over an entire group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from siftframe.functions import sql
from siftframe.operators.cells import CellIndex
from siftframe.runtime.sizes import get_num_salt_buckets


def with_mid_ranks(
    df: DataFrame,
    rank_columns: Mapping[str, str],
    by: Sequence[str] = (),
    tolerance: float | None = None,
) -> DataFrame:
    """Add 1-based ranks within each group, assigning tied values their average rank.

    ``rank_columns`` maps numeric columns to output column names. A missing value or group key gives a null rank.
    Rows are shuffled once per column into cells of bounded size. Low-cardinality columns need no shuffle.

    If ``tolerance`` is set, adjacent values that make up at most that fraction of their group are treated as ties,
    and no rows are shuffled.
    """
    index = CellIndex(df, list(rank_columns), by, max_share=tolerance)
    for measure_index, (column, rank_column) in enumerate(rank_columns.items()):
        input_columns = sql.names(df.columns)
        with_cell_df = index.locate(
            df.selectExpr(
                "*",
                f"{measure_index}S AS _measure",
                f"{sql.number(df, column)} AS _value",
            )
        )
        rank_expr = "_cell.below + (_cell.n + 1) / 2"
        if tolerance is None and measure_index in index.unsorted_measures:
            # Single-value cells can be large and need no sorting, so salt their rows to avoid skew.
            salt_expr = f"IF(_cell.low < _cell.high, -1, {sql.salt(df, get_num_salt_buckets(df.sparkSession))}) AS _spread"
            with_cell_df = with_cell_df.selectExpr(
                *input_columns,
                "_value",
                "_cell.below AS _below",
                "_cell.n AS _n",
                salt_expr,
            )
            window = f"OVER (PARTITION BY {', '.join(['_below', '_spread', *sql.names(by)])} ORDER BY _value)"
            rank_expr = f"_below + IF(_spread < 0, rank() {window} + count(*) {window}, _n + 1) / 2"
        df = with_cell_df.selectExpr(
            *input_columns, f"{rank_expr} AS {sql.name(rank_column)}"
        )
    return df
