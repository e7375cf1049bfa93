"""Contingency tables with margins and expected counts under independence. Rows with a missing level are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, explode, lit, when

from siftframe.functions import sql
from siftframe.functions.literals import create_literal_df
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.reshaping import aggregate, with_expressions, melt, project
from siftframe.runtime.limits import MAX_LEVELS
from siftframe.runtime.workspace import materialize_with_metrics

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


class Crosstab:
    """Contingency table of two categorical columns. The input is scanned once; every view is derived from the counts."""

    def __init__(self, df: DataFrame, rows: str, columns: str):
        self._rows, self._columns = rows, columns
        pairs_df = project(
            drop_incomplete_rows(df, [rows, columns]),
            {"_row": sql.name(rows), "_column": sql.name(columns)},
        )
        self._counts = materialize_with_metrics(
            aggregate(pairs_df, ["_row", "_column"], {"n": "count(*)"}),
            total="coalesce(sum(n), 0)",
        )

    def cells(self) -> DataFrame:
        """Return ``observed`` and ``expected`` counts for every pair of levels, including pairs that never occur."""
        return self._named(self._cells())

    def with_margins(self) -> DataFrame:
        """Return the count ``n`` of every cell and total, labelled by ``kind``. A null level marks a total."""
        counts_df = self._counts.table
        result_df = self._cells().selectExpr(
            "'cell' AS kind", "_row", "_column", "observed AS n"
        )
        for kind, group_cols in {
            "row_total": ["_row"],
            "column_total": ["_column"],
            "grand_total": [],
        }.items():
            totals_df = aggregate(
                counts_df, group_cols, {"n": "coalesce(sum(n), 0)"}
            ).selectExpr(f"'{kind}' AS kind", "*")
            result_df = result_df.unionByName(totals_df, allowMissingColumns=True)
        return self._named(result_df)

    def wide(
        self,
        total_label: str | None = None,
        row_levels: Sequence = (),
        column_levels: Sequence = (),
    ) -> DataFrame:
        """Pivot to wide format, with one row per row level and one column per column level. Columns are sorted.

        ``row_levels`` and ``column_levels`` are included even if absent from the data. With ``total_label``, row
        levels are cast to string, and the margins are added as a final column and an extra row with that label.
        """
        counts_df, spark = self._counts.table, self._counts.table.sparkSession
        max_levels = MAX_LEVELS.get(spark)
        observed_levels = [
            level
            for (level,) in counts_df.select("_column")
            .distinct()
            .limit(max_levels + 1)
            .collect()
        ]
        if len(observed_levels) > max_levels:
            raise ValueError(
                f"{self._columns!r} has over {max_levels} levels. Group them, or raise {MAX_LEVELS.key}."
            )
        levels = sorted({*observed_levels, *column_levels})

        placeholder_rows = [{"_row": level} for level in row_levels]
        counts_df = counts_df.unionByName(
            create_literal_df(
                spark, placeholder_rows, counts_df.select("_row").schema.toDDL()
            ),
            True,
        )
        count_by_level = {
            str(level): when(col("_column") == level, col("n")).otherwise(0)
            for level in levels
        }
        agg_exprs = [F.sum(count).alias(name) for name, count in count_by_level.items()]
        if total_label is not None:
            counts_df = counts_df.withColumn(
                "_row", explode(array(col("_row").cast("string"), lit(total_label)))
            )
            agg_exprs.append(F.sum(coalesce("n", lit(0))).alias(total_label))
        return (
            counts_df.groupBy(col("_row").alias(self._rows))
            .agg(F.count("*").alias("_n"), *agg_exprs)
            .drop("_n")
        )

    def _cells(self) -> DataFrame:
        """Build the full grid by exploding the lower-cardinality column's levels, which must not exceed ``MAX_LEVELS``."""
        counts_df = self._counts.table
        metrics = self._counts.figures
        n_levels = counts_df.selectExpr(
            "count(DISTINCT _column) AS _column", "count(DISTINCT _row) AS _row"
        ).first()
        low_card_col, high_card_col = sorted(
            ["_column", "_row"], key=n_levels.asDict().get
        )
        max_levels = MAX_LEVELS.get(counts_df.sparkSession)
        if n_levels[low_card_col] > max_levels:
            raise ValueError(
                f"{self._rows!r} and {self._columns!r} both have over {max_levels} levels, too many to list every empty"
                f" cell. Group their levels, or raise {MAX_LEVELS.key}."
            )
        low_card_totals_df = aggregate(
            counts_df, [low_card_col], {"_short_total": "sum(n)"}
        )
        low_card_levels = low_card_totals_df.selectExpr(
            f"collect_list(struct({low_card_col}, _short_total))"
        ).scalar()
        grid_df = aggregate(
            counts_df, [high_card_col], {"_long_total": "sum(n)"}
        ).withColumn("_levels", low_card_levels)
        return (
            grid_df.selectExpr(high_card_col, "_long_total", "inline(_levels)")
            .join(counts_df, ["_row", "_column"], "left")
            .selectExpr(
                "_row",
                "_column",
                "coalesce(n, 0) AS observed",
                f"try_divide(CAST(_long_total AS DOUBLE) * _short_total, {metrics['total']}) AS expected",
            )
        )

    def _named(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"_row": self._rows, "_column": self._columns})


def flag_rates(
    df: DataFrame, flags: Sequence[str], class_col: str, total_label: str | None = None
) -> DataFrame:
    """Cross-tabulate each 0/1 flag against a class column. Returns one row per ``variable`` and class with:

    - n_flag0, n_flag1 and their sum n, plus expected_flag0 and expected_flag1 under independence;
    - the flag's rate, its 95% normal confidence interval (ci_low, ci_high), and the overall_rate across all classes.

    With ``total_label``, classes are cast to string and each flag gets an extra row totalling all classes.
    """
    return format_flag_rates(count_flags(df, flags, class_col), class_col, total_label)


def count_flags(df: DataFrame, flags: Sequence[str], class_col: str) -> DataFrame:
    """Count rows per ``variable`` and class: ``n`` where the flag is 0 or 1, and ``n_flag1`` where it is 1."""
    melted_df = melt(
        drop_incomplete_rows(df, [class_col]), [class_col], flags, "variable", "_flag"
    ).filter("_flag IN (0, 1)")
    return aggregate(
        melted_df,
        ["variable", class_col],
        {"n": "count(*)", "n_flag1": "count_if(_flag = 1)"},
    )


def format_flag_rates(
    counts_df: DataFrame, class_col: str, total_label: str | None = None
) -> DataFrame:
    """Convert the output of :func:`count_flags` to the format returned by :func:`flag_rates`."""
    flag_totals_df = aggregate(
        counts_df, ["variable"], {"_total": "sum(n)", "_ones": "sum(n_flag1)"}
    )
    if total_label is not None:
        total_rows_df = flag_totals_df.selectExpr(
            "variable", sql.text(total_label), "_total", "_ones"
        )
        counts_df = with_expressions(
            counts_df, {class_col: f"CAST({sql.name(class_col)} AS STRING)"}
        ).union(total_rows_df)

    margin_of_error = f"{sql.double(Z_95)} * sqrt(try_divide(n_flag1 / n * ((n - n_flag1) / n), n - 1))"
    return counts_df.join(broadcast(flag_totals_df), "variable").selectExpr(
        "variable",
        sql.name(class_col),
        "n - n_flag1 AS n_flag0",
        "n_flag1",
        "n",
        "CAST(n AS DOUBLE) * (_total - _ones) / _total AS expected_flag0",
        "CAST(n AS DOUBLE) * _ones / _total AS expected_flag1",
        "n_flag1 / n AS rate",
        f"n_flag1 / n - {margin_of_error} AS ci_low",
        f"n_flag1 / n + {margin_of_error} AS ci_high",
        "_ones / _total AS overall_rate",
    )
