"""Range-partition each group's values into small cells to compute exact quantiles and ranks at scale.

A cell is a range of one group's values, stored with its row count and the number of rows below it. A row's position
in its group is the cell's offset plus its position within the cell, so no sort is ever larger than one cell.

Cells are built from counts alone. The first pass counts rows in fixed log-scale buckets (slots). Each later pass splits
only the cells that are still oversized and puts one pivot value from each in its own cell, which quickly isolates heavy
hitters, such as a value in a third of the rows. A single-valued cell needs no sorting, so it has no size limit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftframe.functions import sql
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.joins import broadcast_or_salted_join
from siftframe.operators.reshaping import aggregate, with_expressions, melt_numbered
from siftframe.runtime.limits import MAX_SORT_ROWS
from siftframe.runtime.workspace import (
    MaterializedTable,
    materialize,
    materialize_with_metrics,
)

# First-pass slots, 64 per factor of e. No double has a logarithm below -745, so slot numbers are monotonic in the
# value, including across zero, and a group of any size has fewer than 200,000 slots.
LOGARITHMIC_SLOT = (
    "CAST(signum(_value) * least(ln(abs(_value)) + 746, 1500) * 64 AS INT)"
)
SLOT_EDGE = "signum(_slot) * exp(abs(_slot) / 64 - 746)"

# Slots within an oversized cell: equal-width subranges get odd numbers, and the pivot value gets an even number.
LINEAR_SLOT = (
    "_cell.first_slot + 2 * floor(try_divide(_value - _cell.low, _cell.high - _cell.low) * _cell.parts)"
    " + CAST(signum(_value - _cell.pivot) AS BIGINT)"
)
MIN_PARTS, MAX_PARTS = 16, 4096

# Each cell gets a unique block of slot numbers: 20 bits for the partition id, 29 for the row and 14 for the slot.
FIRST_SLOT = "shiftleft(bigint(spark_partition_id()), 43) + shiftleft(monotonically_increasing_id() % (1L << 29), 14)"

# In very large groups, cells may grow to MAX_GROWTH times the sort limit, which keeps the cell table small.
MAX_GROWTH, CELLS_BEFORE_GROWTH = 32, 16_384

CELL_AGGREGATES = {
    "_n": "count(_value)",
    "_low": "min(_value)",
    "_high": "max(_value)",
    "_pivot": "first(_value)",
}


def quantile_position(n: str, point: str, out_of: int) -> str:
    """Return SQL for a quantile's 0-based index in ``n`` sorted values. A fractional index lies between two values."""
    return f"(({n} - 1) * {point} / {out_of})"


class CellIndex:
    """Index of the cells for each measure and group, with one materialized table per counting pass in ``levels``.

    Each table has the ``keys`` (measure index, then grouping columns), the cell's ``_slot`` and a ``_cell`` struct:

    - ``below``, ``n`` and ``total``: the number of values below the cell, in the cell, and in its group;
    - ``low`` and ``high``: the cell's minimum and maximum value;
    - ``parts``, ``pivot`` and ``first_slot``: how the next pass splits the cell; ``parts`` is null for a leaf cell;
    - ``wanted``: the sorted-order positions in the cell that the quantiles need, 0-based within the group.

    With ``moments``, the first table also has a per-group ``_moments`` struct: mean, std, min_value, max_value.
    """

    def __init__(
        self,
        df: DataFrame,
        measures: Sequence[str],
        by: Sequence[str] = (),
        points: Sequence[float] | None = None,
        out_of: int = 1,
        max_share: float | None = None,
        moments: bool = False,
    ):
        """Build the index, running counting passes until no cell is oversized.

        With ``points``, only the cells needed for the quantiles ``point / out_of`` are kept. ``max_share`` limits
        cell size to a fraction of the group instead of the per-task sort limit.
        """
        self.keys = ["_measure", *by]
        self.values = melt_numbered(
            drop_incomplete_rows(df, by), by, measures, "_measure", "_value"
        )
        self._points, self._out_of = points, out_of
        if max_share is None:
            max_sort_rows = MAX_SORT_ROWS.get(df.sparkSession)
            self._capacity = f"least(greatest(_total / {CELLS_BEFORE_GROWTH}, {max_sort_rows}), {max_sort_rows * MAX_GROWTH})"
        else:
            self._capacity = f"greatest(_total * {sql.double(max_share)}, 1)"

        self.levels: list[MaterializedTable] = []
        self._add_level(
            self._count_groups_with_moments() if moments else self._count_groups()
        )
        if points is not None and self.levels[0].figures["n_crowded"]:
            # Quantiles need only the few values in the retained cells, so materialize that subset for later passes.
            self.values = materialize(
                self.locate(self.values).filter("_cell.low < _cell.high").drop("_cell")
            )
        while self.levels[-1].figures["n_crowded"]:
            self._add_level(self._count_crowded_cells())

    @property
    def unsorted_measures(self) -> set[int]:
        """Indices of measures with a leaf cell of multiple distinct values. The rest resolve from the index alone."""
        return {
            measure for level in self.levels for measure in level.figures["unsorted"]
        }

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the deepest ``_cell`` containing each row's ``_value``, or null. ``df`` must have the ``keys`` columns."""
        columns = sql.names(df.columns)
        first_level, *deeper_levels = self.levels
        cells_df = first_level.table.selectExpr(*sql.names(self.keys), "_slot", "_cell")
        slotted_df = df.selectExpr("*", f"{LOGARITHMIC_SLOT} AS _slot")
        df = broadcast_or_salted_join(
            slotted_df, cells_df, [*self.keys, "_slot"], first_level.n_bytes, "left"
        ).selectExpr(*columns, "_cell")
        for level in deeper_levels:
            slotted_df = df.selectExpr(
                "*", f"IF(_cell.parts IS NULL, NULL, {LINEAR_SLOT}) AS _slot"
            )
            df = broadcast_or_salted_join(
                slotted_df,
                level.table.selectExpr("_slot", "_cell AS _inner"),
                ["_slot"],
                level.n_bytes,
                "left",
            )
            df = df.selectExpr(
                *columns, "IF(_cell.parts IS NULL, _cell, _inner) AS _cell"
            )
        return df

    @property
    def _over_group(self) -> str:
        return f"OVER (PARTITION BY {', '.join(sql.names(self.keys))})"

    def _count_groups(self) -> DataFrame:
        slotted_df = self.values.selectExpr("*", f"{LOGARITHMIC_SLOT} AS _slot")
        counts_df = aggregate(slotted_df, [*self.keys, "_slot"], CELL_AGGREGATES)
        return counts_df.selectExpr(
            "*", "0L AS _offset", f"sum(_n) {self._over_group} AS _total"
        )

    def _count_groups_with_moments(self) -> DataFrame:
        """Count rows per slot and pool the per-cell moments into group moments, which avoids an extra scan."""
        slotted_df = self.values.selectExpr("*", f"{LOGARITHMIC_SLOT} AS _slot")
        # Subtract the slot edge to preserve precision for large values with a small variance, such as ids.
        shifted_df = slotted_df.selectExpr("*", f"_value - {SLOT_EDGE} AS _shifted")
        moment_aggs = {
            "_sum": "sum(_value)",
            "_shifted_sum": "sum(_shifted)",
            "_variance": "var_pop(_shifted)",
        }
        counts_df = aggregate(
            shifted_df, [*self.keys, "_slot"], CELL_AGGREGATES | moment_aggs
        )

        group_window = self._over_group
        group_aggs = {
            "_total": "sum(_n)",
            "_total_sum": "sum(_sum)",
            "_min": "min(_low)",
            "_max": "max(_high)",
        }
        counts_df = counts_df.selectExpr(
            "*",
            *[f"{expr} {group_window} AS {name}" for name, expr in group_aggs.items()],
        )
        mean = "IF(_min = _max, _min, try_divide(_total_sum, _total))"
        cell_deviation = f"{SLOT_EDGE} - {mean} + try_divide(_shifted_sum, _n)"
        sum_of_squares = (
            f"sum(_n * (_variance + pow({cell_deviation}, 2))) {group_window}"
        )
        std = f"CASE WHEN _total < 2 THEN NULL WHEN _min = _max THEN 0D ELSE sqrt({sum_of_squares} / (_total - 1)) END"
        pooled_moments = f"struct({mean} AS mean, {std} AS std, _min AS min_value, _max AS max_value)"
        return counts_df.selectExpr(
            "*", "0L AS _offset", f"{pooled_moments} AS _moments"
        )

    def _count_crowded_cells(self) -> DataFrame:
        oversized_df = self.locate(self.values).filter("_cell.parts IS NOT NULL")
        slotted_df = with_expressions(
            oversized_df,
            {"_slot": LINEAR_SLOT, "_offset": "_cell.below", "_total": "_cell.total"},
        )
        return aggregate(
            slotted_df, [*self.keys, "_offset", "_total", "_slot"], CELL_AGGREGATES
        )

    def _add_level(self, counts_df: DataFrame) -> None:
        """Append a level of cells built from per-slot counts. ``_offset`` counts the values below the parent cell."""
        sibling_window = f"PARTITION BY {', '.join(sql.names(self.keys))}, _offset ORDER BY _slot ROWS UNBOUNDED PRECEDING"
        # Split into enough parts to fit the capacity. A cell with a large fraction of its group gets more, to save passes.
        n_parts = f"greatest(4 * _n / {self._capacity}, least(2 * {MAX_PARTS} * (_n / _total), _n / 256), {MIN_PARTS})"
        cells_df = counts_df.selectExpr(
            "*",
            f"_offset + sum(_n) OVER ({sibling_window}) - _n AS _below",
            f"IF(_n > {self._capacity} AND _low < _high, least(ceil({n_parts}), {MAX_PARTS}), NULL) AS _parts",
        )
        fields = [
            f"_{field} AS {field}"
            for field in ("below", "n", "total", "low", "high", "parts", "pivot")
        ]
        fields.append(f"{FIRST_SLOT} AS first_slot")
        if self._points is not None:
            cells_df = self._keep_wanted(cells_df)
            fields.append("_wanted AS wanted")

        moment_cols = ["_moments"] if "_moments" in counts_df.columns else []
        level = materialize_with_metrics(
            cells_df.selectExpr(
                *sql.names(self.keys),
                "_slot",
                f"struct({', '.join(fields)}) AS _cell",
                *moment_cols,
            ),
            n_crowded="count(_cell.parts)",
            unsorted="collect_set(IF(_cell.parts IS NULL AND _cell.low < _cell.high, _measure, NULL))",
        )
        self.levels.append(level)

    def _keep_wanted(self, cells_df: DataFrame) -> DataFrame:
        """Keep the cells with the values on either side of a quantile, and the empty cell of each all-missing group."""
        position = quantile_position("_total", "_point", self._out_of)
        matched_df = (
            cells_df.selectExpr(
                "*", f"explode({sql.double_array_literal(self._points)}) AS _point"
            )
            .filter(
                f"({position} > _below - 1 AND {position} < _below + _n) OR _total = 0"
            )
            .selectExpr(
                "*", f"explode(array(floor({position}), ceil({position}))) AS _at"
            )
        )
        position_if_in_cell = "IF(_at >= _below AND _at < _below + _n, _at, NULL)"
        return aggregate(
            matched_df,
            cells_df.columns,
            {"_wanted": f"collect_set({position_if_in_cell})"},
        )
