"""Sketch documents so that comparing two sketches identifies the paragraphs that differ, in pure Spark SQL.

A sketch is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011; Eppstein et al., "What's the
Difference?", 2011) of the distinct paragraphs' 64-bit digests. Each digest is added to one cell in each of three
rows. A cell holds a count, the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels the
shared paragraphs, however many there are. The difference is decoded by peeling: a pure cell (one with a single digest)
yields that digest, and removing it from its other cells exposes more pure cells, until the table is empty.

Tables are stored as sparse arrays of their non-empty cells, and each DataFrame row is processed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from siftframe.functions import sql
from siftframe.functions.columns import unique_column_name
from siftframe.llm.expressions import (
    WHITESPACE_CHARS,
    content,
    let,
    matches,
    with_column_once,
)

# A paragraph runs from the first non-whitespace character of a line to the end of that line.
PARAGRAPH_PATTERN = rf"[^{WHITESPACE_CHARS}][^\r\n]*"

SKETCH_ROWS = 3
SKETCH_WIDTH = 16

# Each retry quadruples the width. Empty cells are not stored, so the final width can exceed any paragraph count.
MAX_RETRIES = 16
MAX_PEELING_ROUNDS = 24

CELLS_TYPE = "ARRAY<STRUCT<cell: BIGINT, n: INT, digests: BIGINT, checksums: INT>>"
ITEMS_TYPE = "ARRAY<STRUCT<digest: BIGINT, n: INT>>"


def paragraph_digests(text: str) -> Column:
    """Return the digests of the distinct paragraphs in a text column."""
    return expr(_digests_sql(content(text)))


def with_sketch(
    docs: DataFrame,
    text: str = "text",
    output_col: str = "sketch",
    width: int = SKETCH_WIDTH,
) -> DataFrame:
    """Add a sketch of each text, with at most ``3 * width`` cells, that can decode about ``2 * width`` differences.

    The sketch depends only on the set of paragraphs. An empty or null text has no cells.
    """
    if not 1 <= width <= 1 << 24:
        raise ValueError(f"The width is 1 to {1 << 24} cells, not {width}.")
    return with_column_once(
        docs,
        output_col,
        expr(_sum_by_cell(_entries(_signed_items(content(text), 1), f"{width}L"))),
    )


def sketch_to_hex(sketch: str) -> Column:
    """Serialize a sketch as hexadecimal, with commas between a cell's fields and semicolons between cells."""
    fields = "hex(item.cell), hex(item.n), hex(item.digests), hex(item.checksums & 4294967295)"
    return expr(
        f"concat_ws(';', transform({sql.name(sketch)}, item -> concat_ws(',', {fields})))"
    )


def with_sketch_diff(
    df: DataFrame,
    sketch_cols: tuple[str, str],
    text_cols: tuple[str, str] | None = None,
    output_col: str = "difference",
    width: int = SKETCH_WIDTH,
) -> DataFrame:
    """Compare each row's old and new sketches of the given ``width``, and add the diff as a struct column.

    Its fields are ``removed`` and ``added``, the sorted digests of the paragraphs found only in the old or only in the
    new version; ``likeness``, the Jaccard similarity of the paragraph sets, or 1 if both are empty; and ``retries``.

    If too many paragraphs differ for peeling to finish, both sketches are rebuilt from ``text_cols``, wider on each
    retry. Without ``text_cols`` there is no retry, and the diff for that row is null. A null sketch counts as empty.
    """
    old_cells, new_cells = (
        f"coalesce({sql.name(sketch)}, array())" for sketch in sketch_cols
    )
    old_text, new_text = map(content, text_cols) if text_cols else ("''", "''")
    pair = f"struct({old_cells} AS old, {new_cells} AS new, {old_text} AS old_text, {new_text} AS new_text)"

    negated = f"transform(pair.new, item -> {_cell_struct('item.cell', '-item.n', 'item.digests', 'item.checksums')})"
    rebuilt = _entries(
        f"concat({_signed_items('pair.old_text', 1)}, {_signed_items('pair.new_text', -1)})",
        "width",
    )
    attempt = let(
        "struct(size(peeled.cells) = 0 AS is_done, peeled.items AS items, retry AS retries)",
        width=f"shiftleft({width}L, 2 * retry)",
        peeled=_peel_cells(
            _sum_by_cell(f"IF(retry = 0, concat(pair.old, {negated}), {rebuilt})"),
            "width",
        ),
    )
    initial_state = f"struct(false AS is_done, CAST(array() AS {ITEMS_TYPE}) AS items, 0 AS retries)"
    retries = f"sequence(0, {MAX_RETRIES if text_cols else 0})"
    last_attempt = f"aggregate({retries}, {initial_state}, (tried, retry) -> IF(tried.is_done, tried, {attempt}))"

    attempt_col = unique_column_name(df, "attempt")
    removed, added = (
        f"sort_array(filter({attempt_col}.items, item -> item.n = {sign}).digest)"
        for sign in (1, -1)
    )
    n_old = (
        f"aggregate({old_cells}, 0L, (total, item) -> total + item.n) DIV {SKETCH_ROWS}"
    )
    n_shared = f"{n_old} - size({removed})"
    n_union = f"{n_old} + size({added})"
    jaccard = f"IF({n_union} = 0, 1D, try_divide({n_shared}, {n_union}))"
    diff = f"struct({removed} AS removed, {added} AS added, {jaccard} AS likeness, {attempt_col}.retries AS retries)"
    decoded_df = with_column_once(df, attempt_col, expr(let(last_attempt, pair=pair)))
    return decoded_df.withColumn(
        output_col, expr(f"IF({attempt_col}.is_done, {diff}, NULL)")
    ).drop(attempt_col)


def _digests_sql(text: str) -> str:
    return f"array_distinct(transform({matches(text, PARAGRAPH_PATTERN)}, paragraph -> xxhash64(paragraph)))"


def _signed_items(text: str, sign: int) -> str:
    """Build SQL for a text's paragraph digests, each marked for insertion (1) or deletion (-1)."""
    return f"transform({_digests_sql(text)}, digest -> struct(digest AS digest, {sign} AS n))"


def _cell_struct(index: str, count: str, digests: str, checksums: str) -> str:
    return f"struct({index} AS cell, {count} AS n, {digests} AS digests, {checksums} AS checksums)"


def _cell_index(digest: str, row: int | str, width: str) -> str:
    return f"{row} * {width} + pmod(xxhash64({digest}, {width}, CAST({row} AS INT)), {width})"


def _entries(items: str, width: str) -> str:
    """Build SQL that expands each item into one cell entry per sketch row."""
    indices = [_cell_index("item.digest", row, width) for row in range(SKETCH_ROWS)]
    cells = [
        _cell_struct(index, "item.n", "item.digest", "hash(item.digest)")
        for index in indices
    ]
    return f"flatten(transform({items}, item -> array({', '.join(cells)})))"


def _sum_by_cell(entries: str) -> str:
    """Build SQL that aggregates entries by cell. Sorting makes a cell's entries adjacent, so the cost is O(n log n)."""
    entry = "ordered[member]"
    merged = _cell_struct(
        "total.cell",
        f"total.n + {entry}.n",
        f"total.digests ^ {entry}.digests",
        f"total.checksums ^ {entry}.checksums",
    )
    run_sum = f"aggregate(sequence(edges[run] + 1, stop - 1), ordered[edges[run]], (total, member) -> {merged})"
    cell_sum = f"IF(stop = edges[run] + 1, ordered[stop - 1], {run_sum})"
    sums = f"transform(slice(edges, 2, size(edges)), (stop, run) -> {cell_sum})"
    is_boundary = (
        "at = 0 OR at = size(ordered) OR ordered[at].cell != ordered[at - 1].cell"
    )
    return let(
        f"filter({sums}, item -> item.n != 0 OR item.digests != 0 OR item.checksums != 0)",
        ordered=f"sort_array({entries})",
        edges=f"filter(sequence(0, size(ordered)), at -> {is_boundary})",
    )


def _peel_cells(cells: str, width: str) -> str:
    """Build SQL that peels all pure cells in each round, yielding the decoded ``items`` and remaining ``cells``."""
    index_matches = (
        f"item.cell = {_cell_index('item.digests', f'(item.cell DIV {width})', width)}"
    )
    pure_cells = f"filter(state.cells, item -> abs(item.n) = 1 AND item.checksums = hash(item.digests) AND {index_matches})"
    removals = _entries(
        "transform(freed, item -> struct(item.digest AS digest, -item.n AS n))", width
    )
    next_state = _peeling_state(
        _sum_by_cell(f"concat(state.cells, {removals})"),
        "concat(state.items, freed)",
        "true",
    )
    peel_round = let(
        f"IF(size(freed) > 0, {next_state}, {_peeling_state('state.cells', 'state.items', 'false')})",
        freed=f"array_distinct(transform({pure_cells}, item -> struct(item.digests AS digest, item.n AS n)))",
    )
    initial_state = _peeling_state(
        f"CAST({cells} AS {CELLS_TYPE})", f"CAST(array() AS {ITEMS_TYPE})", "true"
    )
    rounds = f"sequence(1, {MAX_PEELING_ROUNDS})"
    return f"aggregate({rounds}, {initial_state}, (state, turn) -> IF(state.moves, {peel_round}, state))"


def _peeling_state(cells: str, items: str, made_progress: str) -> str:
    return f"struct({cells} AS cells, {items} AS items, {made_progress} AS moves)"
