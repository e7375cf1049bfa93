"""Remove passages that already occur in an earlier document.

One shuffle hash-partitions the documents into chunks of bounded size, which are then read in three passes:

1. Each chunk sketches the distinct word windows of its documents, and the sketches merge into one count-min sketch.
2. Windows with an estimated count of two or more, which include all shared windows, are grouped by their 128-bit
   digest to find the smallest id that contains them. No other windows are shuffled.
3. Each chunk removes the windows that also occur under a smaller id.
"""

import math
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from siftframe.functions import sql
from siftframe.llm.batches import WordIndex, concat_ranges
from siftframe.llm.count_min import (
    PARTIAL_SKETCH_SCHEMA,
    REPEAT_MASK_SCHEMA,
    BlockedCountMin,
)
from siftframe.llm.expressions import WHITESPACE_CHARS, WORD_PATTERN, content
from siftframe.runtime.sizes import get_shuffle_partitions

# Less text than this is not worth the overhead of a separate chunk.
MIN_CHUNK_BYTES = 1 << 18

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
ROW_BYTES = 16

# Matches a word and its trailing whitespace; the first word also includes its leading whitespace.
PADDED_WORD_REGEX = re.compile(
    f"[{WHITESPACE_CHARS}]*{WORD_PATTERN}[{WHITESPACE_CHARS}]*".encode()
)

CANDIDATE_SCHEMA = "high BIGINT, low BIGINT, place BIGINT, doc_id BIGINT"
RESULT_SCHEMA = "kept STRING, n_words BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start: INT, stop: INT>>"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    doc_id: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = 4 << 20,
    counters_per_byte: float = 1.25,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also occurs under a smaller id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the half-open, zero-based ranges of removed
    words. Each word is removed with its trailing whitespace, and the remaining text keeps its layout. Windows are
    matched against the input, so a passage counts as an occurrence even where it is itself removed.

    All rows are returned. Repeats within a document, or between rows with the same id, are kept. A row with a null id
    is unchanged and causes no removals from other rows. A null text stays null and has no words.

    ``chunk_bytes`` is the amount of text a task holds at once; memory usage is about 30 times that. Increase it for
    corpora over 5 TB, so that a chunk still has many counters in each sketch block. ``counters_per_byte`` sets the
    sketch width; at the default about 1.5% of unique windows are false positives. Neither changes the result.
    """
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}.")
    n_bytes = docs.selectExpr(
        f"coalesce(sum(octet_length({content(text)}) + {ROW_BYTES}L), 1)"
    ).first()[0]
    n_tasks = min(
        get_shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / MIN_CHUNK_BYTES)
    )
    n_chunks = max(math.ceil(n_bytes / chunk_bytes), n_tasks)
    count_min = BlockedCountMin.of_width(
        math.ceil(n_bytes * counters_per_byte), n_tasks
    )

    chunk_id = (
        f"CAST(pmod(xxhash64({sql.name(doc_id)}, {sql.name(text)}), {n_chunks}) AS INT)"
    )
    chunked_df = docs.selectExpr(f"{chunk_id} AS chunk", "struct(*) AS document")
    schema = StructType(
        [chunked_df.schema["document"], *StructType.fromDDL(RESULT_SCHEMA)]
    )

    def build_sketch(rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, doc_id, text, window)
        return count_min.sketch(chunk.number, chunk.digests_once_per_id())

    def merge_sketches(partial_sketches: pa.Table) -> pa.Table:
        return count_min.merge(partial_sketches)

    def find_candidates(rows: pa.Table, repeat_masks: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, doc_id, text, window)
        return chunk.candidates(count_min.may_repeat(chunk.digests, repeat_masks))

    def remove_windows(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        starts = duplicates["starts"].combine_chunks().flatten().to_numpy()
        return (
            _Chunk(rows, doc_id, text, window)
            .without(starts)
            .cast(to_arrow_schema(schema))
        )

    chunks = chunked_df.groupBy("chunk")
    masks_df = (
        chunks.applyInArrow(build_sketch, PARTIAL_SKETCH_SCHEMA)
        .groupBy("block")
        .applyInArrow(merge_sketches, REPEAT_MASK_SCHEMA)
    )
    candidates_df = chunks.cogroup(masks_df.groupBy("chunk")).applyInArrow(
        find_candidates, CANDIDATE_SCHEMA
    )
    result_df = chunks.cogroup(
        _find_duplicate_windows(candidates_df).groupBy("chunk")
    ).applyInArrow(remove_windows, schema)

    added_cols = ["n_words", "n_removed", "removed_spans"]
    input_cols = [column for column in docs.columns if column.lower() not in added_cols]
    select_exprs = [
        "kept" if column == text else f"document.{sql.name(column)}"
        for column in input_cols
    ]
    return result_df.selectExpr(*select_exprs, *added_cols).toDF(
        *input_cols, *added_cols
    )


def _find_duplicate_windows(candidates_df: DataFrame) -> DataFrame:
    """Return, per chunk, the start indices of the windows that also occur under a smaller id.

    Each digest group contains at most one id per chunk.
    """
    first_id_df = candidates_df.selectExpr(
        "place", "doc_id", "min(doc_id) OVER (PARTITION BY high, low) AS first_id"
    )
    duplicates_df = first_id_df.where("doc_id IS NULL OR doc_id > first_id")
    starts_df = duplicates_df.selectExpr(
        "CAST(shiftright(place, 32) AS INT) AS chunk",
        "CAST(place & 4294967295 AS INT) AS start",
    )
    return starts_df.groupBy("chunk").agg(collect_list("start").alias("starts"))


def _is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


class _Chunk:
    """A chunk's documents, sorted deterministically so that word indices are the same in every pass."""

    def __init__(self, rows: pa.Table, doc_id: str, text: str, window: int):
        self.number = rows["chunk"][0].as_py()
        self._window = window
        documents = rows["document"].combine_chunks()
        table = pa.table(
            {
                "id": documents.field(doc_id),
                "text": documents.field(text),
                "at": np.arange(len(rows)),
            }
        )
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self._documents = documents
        self._order = table["at"].to_numpy()
        self._texts = table["text"].combine_chunks()
        self._words = WordIndex(self._texts.fill_null(""))
        self._ids = table["id"].cast(pa.int64()).fill_null(0).to_numpy()
        self._n_windows = (
            np.maximum(self._words.counts - window + 1, 0)
            * table["id"].is_valid().to_numpy()
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        return concat_ranges(self._words.first, self._n_windows)

    @cached_property
    def digests(self) -> np.ndarray:
        """The 128-bit digest of each window, as two 64-bit halves."""
        digests = map(
            xxhash.xxh3_128_digest,
            self._words.runs(self._starts, self._starts + self._window),
        )
        return np.fromiter(digests, "S16", len(self._starts)).view("<u8").reshape(-1, 2)

    def digests_once_per_id(self) -> np.ndarray:
        """Deduplicate the digests per id. Repeats within an id cause no removals, so the sketch need not count them."""
        high, low = self.digests.view(np.int64).T
        ids = np.repeat(self._ids, self._n_windows)
        order = np.argsort(high ^ ids)
        return self.digests[order[_is_group_start(high[order], low[order], ids[order])]]

    def candidates(self, may_repeat: np.ndarray) -> pa.Table:
        """Return the windows selected by ``may_repeat``. ``place`` packs the chunk id and the first word's index.

        A window that occurs under a smaller id within this chunk is a known duplicate. It is emitted with a null id and
        a unique key to avoid skew, so even a passage that fills a third of the corpus produces a small group.
        """
        high, low = self.digests[may_repeat].view(np.int64).T.copy()
        ids = np.repeat(self._ids, self._n_windows)[may_repeat]
        positions = (self.number << 32) + self._starts[may_repeat]

        # The sort is stable, so each group of equal digests starts with its smallest id.
        order = np.lexsort((low, high))
        is_start = _is_group_start(high[order], low[order])
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order] = ids[order] > ids[order[is_start]][np.cumsum(is_start) - 1]
        high[is_duplicate], low[is_duplicate] = positions[is_duplicate], 0
        # Keep the rows in text order, where their ids and positions compress much better.
        return pa.table(
            {
                "high": high,
                "low": low,
                "place": positions,
                "doc_id": pa.array(ids, mask=is_duplicate),
            }
        )

    def without(self, starts: np.ndarray) -> pa.Table:
        """Return every document with its remaining text after removing the windows at the given start indices."""
        coverage_deltas = np.zeros(self._words.counts.sum() + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self._window] -= 1
        cleaned_texts, spans = zip(*self._cut(np.cumsum(coverage_deltas) > 0))
        return pa.table(
            {
                "document": self._documents.take(self._order),
                "kept": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                "n_words": self._words.counts,
                "n_removed": pa.array(
                    [
                        sum(stop - start for start, stop in doc_spans)
                        for doc_spans in spans
                    ],
                    pa.int64(),
                ),
                "removed_spans": pa.array(spans, SPANS_TYPE),
            }
        )

    def _cut(
        self, is_removed: np.ndarray
    ) -> Iterator[tuple[bytes | None, list[tuple[int, int]]]]:
        texts = self._texts.cast(pa.large_binary()).to_pylist()
        for text, offset, count in zip(texts, self._words.first, self._words.counts):
            mask = is_removed[offset : offset + count]
            if not mask.any():
                yield text, []
                continue
            spans = (
                np.flatnonzero(np.diff(mask, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            )
            kept_words = [
                word
                for word, removed in zip(PADDED_WORD_REGEX.findall(text), mask.tolist())
                if not removed
            ]
            yield b"".join(kept_words), list(map(tuple, spans))
