import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from siftframe.llm.count_min import BlockedCountMin
from siftframe.llm.jobs import REPEATED_PASSAGES_SQL, repeated_passages
from siftframe.llm.passages import remove_repeated_passages
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.made_up_documents import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    collect_dicts,
    run_reference_sql,
    with_conflicting_columns,
    words_of,
)


def brute_force_remove_passages(rows, window):
    def extract_ngrams(text):
        words = words_of(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in extract_ngrams(text):
            first_doc_id.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and first_doc_id[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        yield doc_id, len(words_of(text)), len(
            removed_positions
        ), remaining_words, sorted(removed_positions)


def test_job_matches_reference_sql_with_single_file_scan(spark, given_dir):
    result = repeated_passages(spark, given_dir)
    assert_same_rows(
        result.collect(), run_reference_sql(REPEATED_PASSAGES_SQL, given_dir)
    )
    assert get_executed_plan(result).split("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    "window, chunk_bytes, counters_per_byte",
    [(13, 20_000, 1.25), (4, 10**9, 1.25), (1, 50_000, 0.0001)],
)
def test_matches_brute_force_across_chunk_and_sketch_sizes(
    spark, window, chunk_bytes, counters_per_byte
):
    rng = random.Random(2)
    shared_passages = [generate_text(rng, n) for n in (12, 13, 14, 60)]
    rows = make_edge_case_documents() + [
        (
            200 + n,
            f"{generate_text(rng, n % 20)} {rng.choice(shared_passages).replace(' ', ' ' * (1 + n % 2))} {generate_text(rng, n % 3)}",
        )
        for n in range(150)
    ]
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows),
        window,
        chunk_bytes=chunk_bytes,
        counters_per_byte=counters_per_byte,
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            words_of(row.text),
            [i for span in row.removed_spans for i in range(*span)],
        )
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(actual, brute_force_remove_passages(rows, window))


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " x\n\na\tb  c y\nz "), (3, "b c y"), (4, None), (5, "")]
    deduplicated = collect_dicts(
        remove_repeated_passages(
            with_conflicting_columns(make_documents_df(spark, rows), "N_REMOVED"), 3
        ).orderBy("doc_id")
    )
    assert_conflicting_columns_preserved(deduplicated)
    assert [(row["text"], row["n_removed"]) for row in deduplicated] == [
        ("a b c", 0),
        (" x\n\ny\nz ", 3),
        ("", 3),
        (None, 0),
        ("", 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "too short")]])
def test_input_without_full_window_is_unchanged(spark, rows):
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_removed"),
        [(*row, 0) for row in rows],
    )


def test_sketch_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 2**64, (20_000, 2), np.uint64)
    chunks = np.array_split(
        rng.permutation(
            np.concatenate([items, items[:500], np.tile(items[:1], (600, 1))])
        ),
        7,
    )
    sketch = BlockedCountMin.of_width(8 * len(items), min_blocks=5)
    partial_sketches = pa.concat_tables(
        sketch.sketch(chunk_id, chunk) for chunk_id, chunk in enumerate(chunks)
    )
    merged = pa.concat_tables(
        sketch.merge(partial_sketches.filter(pc.field("block") == block))
        for block in range(5)
    )
    candidate_masks = [
        sketch.may_repeat(chunk, merged.filter(pc.field("chunk") == chunk_id))
        for chunk_id, chunk in enumerate(chunks)
    ]

    counts = Counter(np.concatenate(chunks)[:, 0].tolist())
    is_repeat = np.array(
        [counts[item] > 1 for item in np.concatenate(chunks)[:, 0].tolist()]
    )
    assert np.concatenate(candidate_masks)[is_repeat].all()
    assert np.concatenate(candidate_masks)[~is_repeat].mean() < 0.02
