import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from siftframe.llm.jobs import TEXT_COUNTS_SQL, quality_verdicts
from siftframe.llm.quality import (
    NgramRatio,
    QualityRules,
    evaluate_quality,
    with_text_counts,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up_documents import (
    assert_conflicting_columns_preserved,
    assert_native_and_shuffle_free,
    make_edge_case_documents,
    make_documents_df,
    load_rows_by_doc_id,
    generate_text,
    collect_dicts,
    run_reference_sql,
    with_conflicting_columns,
    words_of,
)


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def verdicts(spark, given_dir):
    return quality_verdicts(spark, given_dir).toArrow()


def test_job_matches_reference_sql(verdicts, given_dir):
    expected = run_reference_sql(TEXT_COUNTS_SQL, given_dir)
    assert verdicts.select(expected.column_names).schema.types == expected.schema.types
    assert_same_rows(verdicts.select(expected.column_names), expected)


def test_job_rejects_documents_failing_base_rules(verdicts):
    assert {(row["base_failed"], row["kept"]) for row in verdicts.to_pylist()} == {
        (1, 0),
        (0, 0),
        (0, 1),
    }


def test_model_predicts_held_out_labels(spark, given_dir):
    labels = load_rows_by_doc_id(given_dir, "labels")
    docs = spark.read.parquet(f"{given_dir}/documents.parquet")
    trusted_df = docs.filter(
        docs.doc_id.isin(
            [doc_id for doc_id, row in labels.items() if row["quality"] and doc_id % 2]
        )
    )
    evaluated_df = evaluate_quality(docs, NgramRatio.fit(trusted_df, docs))
    assert_native_and_shuffle_free(evaluated_df)
    held_out = [
        row
        for row in collect_dicts(
            evaluated_df.filter("doc_id % 2 = 0 AND NOT base_failed")
        )
        if row["doc_id"] in labels
    ]
    for quality in (0, 1):
        is_correct = [
            row["kept"] == quality
            for row in held_out
            if labels[row["doc_id"]]["quality"] == quality
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 5


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    rows = (
        make_edge_case_documents()
        + [(200 + n, generate_text(rng, n, vocabulary=4)) for n in range(40)]
        + [(300, "a bc d ab c d")]
    )
    expected = [(doc_id, text, *compute_quality_counts(text)) for doc_id, text in rows]
    assert_same_rows(with_text_counts(make_documents_df(spark, rows)), expected)


def test_log_ratio_matches_unhashed_multinomials(spark):
    trusted = ["a b a b c", "b c"]
    raw = ["a b a b c", "b c", "a !! b !!", "d", "", None]

    def extract_ngrams(*texts: str | None) -> list:
        return [
            ngram
            for words in map(words_of, texts)
            for ngram in [*words, *zip(words, words[1:])]
        ]

    scale = len(extract_ngrams(*trusted)) / len(extract_ngrams(*raw))
    log_ratios = {
        ngram: math.log(
            (extract_ngrams(*trusted).count(ngram) + 1)
            / (extract_ngrams(*raw).count(ngram) * scale + 1)
        )
        for ngram in extract_ngrams(*raw)
    }
    docs = make_documents_df(spark, enumerate(raw))
    model = NgramRatio.fit(
        make_documents_df(spark, enumerate(trusted)), docs, smoothing=1
    )
    for row in evaluate_quality(docs, model).collect():
        doc_log_ratios = [log_ratios[ngram] for ngram in extract_ngrams(row.text)]
        assert row.log_ratio == pytest.approx(
            sum(doc_log_ratios) / max(len(doc_log_ratios), 1), abs=1e-4
        )


def test_fit_within_matches_fit_on_separate_tables(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()),
        "in_trusted",
        "in_raw",
        "tokens",
    )
    is_trusted = expr("IF(doc_id % 3 = 0, NULL, doc_id % 3 = 1)")
    model = NgramRatio.fit_within(docs, is_trusted, n_buckets=101)
    assert model == NgramRatio.fit(docs.filter(is_trusted), docs, n_buckets=101)
    assert len(set(model.log_ratios)) > 1


def test_only_ascii_whitespace_separates_words(spark):
    code_points = [
        *range(0x21),
        0x7F,
        0x85,
        0xA0,
        0x1680,
        0x2003,
        0x2028,
        0x2029,
        0x3000,
        0xFEFF,
    ]
    counts_df = with_text_counts(
        make_documents_df(
            spark, [(code_point, f"a{chr(code_point)}b") for code_point in code_points]
        )
    )
    assert {row.doc_id for row in counts_df.collect() if row.n_words == 2} == {
        0x09,
        0x0A,
        0x0B,
        0x0C,
        0x0D,
        0x20,
    }


def test_thresholds_are_inclusive_and_other_columns_pass_through(spark):
    def make_distinct_words(n: int) -> str:
        return " ".join(f"w{i}" for i in range(n))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(30) + " x" * 30,
        make_distinct_words(29) + " x" * 30,
        None,
        "",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "kept", "N_WORDS", "log_ratio"
    )
    evaluated = collect_dicts(
        evaluate_quality(
            docs, NgramRatio((-0.5,)), QualityRules(min_log_ratio=-0.5)
        ).orderBy("doc_id")
    )
    assert_conflicting_columns_preserved(evaluated)
    assert [row["kept"] for row in evaluated] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_empty_trusted_corpus_gives_zero_log_ratios(spark):
    empty_df = make_documents_df(spark, [])
    assert set(
        NgramRatio.fit(
            empty_df, make_documents_df(spark, [(1, "some text")]), n_buckets=8
        ).log_ratios
    ) == {0}
    assert (
        evaluate_quality(
            empty_df, NgramRatio.fit(empty_df, empty_df, n_buckets=8)
        ).collect()
        == []
    )
