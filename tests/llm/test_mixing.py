import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from siftframe.llm.jobs import source_mix
from siftframe.llm.mixing import MAX_SOURCES, MixConfig, mix, pivotal_sample, plan_mix
from tests.comparing import assert_same_rows
from tests.conftest import create_session_with_settings
from tests.llm.made_up_documents import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    make_documents_df,
    load_rows_by_doc_id,
    generate_text,
    collect_dicts,
    with_conflicting_columns,
    words_of,
)


def compute_expected_targets(sizes: dict) -> dict:
    """Allocate words by cyclic 5:2:1 weights, cap each source at 3x its size and redistribute any excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, excess = dict.fromkeys(sources, 0.0), sum(sizes.values())
    while excess > 1e-9:
        for source in sources:
            targets[source] += (
                excess * weights[source] / sum(weights[other] for other in sources)
            )
        excess = sum(max(targets[source] - 3 * sizes[source], 0) for source in sources)
        targets = {
            source: min(target, 3 * sizes[source]) for source, target in targets.items()
        }
        sources = [source for source in sources if targets[source] < 3 * sizes[source]]
    return targets


def assert_meets_targets(plan: list[dict]) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows, sampling_rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            row["copies"]
            in (
                {math.floor(sampling_rate), math.ceil(sampling_rate)}
                if row["size"]
                else {0}
            )
            for row in rows
        )
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2 + 1e-6


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(11)
    sources = rng.choices(
        ["hot", "B", "a", "\uff5e", "\U0001f600", None], [20, 1, 4, 3, 3, 3], k=400
    )
    return [
        (doc_id, generate_text(rng, rng.randrange(60)), source)
        for doc_id, source in enumerate(sources)
    ] + [(400, "", "wordless")]


def test_job_meets_source_targets(spark, given_dir):
    plan = collect_dicts(source_mix(spark, given_dir))
    docs = load_rows_by_doc_id(given_dir)
    assert_meets_targets(plan)
    assert {row["doc_id"]: row["size"] for row in plan} == {
        doc_id: len(words_of(row["text"])) for doc_id, row in docs.items()
    }
    assert all(
        row["taken"] == row["size"] * row["copies"] <= 3 * row["size"] for row in plan
    )


def test_small_fan_in_meets_targets_regardless_of_partitioning(spark):
    plan = collect_dicts(
        plan_mix(
            make_documents_df(spark, make_skewed_corpus()),
            MixConfig((5, 2, 1)),
            fan_in=5,
        )
    )
    assert_meets_targets(plan)
    repartitioned_plan = plan_mix(
        make_documents_df(spark, make_skewed_corpus()[::-1], 7),
        MixConfig((5, 2, 1)),
        fan_in=5,
    )
    assert_same_rows(repartitioned_plan, [row.values() for row in plan])
    reseeded_plan = plan_mix(
        make_documents_df(spark, make_skewed_corpus()), MixConfig((5, 2, 1), seed=1)
    ).collect()
    assert {row.doc_id: row.copies for row in reseeded_plan} != {
        row["doc_id"]: row["copies"] for row in plan
    }


@for_all(
    st.dictionaries(st.none() | st.text(max_size=2), st.integers(0, 10**6), max_size=9)
)
def test_targets_match_iterative_redistribution(sizes):
    targets = {
        source: float(target)
        for source, target in MixConfig((5, 2, 1)).targets(sizes).items()
    }
    assert targets == pytest.approx(compute_expected_targets(sizes))


def test_named_weights_exclude_unlisted_sources():
    config = MixConfig({"a": 3, "b": 1}, total_share=0.5, max_repeats=1)
    assert config.targets({"a": 100, "b": 500, "c": 400}) == {
        "a": 100,
        "b": 400,
        "c": 0,
    }


def test_pivotal_sample_preserves_total_and_inclusion_probabilities():
    rng = np.random.default_rng(12)
    sizes = np.array([40, 7, 7, 5, 3, 1, 0, 9])
    probabilities = np.array([0.3, 0.5, 0.9, 0.1, 0.6, 0.5, 0, 1])
    expected_sizes = (sizes * probabilities).tolist()
    samples = np.array(
        [
            pivotal_sample(sizes.tolist(), expected_sizes, draws)
            for draws in rng.random((20_000, 8)).tolist()
        ]
    )
    assert samples.sum(axis=1) == pytest.approx(sum(expected_sizes))
    assert ((samples > 0) & (samples < sizes)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) / np.maximum(sizes, 1) == pytest.approx(
        probabilities, abs=0.015
    )


def test_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [
        (doc_id, text, ["a", None][len(text or "") % 2])
        for doc_id, text in make_edge_case_documents()
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "size", "copies")
    plan = plan_mix(docs, MixConfig((1, 1), 1.5)).collect()
    mixed = collect_dicts(mix(docs, MixConfig((1, 1), 1.5)))
    assert_conflicting_columns_preserved(mixed)
    assert len(plan) == len(rows) and list(mixed[0]) == docs.columns
    planned_counts = Counter(
        (row.doc_id, row["size"], row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter(
            (row["doc_id"], len(words_of(row["text"])), row["source"]) for row in mixed
        )
        == planned_counts
    )


def test_exceeding_max_sources_raises(spark):
    with pytest.raises(ValueError, match=MAX_SOURCES.key):
        plan_mix(
            make_documents_df(
                create_session_with_settings(spark, {MAX_SOURCES.key: "2"}),
                make_skewed_corpus(),
            ),
            MixConfig((1,)),
        )


def test_empty_table(spark):
    assert plan_mix(make_documents_df(spark, []), MixConfig((1,))).collect() == []
