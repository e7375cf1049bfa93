"""The insults and threats in this file are made up for the tests."""

import itertools
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siftframe.llm.grammar import SYMBOLS, Transducer
from siftframe.llm.jobs import toxicity_scores
from siftframe.llm.lexicon import ENGLISH_LEXICON
from siftframe.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, drop_toxic
from tests.comparing import assert_same_rows, make_df
from tests.llm.made_up_documents import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    make_documents_df,
    load_rows_by_doc_id,
    generate_text,
    collect_dicts,
    with_conflicting_columns,
)

TOXIC_TEXTS = [
    "You are such an IDIOT",
    "What a moron",
    "I will hurt you.",
    "We\u2019ll kill your family",
    "You are not clever but stupid",
    "That is not all. Idiot!",
    "Someone said hello; you loser",
]

NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren\u2019t stupid",
    "The article said the mayor was an idiot.",
    "I will never hurt you",
    "I will kill the process before you leave",
    "Sharp edges hurt you",
    "A sentence about oxymorons",
]


@pytest.fixture(scope="module")
def untrained(spark) -> dict[str, dict]:
    return {
        row["text"]: row
        for row in collect_dicts(
            ToxicityModel().transform(
                make_df(spark, text=TOXIC_TEXTS + NON_TOXIC_TEXTS)
            )
        )
    }


def test_scores_depend_on_clause_context(untrained):
    assert [
        text for text, row in untrained.items() if row["score"] >= DEFAULT_THRESHOLD
    ] == TOXIC_TEXTS
    targeted, untargeted, reported, negated = (
        untrained[text]["score"]
        for text in (*TOXIC_TEXTS[:2], NON_TOXIC_TEXTS[2], NON_TOXIC_TEXTS[0])
    )
    assert targeted > untargeted > reported > negated
    assert untrained[TOXIC_TEXTS[-1]]["worst_clause"] == "you loser"


def test_transducer_composition_matches_sequential_application():
    rng = random.Random(8)

    def run_transducer(
        transducer: Transducer, symbols: list[int]
    ) -> tuple[list[int], list[float]]:
        arcs = list(
            itertools.accumulate(
                symbols,
                lambda arc, symbol: transducer.arcs[arc[0]][symbol],
                initial=(0,),
            )
        )[1:]
        return [output for _, output, _ in arcs], [weight for *_, weight in arcs]

    def random_arc(*_) -> tuple[int, int, float]:
        return rng.randrange(5), rng.choice(SYMBOLS), rng.random()

    first = Transducer.explore(0, random_arc)
    second = Transducer.explore(0, random_arc)
    symbols = rng.choices(SYMBOLS, k=500)
    first_outputs, first_weights = run_transducer(first, symbols)
    second_outputs, second_weights = run_transducer(second, first_outputs)
    assert run_transducer(first.then(second), symbols) == (
        second_outputs,
        [a * b for a, b in zip(first_weights, second_weights)],
    )


def test_fit_learns_insults_and_stems_but_ignores_other_words_in_duplicated_text(
    tight_spark,
):
    rng = random.Random(9)

    def make_toxic_text(*insults: str) -> str:
        return " ".join(f"{generate_text(rng, 15)} {insult}" for insult in insults)

    toxic_texts = [
        make_toxic_text("zork", "blarghu" + rng.choice("abcdefgh")) for _ in range(25)
    ]
    toxic_texts += [
        f"zork is a bystander word. {generate_text(rng, 3)}" for _ in range(40)
    ]
    texts = toxic_texts + [generate_text(rng, 40) for _ in range(300)]
    labels_df = make_df(
        tight_spark,
        doc_id=[*range(len(texts)), None, 0],
        toxic=[*(int(text in toxic_texts) for text in texts), 1, None],
    )
    model = ToxicityModel.fit(
        with_conflicting_columns(
            make_documents_df(tight_spark, enumerate(texts)), "is_toxic"
        ),
        labels_df,
    )
    learned_terms = set(model.lexicon) - set(ENGLISH_LEXICON)
    assert "zork" in learned_terms and not any(
        term.startswith("bysta") for term in learned_terms
    )

    unseen_texts = [
        make_toxic_text("blarghuzz", "Blarghuyy"),
        make_toxic_text("zork", "zork"),
        f"{generate_text(rng, 30)} a bystander",
    ]
    scores = [
        row.score
        for row in model.transform(make_df(tight_spark, text=unseen_texts)).collect()
    ]
    assert [score >= DEFAULT_THRESHOLD for score in scores] == [True, True, False]


def test_job_is_accurate_on_held_out_labels(spark, given_dir):
    larger_dir = str(Path(given_dir).with_name("sf0.1"))
    rows = collect_dicts(toxicity_scores(spark, larger_dir))
    labels = load_rows_by_doc_id(larger_dir, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(
        0 < row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    flagged_ids = {row["doc_id"] for row in held_out_rows if row["predicted"]}
    toxic_ids = {
        row["doc_id"] for row in held_out_rows if labels[row["doc_id"]]["toxic"]
    }
    assert (
        len(flagged_ids & toxic_ids) >= 0.9 * max(len(flagged_ids), len(toxic_ids)) > 50
    )


def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, given_dir, tmp_path
):
    labels = list(load_rows_by_doc_id(given_dir, "labels").values())
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs = [
        {**row, "lang": "xx", "source": None}
        for row in reversed(load_rows_by_doc_id(given_dir).values())
    ]
    pq.write_table(
        pa.Table.from_pylist(docs).drop_columns("source"),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, given_dir)
    )


def test_drop_toxic_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    long_toxic_text = (
        generate_text(random.Random(10), 50_000).replace("\n", " ")
        + " you worthless stupid idiot"
    )
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*make_edge_case_documents(), (None, "you idiot"), (900, long_toxic_text)],
        ),
        "score",
    )
    non_toxic_rows = collect_dicts(drop_toxic(docs_df, ToxicityModel()))
    assert_conflicting_columns_preserved(non_toxic_rows)
    assert_same_rows(
        [
            (row["doc_id"], row["text"])
            for row in non_toxic_rows
            if row["score"] == "score"
        ],
        make_edge_case_documents(),
    )
    scored_rows = collect_dicts(ToxicityModel().transform(docs_df))
    assert_conflicting_columns_preserved(scored_rows)
    assert len({row["score"] for row in scored_rows if not row["n_clauses"]}) == 1


def test_fit_on_empty_input_returns_untrained_model(spark):
    model = ToxicityModel.fit(
        make_documents_df(spark, []), make_df(spark, doc_id=[1], toxic=[1])
    )
    assert (
        model == ToxicityModel()
        and model.transform(make_documents_df(spark, [])).collect() == []
    )
