import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from siftframe.llm.jobs import load_vocabulary
from siftframe.llm.pseudonyms import SECRET_CONFIG_KEY
from siftframe.runtime.workspace import materialize
from tests.conftest import create_session_with_settings
from tests.llm.made_up_documents import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    make_documents_df,
    load_rows_by_doc_id,
    generate_text,
    collect_dicts,
    with_conflicting_columns,
)

# Synthetic test data.
CARD = "4111111111111111"
INSULT = "You worthless idiot."


@pytest.fixture
def keyed_spark(spark):
    return create_session_with_settings(
        spark, {SECRET_CONFIG_KEY: "a key for the tests"}
    )


@pytest.fixture
def labels_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"doc_id": [200, 201, None], "toxic": [1, None, 0]}),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


def run_stages(docs, data_dir: str) -> list[list[dict]]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(docs.sparkSession, docs, data_dir))
        assert docs.dtypes == input_dtypes or name == corpus_pipeline.STAGES[-1][0]
        results.append(collect_dicts(docs))
    return results


def decode_rows(rows: list[dict]) -> list[str]:
    ids = pa.array([row["token_ids"] for row in rows], pa.list_(pa.int32()))
    return [text.decode() for text in load_vocabulary().decode(ids).to_pylist()]


def test_each_stage_transforms_edge_case_rows(keyed_spark, labels_dir):
    text = generate_text(random.Random(13), 300)
    extra_rows = [
        (200, INSULT),
        (201, text),
        (202, text.upper()),
        (203, f"Card {CARD}, born May 1, 1985"),
    ]
    rows = [
        (doc_id, body, {201: None, 203: "a"}.get(doc_id, "b"))
        for doc_id, body in make_edge_case_documents() + extra_rows
    ]
    docs = with_conflicting_columns(
        make_documents_df(keyed_spark, rows), "score", "replaced_kinds"
    ).withColumn("n_chars", length("text"))
    filtered, deduplicated, pseudonymised, mixed, encoded = run_stages(docs, labels_dir)

    assert len(filtered) == len(rows) - 1 and INSULT not in [
        row["text"] for row in filtered
    ]
    assert sorted(row["doc_id"] for row in deduplicated) == [
        -5,
        0,
        *range(3, 13),
        100,
        201,
        203,
    ]
    assert {row["doc_id"] for row in pseudonymised if row not in deduplicated} == {203}
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in pseudonymised
    )
    assert (
        all(row in pseudonymised for row in mixed)
        and [row["doc_id"] for row in mixed].count(203) == 3
    )
    assert sorted(decode_rows(encoded)) == sorted(row["text"] for row in mixed)
    assert {row["decoded_sha256"] for row in encoded} == {
        sha256(row["text"].encode()).hexdigest() for row in mixed
    }
    assert CARD not in "".join(decode_rows(encoded))
    assert_conflicting_columns_preserved(encoded)


def test_all_stages_handle_empty_table(keyed_spark, labels_dir):
    assert run_stages(make_documents_df(keyed_spark, []), labels_dir) == [[]] * len(
        corpus_pipeline.STAGES
    )


def test_run_encodes_deduplicated_documents_from_all_sources(keyed_spark, given_dir):
    docs = load_rows_by_doc_id(given_dir)
    rows = collect_dicts(corpus_pipeline.run(keyed_spark, given_dir))
    output_ids = {row["doc_id"] for row in rows}
    assert (
        len({docs[doc_id]["text"] for doc_id in output_ids})
        == len(output_ids)
        > len(docs) / 3
    )
    assert {row["source"] for row in rows} == {row["source"] for row in docs.values()}
    assert [len(text) for text in decode_rows(rows)] == [row["n_chars"] for row in rows]
