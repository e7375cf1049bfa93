import random
import zlib
from collections import Counter, defaultdict

import pytest

from siftframe.llm.jobs import balanced_shards
from siftframe.llm.sharding import (
    MAX_KEY,
    MIN_KEY,
    SplitTarget,
    assign_shards,
    find_split_points,
    write_shards,
)
from tests.comparing import assert_same_rows, make_df, get_executed_plan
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


def assert_balanced_and_contiguous(
    rows: list[dict], n_shards: int, tolerance: float
) -> None:
    target_size = sum(row["size"] for row in rows) / n_shards
    max_deviation = max(tolerance * target_size, max(row["size"] for row in rows) / 2)
    for shard in range(n_shards):
        assert (
            abs(
                sum(row["size"] for row in rows if row["shard"] <= shard)
                - (shard + 1) * target_size
            )
            <= max_deviation + 1e-6
        )
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_job_balances_shard_bytes_with_single_exchange(spark, given_dir):
    result = balanced_shards(spark, given_dir)
    assert get_executed_plan(result).count("Exchange") == 1
    rows = collect_dicts(result)
    assert_balanced_and_contiguous(rows, 16, 0.001)
    texts = {
        doc_id: row["text"].encode()
        for doc_id, row in load_rows_by_doc_id(given_dir).items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    columns = ("doc_id", "size", "text_crc32", "law", "grown_shard")
    assert_same_rows([[row[column] for column in columns] for row in rows], expected)


@pytest.mark.parametrize("n_shards", [1, 3, 50])
def test_assigns_shard_and_slot_to_all_edge_case_rows(spark, n_shards):
    rows = make_edge_case_documents()
    sharded = collect_dicts(
        assign_shards(
            with_conflicting_columns(
                make_documents_df(spark, rows), "shard", "SLOT", "size"
            ),
            n_shards,
            0,
        )
    )
    assert_conflicting_columns_preserved(sharded)
    assert_balanced_and_contiguous(sharded, n_shards, 0)
    assert_same_rows([(row["doc_id"], row["text"]) for row in sharded], rows)


def test_colocates_duplicates_except_hot_keys_regardless_of_partitioning(spark):
    rng = random.Random(4)
    texts = (
        3 * [generate_text(rng, 12) for _ in range(400)]
        + ["a text that fills a third of the whole corpus"] * 600
    )
    sharded = collect_dicts(
        assign_shards(make_documents_df(spark, enumerate(texts)), 5, tolerance=0.02)
    )
    assert_balanced_and_contiguous(sharded, 5, 0.02)
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in sharded}
    )
    assert [
        text for text, n_shards in shards_per_text.items() if n_shards > 1
    ] == texts[-1:]

    many_partitions_spark = create_session_with_settings(
        spark, {"spark.sql.shuffle.partitions": "37"}
    )
    resharded_df = assign_shards(
        make_documents_df(many_partitions_spark, reversed(list(enumerate(texts))), 7),
        5,
        tolerance=0.02,
    )
    assert_same_rows(resharded_df, [row.values() for row in sharded])


def test_split_points_are_refined_to_single_keys(spark):
    keys = [MIN_KEY, *range(-20, 20), 2**40, MAX_KEY - 1, MAX_KEY]
    targets = [SplitTarget(n_bytes, 0) for n_bytes in (1, 14, 206, 404, 424, 439)]
    split_points = find_split_points(
        make_df(spark, key=keys, size=[10] * len(keys)), targets
    )
    assert [point.n_bytes for point in split_points] == [0, 10, 210, 400, 420, 440]
    assert all(
        point.n_rows == sum(key < point.key for key in keys) == point.n_bytes // 10
        for point in split_points
    )


def test_output_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(
            make_documents_df(spark, [(n, f"text {n}") for n in range(200)]), 2
        ),
        str(tmp_path / "shards"),
    )
    slots_by_file = defaultdict(list)
    for row in (
        spark.read.parquet(str(tmp_path / "shards"))
        .selectExpr("slot", "input_file_name() AS file")
        .collect()
    ):
        slots_by_file[row.file].append(row.slot)
    assert sum(map(len, slots_by_file.values())) == 200 and len(slots_by_file) > 2
    assert all(
        slots == list(range(slots[0], slots[-1] + 1))
        for slots in slots_by_file.values()
    )


def test_empty_table(spark):
    sharded_df = assign_shards(make_documents_df(spark, []), 4)
    assert sharded_df.collect() == [] and sharded_df.columns[-3:] == [
        "size",
        "shard",
        "slot",
    ]
