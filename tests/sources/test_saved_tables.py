"""Tests for the catalog, versioned output, CSV caches and merge-on-read tables, including mid-write failures."""

import datetime
import shutil
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from siftframe.functions.columns import MissingColumnsError
from siftframe.operators.reshaping import aggregate
from siftframe.plans.acquisition import refresh_acquired_sales, get_properties_cache
from siftframe.plans.homes import county_error_summary
from siftframe.sources.catalog import UnknownTableError, load_table
from siftframe.sources.csv_files import CsvCache, read_csv, write_csv
from siftframe.sources.keyed_table import MergeOnReadTable
from siftframe.sources.versions import VersionedFolder, publish, read_published
from tests.comparing import assert_same_rows, make_df, to_tuples
from tests.made_up_tables import EDGE_CASE_STRINGS


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Make a ``spark.range`` DataFrame raise an error when the row with ``id = 5`` is evaluated."""
    return df.selectExpr(
        "IF(id = 5, raise_error('stopped'), id) AS id", *df.columns[1:]
    )


def never_built() -> DataFrame:
    raise AssertionError("The sources were read.")


def test_unknown_table_error_lists_available_tables(spark, awkward_dir):
    with pytest.raises(UnknownTableError, match="'flowers'.*'measurements'"):
        load_table(spark, awkward_dir, "flowers")


def test_load_table_enforces_declared_columns(spark, awkward_dir, tmp_path):
    shoppers = pq.read_table(awkward_dir / "shoppers.parquet")
    pq.write_table(shoppers.drop(["age"]), tmp_path / "shoppers.parquet")
    with pytest.raises(
        MissingColumnsError, match="'shoppers' lacks the columns \\['age'\\]"
    ):
        load_table(spark, tmp_path, "shoppers")
    reordered = shoppers.select(shoppers.column_names[::-1]).append_column(
        "extra", shoppers["age"]
    )
    pq.write_table(reordered, tmp_path / "shoppers.parquet")
    assert_same_rows(load_table(spark, tmp_path, "shoppers"), shoppers)


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    strings = [
        *EDGE_CASE_STRINGS,
        None,
        "\r",
        "a\r\nb",
        "\n",
        '"',
        '""',
        '"a',
        "\\",
        '\\"',
        "#note",
        "\t x ",
        "﻿a",
        "text",
    ]
    n_rows = len(strings)
    df = make_df(
        spark,
        text=strings,
        number=[0.1 + 0.2, 5e-324, 1e22, None] + [1.0] * (n_rows - 4),
        day=[datetime.date(2017, 1, 1)] * n_rows,
        whole=[2**63 - 1] * n_rows,
        last=strings,
    )
    write_csv(df, str(tmp_path / "copy"))
    expected = [
        tuple(None if value == "" else value for value in row) for row in to_tuples(df)
    ]
    actual = to_tuples(read_csv(spark, str(tmp_path / "copy"), df.schema))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    strings = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product('a,"\\\n\r\0 #', repeat=n)
    ]
    df = make_df(spark, first=strings, middle=strings, last=strings)
    write_csv(df, str(tmp_path / "copy"))
    assert_same_rows(read_csv(spark, str(tmp_path / "copy"), df.schema), df)


def test_read_csv_resolves_columns_by_name_or_infers_schema(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text(",b,a\n0,x,1\n1,y,2.5\n")
    assert_same_rows(
        read_csv(spark, str(path), StructType.fromDDL("a DOUBLE, b STRING")),
        [(1.0, "x"), (2.5, "y")],
    )
    assert [dtype for _, dtype in read_csv(spark, str(path)).dtypes] == [
        "int",
        "string",
        "double",
    ]
    with pytest.raises(MissingColumnsError, match="'c'"):
        read_csv(spark, str(path), StructType.fromDDL("c INT"))
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(path), StructType.fromDDL("a INT")).collect()


def test_csv_cache_is_reused_until_refreshed(spark, tmp_path):
    cache = CsvCache(spark, tmp_path, spark.range(1).schema)
    assert cache.load(lambda: spark.range(2), cached=True).count() == 2
    assert cache.load(never_built, cached=True).count() == 2
    assert cache.load(lambda: spark.range(3), cached=False).count() == 3
    assert cache.load(never_built, cached=True).count() == 3


def test_csv_cache_ignores_partial_writes(spark, tmp_path):
    cache = CsvCache(spark, tmp_path, spark.range(1).schema)
    write_csv(spark.range(99), str(tmp_path / "v00000007-full-0abc"))
    assert cache.load(lambda: spark.range(2), cached=True).count() == 2
    with pytest.raises(Exception, match="stopped"):
        cache.save(with_injected_failure(spark.range(10)))
    assert cache.load(never_built, cached=True).count() == 2


def test_publish_is_atomic_across_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, tmp_path, ["a"])
    publish(spark, tmp_path, {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark,
            tmp_path,
            {"a": spark.range(10), "b": with_injected_failure(spark.range(10))},
        )
    assert [
        df.count() for df in read_published(spark, tmp_path, ["a", "b"]).values()
    ] == [1, 1]


def test_writer_removes_only_its_own_old_versions(spark, tmp_path):
    publish(spark, tmp_path, {"a": spark.range(1)})
    folder = VersionedFolder(spark, tmp_path)
    for _ in range(4):
        folder.add_tables({"a": spark.range(1)})
    assert [version.number for version in folder.versions()] == [0, 3, 4]
    assert len(list(tmp_path.iterdir())) == 3


def test_upsert_applies_each_batch_once_and_compacts_deltas(spark, tmp_path):
    table = MergeOnReadTable(
        spark,
        tmp_path,
        "id BIGINT, n BIGINT",
        lambda df: aggregate(df, ["id"], {"n": "sum(n)"}),
        3,
    )
    batch_df = spark.range(10).selectExpr("id", "1L AS n")
    assert table.read().count() == 0
    assert table.upsert(batch_df.filter("id < 2"), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_injected_failure(batch_df), 1)
    assert_same_rows(table.read(), [(0, 1), (1, 1)])

    assert [
        table.upsert(batch_df.filter("id BETWEEN 1 AND 2"), batch_id)
        for batch_id in (1, 1, 2, 3, 2)
    ] == [1, 0, 1, 1, 0]
    assert_same_rows(table.read(), [(0, 1), (1, 4), (2, 3)])
    folder = VersionedFolder(spark, tmp_path)
    assert [(version.number, version.is_full) for version in folder.live()] == [
        (2, True),
        (3, False),
    ]
    assert len(folder.superseded()) == 3


def test_upsert_accepts_out_of_order_batches_and_stays_idempotent_after_compaction(
    spark, tmp_path
):
    def open_table() -> MergeOnReadTable:
        return MergeOnReadTable(
            spark, tmp_path, "id BIGINT", DataFrame.distinct, max_pieces=2
        )

    batch_ids = [0, 2, 1, "1", 2, 0, "1"]
    assert [
        open_table().upsert(spark.range(i, i + 1), batch_id)
        for i, batch_id in enumerate(batch_ids)
    ] == [1, 1, 1, 1, 0, 0, 0]
    assert_same_rows(open_table().read(), [(0,), (1,), (2,), (3,)])


def test_refresh_acquired_sales_is_idempotent(spark, awkward_dir, tmp_path):
    expected = to_tuples(refresh_acquired_sales(spark, awkward_dir, tmp_path))
    assert_same_rows(refresh_acquired_sales(spark, awkward_dir, tmp_path), expected)


def test_restart_reuses_complete_cache_and_rebuilds_partial_cache(
    spark, awkward_dir, tmp_path
):
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "stopped"
    expected = to_tuples(county_error_summary(spark, awkward_dir, complete_dir))
    assert_same_rows(
        county_error_summary(spark, tmp_path / "no_sources", complete_dir), expected
    )

    shutil.copytree(
        complete_dir,
        partial_dir,
        ignore=shutil.ignore_patterns("*_COMPLETE*", "*part-00000*"),
    )
    assert_same_rows(county_error_summary(spark, awkward_dir, partial_dir), expected)
    assert len(list(Path(partial_dir, "acquired_properties").iterdir())) == 2


def test_cleaning_reports_filter_column_missing_from_cache(
    spark, awkward_dir, tmp_path
):
    get_properties_cache(spark, tmp_path).save(
        load_table(spark, awkward_dir, "properties_2017").drop("bedroomcnt")
    )
    with pytest.raises(MissingColumnsError, match="lacks the columns \\['bedroomcnt'"):
        county_error_summary(spark, awkward_dir, tmp_path)
