import random
import re

import pytest
import xxhash

from siftframe.llm.paragraph_sketch import (
    paragraph_digests,
    sketch_to_hex,
    with_sketch_diff,
    with_sketch,
)
from tests.comparing import make_df
from tests.llm.made_up_documents import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_native_and_shuffle_free,
    collect_dicts,
    with_conflicting_columns,
)


def hash_paragraphs(text: str | None) -> set[int]:
    paragraphs = {
        line.lstrip(" \t\x0b\x0c") for line in re.split("[\r\n]", text or "")
    } - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), 42), signed=True)
        for paragraph in paragraphs
    }


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def diff_versions(versions_df, texts=("old", "new"), width=16):
    sketched_df = with_sketch(
        with_sketch(versions_df, "old", "old_sketch", width), "new", "new_sketch", width
    )
    return with_sketch_diff(
        sketched_df, ("old_sketch", "new_sketch"), texts, width=width
    )


def make_versions_df(spark, pairs):
    return make_df(spark, old=[old for old, _ in pairs], new=[new for _, new in pairs])


@pytest.mark.parametrize("width", [1, 16])
def test_sketch_diff_recovers_exact_paragraph_changes(spark, width):
    rng = random.Random(width)
    pairs = [
        (old, new)
        for old in EDGE_CASE_TEXTS
        for new in EDGE_CASE_TEXTS[:2] + EDGE_CASE_TEXTS[7:9]
    ] * 2
    pairs += [
        (
            make_paragraphs(rng.sample(range(2 * n), n)),
            make_paragraphs(rng.sample(range(2 * n), n)),
        )
        for n in range(80)
    ]
    pairs += [(make_paragraphs(range(4000)), make_paragraphs(range(2500, 5000)))]
    diff_rows = collect_dicts(
        diff_versions(
            with_conflicting_columns(
                make_versions_df(spark, pairs), "difference", "old_sketch"
            ),
            width=width,
        )
    )
    assert_conflicting_columns_preserved(diff_rows)
    assert (
        len(diff_rows) == len(pairs)
        and max(row["difference"]["retries"] for row in diff_rows) > 2
    )
    for row in diff_rows:
        old, new, difference = (
            hash_paragraphs(row["old"]),
            hash_paragraphs(row["new"]),
            row["difference"],
        )
        assert (difference["removed"], difference["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert difference["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )


def test_sketch_diff_without_texts_decodes_only_small_changes(spark):
    long_text = make_paragraphs(range(3000))
    small_change, large_change = collect_dicts(
        diff_versions(
            make_versions_df(
                spark,
                [(long_text, make_paragraphs(range(2, 3003))), (long_text, "short")],
            ),
            texts=None,
        )
    )
    assert len(small_change["old_sketch"]) == 48
    assert small_change["difference"]["removed"] == sorted(
        hash_paragraphs(make_paragraphs([0, 1]))
    )
    assert small_change["difference"]["added"] == sorted(
        hash_paragraphs(make_paragraphs([3000, 3001, 3002]))
    )
    assert large_change["difference"] is None


def test_sketch_depends_only_on_paragraph_set(spark):
    texts = ["a\nb", "b\r\n\r\n  a\na", "a\nB", "", None]
    sketched_df = with_sketch(make_df(spark, text=texts))
    rows = sketched_df.select(
        sketch_to_hex("sketch"), paragraph_digests("text")
    ).collect()
    assert rows[0][0] == rows[1][0] != rows[2][0] and rows[3][0] == rows[4][0] == ""
    assert [set(digests) for _, digests in rows] == [
        hash_paragraphs(text) for text in texts
    ]


def test_plan_is_native_and_handles_empty_table(spark, given_dir):
    versions_df = spark.read.parquet(f"{given_dir}/documents.parquet").selectExpr(
        "text AS old", "source AS new"
    )
    assert_native_and_shuffle_free(diff_versions(versions_df))
    assert diff_versions(versions_df.limit(0)).collect() == []
