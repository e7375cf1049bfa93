"""Tests for raw extract parsing, using Python's csv module as the reference."""

import csv
import datetime
import math
import re

from siftframe.plans import extracts
from siftframe.sources.schemas import WIDE_PROPERTIES
from tests.comparing import assert_same_rows

INTEGER_BITS = {"int": 31, "bigint": 63}


def parse_extract_records(case) -> dict[int, list[str] | None]:
    """Map each data line's ID to its fields (excluding the row number), or to None if the line is malformed."""
    records = {}
    for line_id, line in case.query("FROM saved_copy_lines").itertuples(index=False):
        if line and not line.startswith(",parcelid,"):
            try:
                fields = next(csv.reader([line], strict=True))[1:]
            except csv.Error:
                fields = []
            records[line_id] = fields if len(fields) == len(WIDE_PROPERTIES) else None
    return records


def typed(text: str, kind: str) -> object:
    if text == "" or kind == "string":
        return text or None
    if kind == "boolean" and text in ("True", "False"):
        return text == "True"
    if kind == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        return datetime.date.fromisoformat(text)
    if (
        kind == "double"
        and set(text) <= set("0123456789.eE+-")
        and math.isfinite(float(text))
    ):
        return float(text)
    if kind in INTEGER_BITS and re.fullmatch(r"-?\d+(\.0)?", text):
        number = int(text.removesuffix(".0"))
        if -(2 ** INTEGER_BITS[kind]) <= number < 2 ** INTEGER_BITS[kind]:
            return number
    raise ValueError(text)


def matches_type(text: str, kind: str) -> bool:
    try:
        typed(text, kind)
    except ValueError:
        return False
    return kind != "bigint" or "." not in text


def test_load_saved_copy(case):
    job = extracts.load_saved_copy
    dtypes = [field.dataType.simpleString() for field in WIDE_PROPERTIES]
    nulls = [None] * len(dtypes)
    expected = []
    for line_id, fields in parse_extract_records(case).items():
        try:
            expected.append(
                (line_id, "ok", *map(typed, fields, dtypes))
                if fields
                else (line_id, "bad_shape", *nulls)
            )
        except ValueError:
            expected.append((line_id, "bad_value", *nulls))
    assert_same_rows(case.result(job).table, expected)

    valid_ids = [line_id for line_id, status, *_ in expected if status == "ok"]
    assert sorted(case.saved(job, "loaded_extract", "rows").line_id) == sorted(
        valid_ids
    )
    lines = case.query("FROM saved_copy_lines")
    quarantine = case.saved(job, "loaded_extract", "quarantine")
    assert_same_rows(
        quarantine[["line_id", "line"]],
        lines[lines.line_id.isin(set(parse_extract_records(case)) - set(valid_ids))],
    )
    assert quarantine.reason.notna().all()


def test_infer_saved_copy_types(case):
    well_formed_records = [
        fields for fields in parse_extract_records(case).values() if fields
    ]
    expected = []
    for i, name in enumerate(WIDE_PROPERTIES.names):
        values = [fields[i] for fields in well_formed_records if fields[i]]
        dtypes = ("bigint", "double", "boolean", "string") if values else ("double",)
        expected.append(
            (
                i + 1,
                name,
                next(
                    dtype
                    for dtype in dtypes
                    if all(matches_type(v, dtype) for v in values)
                ),
                len(values),
            )
        )
    assert_same_rows(case.run(extracts.infer_saved_copy_types), expected)
