"""All addresses, numbers, dates and keys in this file are made up for the tests."""

import datetime
import ipaddress
import itertools
import re

import pytest

from siftframe.llm.feistel import permute
from siftframe.llm.identifiers import DAY_FIRST_DATE, YEAR_FIRST_DATE
from siftframe.llm.jobs import pseudonymised_documents
from siftframe.llm.pseudonyms import (
    SECRET_CONFIG_KEY,
    pseudonymise,
    depseudonymise,
    get_session_key,
)
from tests.comparing import assert_same_rows, make_df
from tests.conftest import create_session_with_settings
from tests.llm.made_up_documents import (
    assert_conflicting_columns_preserved,
    assert_native_and_shuffle_free,
    make_edge_case_documents,
    make_documents_df,
    load_rows_by_doc_id,
    collect_dicts,
    with_conflicting_columns,
)

SECRET_KEY = "a key for the tests"

PII_EXAMPLES = {
    "email": [
        "jo.doe42@mail.example.com",
        "JO.DOE42@MAIL.EXAMPLE.COM",
        "josé_x+tag@a-b.example.org",
    ],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
        "4222222222222",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "ssn": ["078-05-1120", "667-01-0001", "899-99-9999"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202) 555-0143",
        "+12025550143",
        "+11525550143",
        "+44 20 79460958",
    ],
    "ipv4": ["192.0.2.17", "255.255.255.255", "10.0.0.99"],
    "date": [
        "1985-03-07",
        "1985/03/07",
        "07.03.1985",
        "03/07/1985",
        "March 7, 1985",
        "7 March 1985",
        "2000-02-29",
    ],
}

NON_PII_EXAMPLES = [
    "4111111111111112",
    "1111111111111117",
    "0.4111111111111111",
    "ab4111111111111111cd",
    "DE88370400440532013000",
    "000-12-3456 666-12-3456 900-12-3456 123-00-4567",
    "(123) 555-0143 202-155-0143",
    "256.1.1.1 01.2.3.4 1.2.3.4.5 version 2.0.",
    "2023-02-30 1899-12-31 2100-01-01 13/13/2020 February 30, 2020",
    "user@localhost @handle 5 @ 3.50",
]


def passes_luhn(number: str) -> bool:
    digits = map(int, reversed(re.findall(r"\d", number)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def is_valid_iban(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def rewritten(spark) -> dict[str, dict]:
    values = [*itertools.chain(*PII_EXAMPLES.values()), *NON_PII_EXAMPLES]
    return {
        row["value"]: row
        for row in collect_dicts(
            pseudonymise(make_df(spark, value=values, text=values), SECRET_KEY)
        )
    }


def test_replaces_pii_and_preserves_format(rewritten):
    for kind, values in PII_EXAMPLES.items():
        for value in values:
            assert (
                rewritten[value]["replaced_kinds"] == [kind]
                and rewritten[value]["text"] != value
            )
            assert "March" in value or shape(rewritten[value]["text"]) == shape(value)
    assert all(passes_luhn(rewritten[value]["text"]) for value in PII_EXAMPLES["card"])
    assert all(
        is_valid_iban(rewritten[value]["text"]) for value in PII_EXAMPLES["iban"]
    )
    assert all(
        ipaddress.IPv4Address(rewritten[value]["text"])
        for value in PII_EXAMPLES["ipv4"]
    )


def test_non_pii_values_are_unchanged(rewritten):
    assert [
        (rewritten[value]["text"], rewritten[value]["replaced_kinds"])
        for value in NON_PII_EXAMPLES
    ] == [(value, []) for value in NON_PII_EXAMPLES]


def test_pseudonyms_are_consistent_across_formats(rewritten):
    def get_pseudonyms(kind: str, n: int) -> list[str]:
        return [rewritten[value]["text"] for value in PII_EXAMPLES[kind][:n]]

    assert len({address.lower() for address in get_pseudonyms("email", 2)}) == 1
    for kind, n in [("card", 3), ("iban", 2), ("phone", 4)]:
        assert (
            len({re.sub(r"\D", "", number)[-10:] for number in get_pseudonyms(kind, n)})
            == 1
        )
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    assert (
        len(
            set(
                map(datetime.datetime.strptime, get_pseudonyms("date", 6), date_formats)
            )
        )
        == 1
    )


def test_feistel_network_is_keyed_permutation(spark):
    domain = [
        list(fields)
        for fields in itertools.product(range(3), range(10), range(1), range(7))
    ]
    tweak_key_pairs = [("'t'", "k"), ("'u'", "k"), ("'t'", "other")]
    columns = [
        permute("fields", "array(3, 10, 1, 7)", *tweak_and_key) + f" AS c{i}"
        for i, tweak_and_key in enumerate(tweak_key_pairs)
    ]
    table = (
        make_df(spark, fields=domain)
        .selectExpr("CAST(fields AS ARRAY<INT>)")
        .selectExpr(*columns)
        .toArrow()
    )
    permutations = [column.to_pylist() for column in table.columns]
    assert all(sorted(permutation) == domain for permutation in permutations)
    for left, right in itertools.combinations([domain, *permutations], 2):
        assert sum(a == b for a, b in zip(left, right)) < 8


def test_dates_from_1900_to_2099_are_permuted_within_range(spark):
    dates_df = spark.range(73_049).selectExpr(
        "CAST(date_add(DATE '1900-01-01', CAST(id AS INT)) AS STRING) AS text"
    )
    pseudonymised = (
        pseudonymise(dates_df, SECRET_KEY, identifiers=[YEAR_FIRST_DATE])
        .toArrow()["text"]
        .to_pylist()
    )
    assert (
        pseudonymised != sorted(pseudonymised) == dates_df.toArrow()["text"].to_pylist()
    )


def test_edge_case_rows_round_trip(spark, rewritten):
    values = list(itertools.chain(*PII_EXAMPLES.values()))
    multi_pii_rows = [
        (200, ", ".join(values)),
        (201, "\n".join(values * 40)),
        (202, "at 1985-03-07T10:00 \u4e2d10.0.0.99."),
    ]
    rows = make_edge_case_documents() + multi_pii_rows
    pseudonymised = collect_dicts(
        pseudonymise(
            with_conflicting_columns(make_documents_df(spark, rows), "replaced_kinds"),
            SECRET_KEY,
        )
    )
    assert_conflicting_columns_preserved(pseudonymised)
    rows_by_id = {row["doc_id"]: row for row in pseudonymised}
    assert rows_by_id[200]["text"] == ", ".join(
        rewritten[value]["text"] for value in values
    )
    assert rows_by_id[202]["replaced_kinds"] == ["date", "ipv4"]
    unchanged_rows = [
        (row["doc_id"], row["text"])
        for row in pseudonymised
        if row["replaced_kinds"] == []
    ]
    assert_same_rows(unchanged_rows, make_edge_case_documents())

    restored_df = depseudonymise(
        make_documents_df(
            spark, [(row["doc_id"], row["text"]) for row in pseudonymised]
        ),
        SECRET_KEY,
    )
    assert_same_rows(restored_df.select("doc_id", "text"), rows)


def test_supports_day_first_slash_separated_dates(spark):
    row = pseudonymise(
        make_df(spark, text=["25/12/2020"]), SECRET_KEY, identifiers=[DAY_FIRST_DATE]
    ).first()
    assert datetime.datetime.strptime(row.text, "%d/%m/%Y") != datetime.datetime(
        2020, 12, 25
    )


def test_job_replaces_all_valid_pii_and_preserves_other_text(spark, given_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]*\w|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    result = pseudonymised_documents(
        create_session_with_settings(spark, {SECRET_CONFIG_KEY: SECRET_KEY}), given_dir
    )
    originals = load_rows_by_doc_id(given_dir)
    n_replaced = 0
    for row in collect_dicts(result):
        original_text = originals.pop(row["doc_id"])["text"]
        assert pii_pattern.split(row["text"]) == pii_pattern.split(original_text)
        for value in pii_pattern.findall(original_text):
            assert (value in row["text"]) == (
                value.isdigit() and not passes_luhn(value)
            )
        n_replaced += row["n_replaced"]
    assert n_replaced > 20 and not originals


def test_plan_is_native(spark, given_dir):
    assert_native_and_shuffle_free(
        pseudonymise(spark.read.parquet(f"{given_dir}/documents.parquet"), SECRET_KEY)
    )


def test_missing_key_warns_and_empty_key_raises(spark):
    with pytest.warns(UserWarning, match=SECRET_CONFIG_KEY):
        get_session_key(spark)
    with pytest.raises(ValueError, match="key"):
        pseudonymise(make_documents_df(spark, []), "")


def test_empty_table(spark):
    assert pseudonymise(make_documents_df(spark, []), SECRET_KEY).collect() == []
