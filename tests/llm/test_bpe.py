import base64
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from siftframe.llm.batches import split_batch
from siftframe.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_token_ids, token_ids
from siftframe.llm.jobs import ENCODING_VOCABULARY, bpe_round_trip, load_vocabulary
from tests.comparing import assert_same_rows
from tests.llm.made_up_documents import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    make_documents_df,
    load_rows_by_doc_id,
    collect_dicts,
    with_conflicting_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def library(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding(tokenizer_dir) -> tiktoken.Encoding:
    lines = map(
        bytes.split, (tokenizer_dir / ENCODING_VOCABULARY).read_bytes().splitlines()
    )
    return library({base64.b64decode(token): int(rank) for token, rank in lines})


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


def test_job_matches_tiktoken(spark, given_dir, encoding):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded_docs = {
        doc_id: (row["text"], encoding.encode_ordinary(row["text"]))
        for doc_id, row in load_rows_by_doc_id(given_dir).items()
    }
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, (text, ids) in encoded_docs.items()
    ]
    assert_same_rows(bpe_round_trip(spark, given_dir), expected)


def test_edge_case_rows_round_trip(spark, vocabulary, encoding):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()), "token_ids"
    )
    rows = collect_dicts(
        docs.withColumn("token_ids", token_ids(vocabulary)).withColumn(
            "back", decode_token_ids(vocabulary)
        )
    )
    assert_conflicting_columns_preserved(rows)
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(
        [(row["doc_id"], row["token_ids"], row["back"]) for row in rows], expected
    )


@settings(max_examples=60, deadline=None)
@for_all(st.lists(st.text() | st.text(" \n\t'stleab1.é"), max_size=6))
def test_arbitrary_text_matches_tiktoken_and_round_trips(vocabulary, encoding, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_recent_unicode_letters_and_digits_match_tiktoken(vocabulary, encoding):
    texts = [
        f"a{char}'s 1{char}'t{char}."
        for char in "\u088f\u0c5c\U00011de0\U000323b0\U0001e5d0\ufffd"
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encoding.encode_ordinary(text) for text in texts
    ]


def test_very_long_pretoken_matches_tiktoken(vocabulary, encoding):
    texts = ["".join(random.Random(0).choices("etaoinshr", k=40_000)), "=" * 20_001]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encoding.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(3))
def test_leftmost_pair_merges_first_on_rank_ties(seed):
    rng = random.Random(seed)
    tokens = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 7))) for _ in range(60))
    )
    ranks = SINGLE_BYTES | {token: 300 + 2 * i for i, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab", [seed + 1, 1], k=n)) for n in [*range(70), 1025]
    ] + ["a" * 257]
    texts += [token.decode() for token in tokens]
    expected = [library(ranks, "(a|b)+").encode_ordinary(text) for text in texts]
    assert Vocabulary(ranks, "(a|b)+").encode(pa.array(texts)).to_pylist() == expected


def test_invalid_token_ids_decode_to_null(spark, vocabulary, encoding):
    id_lists = pa.array(
        [None, [], [None], [-1], [10**6], encoding.encode_ordinary("fine")],
        pa.list_(pa.int32()),
    )
    decoded = (
        spark.createDataFrame(pa.table({"token_ids": id_lists}))
        .select(decode_token_ids(vocabulary))
        .toArrow()
    )
    assert decoded[0].to_pylist() == [None, b"", None, None, None, b"fine"]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_split_batch_preserves_all_rows_in_order():
    sizes = pa.array([4, None, 4, 4, 50, 0, 1])
    assert [
        batch_slice.to_pylist() for batch_slice in split_batch(sizes, sizes, 10)
    ] == [[4, None, 4, 4], [50], [0, 1]]


def test_empty_table(spark, vocabulary):
    assert make_documents_df(spark, []).select(token_ids(vocabulary)).collect() == []
