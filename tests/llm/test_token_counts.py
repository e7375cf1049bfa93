import pytest
import sentencepiece
import tokenizers

from siftframe.llm.jobs import COUNTING_TOKENIZER, token_counts
from siftframe.llm.token_counts import TokenCountCache, Tokenizer, with_token_counts
from tests.comparing import assert_same_rows
from tests.llm.made_up_documents import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    make_documents_df,
    load_rows_by_doc_id,
    collect_dicts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def pieces(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / COUNTING_TOKENIZER)
    )


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.read(tokenizer_dir / COUNTING_TOKENIZER)


def test_job_matches_sentencepiece(spark, given_dir, pieces):
    counts = {
        doc_id: (row["text"], len(pieces.encode(row["text"])))
        for doc_id, row in load_rows_by_doc_id(given_dir).items()
    }
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 4096)
        for doc_id, (text, n_tokens) in counts.items()
    ]
    assert_same_rows(token_counts(spark, given_dir), expected)


def test_counts_tokens_for_edge_case_rows_and_hot_key(
    tight_spark, tokenizer, pieces, tmp_path
):
    rows = make_edge_case_documents() + [
        (1000 + n, "one text, many copies") for n in range(300)
    ]
    actual = collect_dicts(
        with_token_counts(
            with_conflicting_columns(make_documents_df(tight_spark, rows), "n_tokens"),
            tokenizer,
            tmp_path,
        )
    )
    assert_conflicting_columns_preserved(actual)
    expected = [(doc_id, text, len(pieces.encode(text or ""))) for doc_id, text in rows]
    assert_same_rows(
        [(row["doc_id"], row["text"], row["n_tokens"]) for row in actual], expected
    )
    assert TokenCountCache(tight_spark, tmp_path, tokenizer).read().count() == len(
        {text or "" for _, text in rows}
    )


def test_reuses_cache_hits_and_appends_only_distinct_misses(
    spark, tokenizer, pieces, tmp_path
):
    # Seed the cache with a fake count, stored twice, to verify that cached text is not re-tokenized.
    cache = TokenCountCache(spark, tmp_path, tokenizer)
    cache.append(
        spark.range(2).selectExpr(
            "unhex(sha2('known', 256)) AS digest", "777L AS n_tokens"
        )
    )
    docs = make_documents_df(
        spark, [(1, "known"), (2, "new text"), (3, "new text"), (4, "Known")]
    )
    new_text_count = len(pieces.encode("new text"))
    capitalized_count = len(pieces.encode("Known"))
    for _ in range(2):
        counts_df = with_token_counts(docs, tokenizer, tmp_path).select(
            "doc_id", "n_tokens"
        )
        assert_same_rows(
            counts_df,
            [
                (1, 777),
                (2, new_text_count),
                (3, new_text_count),
                (4, capitalized_count),
            ],
        )
        assert cache.read().count() == 4


def test_huggingface_tokenizer_has_distinct_version_and_ignores_truncation(
    spark, tokenizer, tokenizer_dir, tmp_path
):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / "word_bpe_49k.json")
    )
    truncating_tokenizer = tokenizers.Tokenizer.from_str(reference_tokenizer.to_str())
    truncating_tokenizer.enable_truncation(4)
    truncating_tokenizer.enable_padding(length=4)
    truncating_tokenizer.save(str(tmp_path / "limited.json"))
    loaded_tokenizer = Tokenizer.read(tmp_path / "limited.json")
    assert loaded_tokenizer.version() != tokenizer.version()

    rows = make_edge_case_documents(200)
    expected = [
        (
            doc_id,
            text,
            len(reference_tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        with_token_counts(make_documents_df(spark, rows), loaded_tokenizer, tmp_path),
        expected,
    )


def test_invalid_utf8_is_counted_as_replacement_character(
    spark, tokenizer, pieces, tmp_path
):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert with_token_counts(docs, tokenizer, tmp_path).first().n_tokens == len(
        pieces.encode("a\ufffdb")
    )


def test_empty_table(spark, tokenizer, tmp_path):
    counts_df = with_token_counts(make_documents_df(spark, []), tokenizer, tmp_path)
    assert counts_df.collect() == [] and counts_df.dtypes[-1] == ("n_tokens", "bigint")
