"""Jobs that run each corpus operator on the full ``documents`` table of a data directory, with production settings.

``documents`` has the columns ``doc_id, text, lang, source, n_chars``. ``labels`` has ``doc_id, quality, toxic`` for a
subset of the documents. Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, octet_length, sha2, size

from siftframe.functions.columns import unique_column_name
from siftframe.llm.bpe import Vocabulary, round_trip
from siftframe.llm.expressions import (
    WORD_PATTERN,
    content,
    with_column_once,
    split_words,
)
from siftframe.llm.mixing import MixConfig, plan_mix
from siftframe.llm.passages import remove_repeated_passages
from siftframe.llm.pseudonyms import pseudonymise, get_session_key
from siftframe.llm.quality import NgramRatio, evaluate_quality
from siftframe.llm.sharding import assign_shards
from siftframe.llm.simhash import near_duplicate_groups
from siftframe.llm.token_counts import Tokenizer, with_token_counts
from siftframe.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel
from siftframe.operators.joins import broadcast_or_salted_join
from siftframe.runtime.sizes import repartition_if_small
from siftframe.runtime.workspace import resolve_output_path, materialize_with_metrics
from siftframe.sources.catalog import read_dataset

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096
PASSAGE_WORDS = 13
N_SHARDS = 16
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
RECIPE = MixConfig(weights=(5, 2, 1), total_share=1.0, max_repeats=3)

# Selects the 25% of documents whose toxicity labels are held out for evaluation.
IS_HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 <=> 2"


def token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    Counts are cached under ``output_dir``, so a later run with the same directory encodes only new texts.
    """
    tokenizer = Tokenizer.read(
        _resolve_tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER)
    )
    docs_df = _documents(spark, data_dir).withColumn(
        "n_bytes", octet_length(expr(content("text"))).cast("long")
    )
    counts_df = with_token_counts(
        docs_df, tokenizer, resolve_output_path(spark, output_dir, "token_counts")
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that pass the quality filter, using those labelled high quality as the reference set."""
    docs_df = _documents(spark, data_dir)
    positive_labels = materialize_with_metrics(
        read_dataset(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id", "quality")
        .distinct()
    )
    texts_df = repartition_if_small(docs_df.select("doc_id", "text"), docs_df)
    model = NgramRatio.fit_within(
        broadcast_or_salted_join(
            texts_df, positive_labels.table, ["doc_id"], positive_labels.n_bytes, "left"
        ),
        col("quality") == 1,
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(texts_df, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-gram found in an earlier document, and return word counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        _documents(spark, data_dir).select("doc_id", "text"), PASSAGE_WORDS
    )
    kept_sha256 = (
        f"sha2(concat_ws(' ', {split_words(content('text'))}), 256) AS kept_sha256"
    )
    return deduplicated_df.selectExpr("doc_id", "n_words", "n_removed", kept_sha256)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by byte size, and to a slot within that shard.

    Assignment depends on size rather than ID, so ``grown_shard`` (the assignment after adding a shard) is always null.
    """
    return assign_shards(_documents(spark, data_dir), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        f"crc32(CAST({content('text')} AS BINARY)) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms, using the session key."""
    pseudonymised_df = pseudonymise(
        repartition_if_small(_documents(spark, data_dir)), get_session_key(spark)
    )
    return pseudonymised_df.selectExpr(
        "doc_id", "text", "size(replaced_kinds) AS n_replaced", "replaced_kinds"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within a Hamming distance of 2."""
    groups_df = near_duplicate_groups(
        repartition_if_small(_documents(spark, data_dir)),
        SHINGLE_WORDS,
        MAX_BIT_DISTANCE,
    )
    return groups_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the held-out labels."""
    docs_df = _documents(spark, data_dir)
    return (
        fit_toxicity_model(docs_df, data_dir)
        .transform(repartition_if_small(docs_df))
        .selectExpr(
            "doc_id",
            f"{IS_HELD_OUT} AS held_out",
            "score",
            f"CAST(score >= {DEFAULT_THRESHOLD}D AS INT) AS predicted",
            "n_clauses",
            "worst_clause",
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, with source weights cycling 5, 2, 1."""
    plan_df = plan_mix(_documents(spark, data_dir), RECIPE)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token IDs and the decoded bytes."""
    encoded_df = with_round_trip_digests(
        repartition_if_small(_documents(spark, data_dir)),
        load_vocabulary(tokenizer_dir),
    )
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_round_trip_digests(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and SHA-256 digests of the comma-separated IDs and the decoded bytes."""
    temp_col = unique_column_name(docs_df, "round_trip")
    token_ids = col(temp_col)["token_ids"]
    decoded = col(temp_col)["decoded"]
    output_cols = {
        "token_ids": token_ids,
        "n_tokens": size(token_ids).cast("long"),
        "ids_sha256": sha2(concat_ws(",", token_ids.cast("array<string>")), 256),
        "decoded_sha256": sha2(decoded, 256),
    }
    return (
        with_column_once(docs_df, temp_col, round_trip(vocabulary))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def fit_toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``docs_df``, excluding the held-out set."""
    return ToxicityModel.fit(
        docs_df,
        read_dataset(docs_df.sparkSession, data_dir, "labels").filter(
            f"NOT ({IS_HELD_OUT})"
        ),
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.read(_resolve_tokenizer_path(tokenizer_dir, ENCODING_VOCABULARY))


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return Path(directory, name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents")


_WORDS_SQL = f"SELECT *, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents"

# Reference SQL for the columns of quality_verdicts, up to and including base_failed.
TEXT_COUNTS_SQL = f"""
WITH docs AS ({_WORDS_SQL}),
positions AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs),
windows AS (
    SELECT doc_id, start, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM positions WINDOW text AS (PARTITION BY doc_id ORDER BY start)
),
repeats AS (SELECT * FROM windows WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeats) GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM docs
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
WITH docs AS ({_WORDS_SQL}),
positions AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT doc_id, place AS start,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM positions QUALIFY place + 13 <= n
),
lost AS (SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT doc_id, unnest(range(start, start + 13)) AS place FROM lost),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM positions ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
