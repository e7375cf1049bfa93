"""Corpus pipeline from raw documents to token ids: toxicity filter, near-dedup, PII, source mixing and BPE encoding.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Each output is materialized to Parquet, so losing an executor recomputes at most the
current stage. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from siftframe.llm.jobs import (
    MAX_BIT_DISTANCE,
    RECIPE,
    SHINGLE_WORDS,
    fit_toxicity_model,
    load_vocabulary,
    with_round_trip_digests,
)
from siftframe.llm.mixing import mix
from siftframe.llm.pseudonyms import pseudonymise, get_session_key
from siftframe.llm.simhash import drop_near_duplicates
from siftframe.llm.toxicity import drop_toxic
from siftframe.runtime.sizes import repartition_if_small
from siftframe.runtime.workspace import materialize
from siftframe.sources.catalog import read_dataset


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a model fitted to the labels in ``sf_dir``. Empty and null texts score as clean."""
    return drop_toxic(repartition_if_small(docs), fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Empty and null texts form a single cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. Keeps all rows and adjusts ``n_chars`` for any change in text length."""
    pseudonymised_df = pseudonymise(
        docs.selectExpr("struct(*) AS document", "text"), get_session_key(spark)
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = expr("coalesce(length(text) - length(document.text), 0)")
        document = document.withField("n_chars", col("document.n_chars") + length_delta)
    return pseudonymised_df.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    Repeated rows keep their id. Rows with no words are dropped.
    """
    return mix(docs, RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count and round-trip digests. A null text yields no ids."""
    return with_round_trip_digests(docs, load_vocabulary()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the encoded training mix."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
