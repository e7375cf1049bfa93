"""Count tokens using a cache keyed by text hash, so each text is encoded once per tokenizer version."""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8, sha2, unhex

from siftframe.functions.columns import unique_column_name
from siftframe.functions.literals import create_literal_df
from siftframe.llm.expressions import content
from siftframe.operators.joins import join_many_to_one
from siftframe.runtime.files import HadoopPath
from siftframe.runtime.workspace import materialize, materialize_with_metrics

# Maps each tokenizer file extension to the library that loads it.
TOKENIZER_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT"


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialized to the executors with the query."""

    library: str
    definition: bytes

    @classmethod
    def read(cls, path: str | Path) -> "Tokenizer":
        path = Path(path)
        if path.suffix not in TOKENIZER_LIBRARIES:
            raise ValueError(
                f"A tokenizer file ends in one of {list(TOKENIZER_LIBRARIES)}; got {path.name!r}."
            )
        return cls(TOKENIZER_LIBRARIES[path.suffix], path.read_bytes())

    def version(self) -> str:
        """Return a hash of the tokenizer file and library version, which together determine a text's token count."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.definition).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens without truncation, padding or added special tokens."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


class TokenCountCache:
    """Append-only cache of token counts for one tokenizer version, stored as Parquet batches of ``(digest, n_tokens)``.

    Each row is valid independently and each append writes to its own directory, so partially written batches and
    concurrent runs that add the same text are safe.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: Tokenizer):
        self._spark = spark
        self._folder = f"{str(cache_dir).rstrip('/')}/tokenizer-{tokenizer.version()}"

    def read(self) -> DataFrame:
        batch_paths = HadoopPath(self._spark, f"{self._folder}/batch-*").matches()
        if not batch_paths:
            return create_literal_df(self._spark, [], CACHE_SCHEMA)
        return self._spark.read.schema(CACHE_SCHEMA).parquet(*batch_paths)

    def append(self, counts_df: DataFrame) -> DataFrame:
        """Write the counts as a new batch and return a DataFrame that reads it back."""
        batch_path = f"{self._folder}/batch-{uuid.uuid4().hex}"
        counts_df.write.parquet(batch_path)
        return self._spark.read.schema(CACHE_SCHEMA).parquet(batch_path)


def with_token_counts(
    docs: DataFrame, tokenizer: Tokenizer, cache_dir: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, encoding only the distinct texts that are missing from the cache in ``cache_dir``.

    The cache key is the SHA-256 of the normalised text: null becomes an empty string, and invalid UTF-8 bytes become
    U+FFFD. Case, whitespace and Unicode form are preserved, because each can affect the token count.

    The cache lookup uses only digests, so no text is shuffled or encoded unless there is a cache miss. Duplicates are
    combined before every shuffle. All input rows are returned, including duplicates; empty or null text has 0 tokens.
    """
    cache = TokenCountCache(docs.sparkSession, cache_dir, tokenizer)
    normalised_text = make_valid_utf8(expr(content(text_col)))
    digest = unhex(sha2(normalised_text, 256)).alias("digest")

    digests_df = materialize(docs.select(digest))
    cached_df = (
        cache.read()
        .join(digests_df.distinct(), "digest", "left_semi")
        .dropDuplicates(["digest"])
    )
    lookup = materialize_with_metrics(
        digests_df.distinct().join(cached_df, "digest", "left"),
        n_misses="count_if(n_tokens IS NULL)",
    )
    counts_df = lookup.table.filter("n_tokens IS NOT NULL")
    if lookup.figures["n_misses"]:
        texts_df = docs.select(digest, normalised_text.alias("text")).dropDuplicates(
            ["digest"]
        )
        if lookup.figures["n_misses"] < lookup.n_rows:
            # Materialize so Spark knows the size and can broadcast a small set of misses, filtering before the shuffle.
            misses_df = materialize(
                lookup.table.filter("n_tokens IS NULL").select("digest")
            )
            texts_df = texts_df.join(misses_df, "digest", "left_semi")
        counts_df = counts_df.unionByName(
            cache.append(
                texts_df.select(
                    "digest", _token_count_column(tokenizer, "text").alias("n_tokens")
                )
            )
        )

    join_key = unique_column_name(docs, "digest")
    count_col = unique_column_name(docs, "count")
    joined_df = join_many_to_one(
        docs.withColumn(join_key, digest),
        counts_df.toDF(join_key, count_col),
        [join_key],
        "left",
        digests_df.toDF(join_key),
    )
    return joined_df.withColumn("n_tokens", col(count_col)).drop(join_key, count_col)


def _token_count_column(tokenizer: Tokenizer, text_col: str) -> Column:
    @arrow_udf("BIGINT")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = tokenizer.counter()
        for texts in batches:
            yield pa.array([count_fn(text.as_py()) for text in texts], pa.int64())

    return count_tokens(text_col)
