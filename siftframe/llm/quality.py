"""Score document quality with count-based heuristics and an n-gram likelihood ratio of trusted to raw text.

The ratio of two hashed n-gram multinomials is the importance weight of Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023). Here it is normalized by length and compared with a threshold, so the
result is deterministic. Implemented in pure Spark SQL.
"""

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    greatest,
    lit,
    pmod,
    size,
    transform,
    when,
)

from siftframe.functions import sql
from siftframe.functions.literals import nested_literal
from siftframe.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    content,
    let,
    matches,
    with_column_once,
    with_struct_fields,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# A token is a run of ASCII punctuation or of other non-whitespace characters, so "!!" becomes a separate feature.
PUNCTUATION = re.escape(string.punctuation)
TOKEN_PATTERN = f"[^{WHITESPACE_CHARS}{PUNCTUATION}]+|[{PUNCTUATION}]+"

# The ratios are embedded in the query plan as a literal, so the number of buckets is capped.
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    ``min_log_ratio`` is in nats per n-gram. It is negative because text typical of the raw corpus scores below 0.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.3


@dataclass(frozen=True)
class NgramRatio:
    """Log ratios of trusted to raw probability, one per hash bucket of token unigrams and bigrams."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        trusted_df: DataFrame,
        raw_df: DataFrame,
        text: str = "text",
        n_buckets: int = 1 << 16,
        smoothing: float = 4.0,
    ) -> "NgramRatio":
        """Fit the model on all n-grams in both DataFrames. Each task shuffles at most one count per bucket.

        The trusted multinomial is smoothed towards the raw one: a bucket's ratio is its trusted count over the count
        expected under the raw distribution, with ``smoothing`` added to both. Rare buckets therefore have little
        effect, and without any trusted text every ratio is 1.
        """
        target_df = trusted_df.selectExpr(
            f"{content(text)} AS text", "1 AS in_trusted", "0 AS in_raw"
        )
        return cls._from_counts(
            target_df.union(raw_df.selectExpr(content(text), "0", "1")),
            n_buckets,
            smoothing,
        )

    @classmethod
    def fit_within(
        cls,
        raw_df: DataFrame,
        is_trusted: Column,
        text: str = "text",
        n_buckets: int = 1 << 16,
        smoothing: float = 4.0,
    ) -> "NgramRatio":
        """Like :meth:`fit`, in one scan, with ``is_trusted`` selecting the trusted rows. Null counts as untrusted."""
        in_trusted = when(is_trusted, 1).otherwise(0).alias("in_trusted")
        labelled_df = raw_df.select(
            expr(content(text)).alias("text"), in_trusted, lit(1).alias("in_raw")
        )
        return cls._from_counts(labelled_df, n_buckets, smoothing)

    @classmethod
    def _from_counts(
        cls, labelled_df: DataFrame, n_buckets: int, smoothing: float
    ) -> "NgramRatio":
        if not 1 <= n_buckets <= MAX_BUCKETS or smoothing <= 0:
            raise ValueError(
                f"It takes 1 to {MAX_BUCKETS} buckets and a positive smoothing."
            )
        # Same buckets as in scoring, but exploded to one row per token, which Spark can codegen, unlike a lambda.
        label_cols = ["in_trusted", "in_raw"]
        token_pairs = "inline(arrays_zip(tokens, slice(tokens, 2, size(tokens)))) AS (token, after)"
        pairs_df = labelled_df.selectExpr(
            *label_cols, f"{matches('text', TOKEN_PATTERN)} AS tokens"
        ).selectExpr(*label_cols, token_pairs)
        hashes_df = pairs_df.selectExpr(
            *label_cols,
            "hash(token) AS token",
            "IF(after IS NULL, NULL, hash(after)) AS after",
        )
        ngrams_df = hashes_df.selectExpr(
            *label_cols,
            "stack(2, token, IF(after IS NULL, NULL, hash(token, after))) AS ngram",
        )
        counts = (
            ngrams_df.dropna()
            .groupBy(pmod("ngram", lit(n_buckets)))
            .sum(*label_cols)
            .collect()
        )

        scale = sum(n_trusted for _, n_trusted, _ in counts) / max(
            sum(n_raw for *_, n_raw in counts), 1
        )
        log_ratios = [0.0] * n_buckets
        for bucket, n_trusted, n_raw in counts:
            log_ratios[bucket] = round(
                math.log((n_trusted + smoothing) / (n_raw * scale + smoothing)), 4
            )
        return cls(tuple(log_ratios))

    def score(self, text: str = "text") -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 if it has none. Requires no shuffle."""
        log_ratios = nested_literal(self.log_ratios, "ARRAY<DOUBLE>")

        def mean_log_ratio(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + log_ratios[bucket]
            )
            return total / greatest(size(buckets), lit(1))

        return transform(
            array(expr(_ngram_buckets(content(text), len(self.log_ratios)))),
            mean_log_ratio,
        )[0]


def evaluate_quality(
    docs: DataFrame,
    model: NgramRatio,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add the columns of :func:`with_text_counts`, then ``base_failed``, ``log_ratio`` and ``kept``.

    A document fails the base rules if it is too short or too repetitive. It is kept if it passes them and its log
    ratio is at least the threshold. Rows are evaluated independently, so identical texts get the same result. An
    empty or null text fails.
    """
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    counts_df = with_text_counts(docs, text).withColumn(
        "base_failed", too_short | too_repetitive
    )
    scored_df = with_column_once(counts_df, "log_ratio", model.score(text))
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("log_ratio") >= rules.min_log_ratio)
    )


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add five count columns, all 0 for an empty or null text.

    They are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, the non-blank lines
    that duplicate an earlier line; and ``n_repeat_words``, the words covered by trigrams that occur more than once.
    """
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(body, {sql.text(SYMBOL_PATTERN)})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(words) > {REPEAT_WINDOW}, {_count_repeated_words('words')}, 0)",
    }
    counts_struct = let(
        f"struct({', '.join(f'CAST({count} AS BIGINT) AS {name}' for name, count in counts.items())})",
        body=content(text),
        words=split_words("body"),
        lines=rf"filter(split(body, '\n'), line -> line RLIKE {sql.text(WORD_PATTERN)})",
    )
    return with_struct_fields(docs, expr(counts_struct))


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by repeated windows.

    Sorting the windows by their 64-bit hash makes duplicates adjacent, so the cost is O(n log n).
    """
    window = ", ".join(f"{words}[start + {offset}]" for offset in range(REPEAT_WINDOW))
    is_repeat = (
        "item.digest IN (get(ordered, at - 1).digest, get(ordered, at + 1).digest)"
    )
    newly_covered = f"transform(starts, (start, at) -> least(start - get(starts, at - 1), {REPEAT_WINDOW}))"
    n_covered = let(
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
        ordered="sort_array(transform(digests, (digest, start) -> struct(digest AS digest, start AS start)))",
        starts=f"sort_array(filter(ordered, (item, at) -> {is_repeat}).start)",
    )
    return let(
        f"IF(size(array_distinct(digests)) = size(digests), 0, {n_covered})",
        digests=f"transform(sequence(0, size({words}) - {REPEAT_WINDOW}), start -> xxhash64({window}))",
    )


def _ngram_buckets(text: str, n_buckets: int) -> str:
    """Build SQL for the hash bucket of every token unigram and bigram."""
    unigrams = f"transform(hashes, token -> pmod(token, {n_buckets}))"
    bigrams = f"transform(slice(hashes, 2, size(hashes)), (token, at) -> pmod(hash(hashes[at], token), {n_buckets}))"
    return let(
        f"concat({unigrams}, {bigrams})",
        hashes=f"transform({matches(text, TOKEN_PATTERN)}, token -> hash(token))",
    )
