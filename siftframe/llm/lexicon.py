"""Lexicons for the abuse grammar: a short built-in English word list, and insults learned from labelled documents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, least

from siftframe.llm.expressions import content, let, matches
from siftframe.llm.grammar import (
    BREAK,
    CONTRAST,
    INSULT,
    INTENT,
    NEGATION,
    REPORT,
    TARGET,
    VIOLENCE,
)
from siftframe.operators.joins import broadcast_or_salted_join
from siftframe.runtime.workspace import materialize, materialize_with_metrics

# Maps each term to its word class and strength. A term is a lowercase word, or a prefix followed by STEM_MARKER.
Lexicon = Mapping[str, tuple[int, float]]

STEM_MARKER = "-"
STEM_LENGTHS = (5, 6, 7)

CLAUSE_DELIMITERS = ".!?;\n"
TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]++(?:'\p{L}++)?|[.!?;\n]"

# English words, grouped by word class.
ENGLISH_WORDS = {
    INSULT: "asshole assholes bastard bastards cretin cretins dumbass fool fools idiot idiots imbecile imbeciles jerk"
    " loser losers moron morons pathetic scum scumbag stupid worthless",
    VIOLENCE: "beat burn destroy hurt kill murder punch shoot stab strangle",
    INTENT: "going gonna i'll shall should we'll will",
    TARGET: "u ya you you're your yourself yourselves",
    NEGATION: "ain't aren't can't didn't doesn't don't isn't neither never nobody nor not wasn't weren't won't"
    " wouldn't",
    REPORT: "alleged called claimed claims quoted replied reported said says shouted told wrote yelled",
    CONTRAST: "although but however just though yet",
}

ENGLISH_LEXICON: Lexicon = {
    **{delimiter: (BREAK, 1.0) for delimiter in CLAUSE_DELIMITERS},
    **{
        word: (symbol, 1.0)
        for symbol, words in ENGLISH_WORDS.items()
        for word in words.split()
    },
}

# A term is an insult if the Wilson lower bound (z = STANDARD_ERRORS) of its toxic share is at least MIN_TOXIC_SHARE.
MIN_TOXIC_SHARE, STANDARD_ERRORS = 0.45, 2.5

# Maximum number of top-ranked terms that each toxic document contributes to the lexicon.
WORDS_PER_DOCUMENT = 3


def tokens(text: str) -> str:
    """Return SQL that tokenizes a text column into lowercase words and clause delimiters."""
    return matches(f"replace(lower({content(text)}), '\\u2019', '\\'')", TOKEN_PATTERN)


def learn_insult_lexicon(examples_df: DataFrame) -> Lexicon:
    """Learn the words and stems that indicate toxicity from distinct rows of ``text`` and ``is_toxic``.

    A term's strength is the Wilson lower bound of its share of toxic occurrences. Two checks exclude words that only
    happen to appear in a heavily duplicated toxic text: toxic occurrences count once per preceding word, and a term
    must be among the strongest in at least one toxic document. The second check also bounds the lexicon size by the
    number of examples.
    """
    bigrams = let(
        "transform(words, (word, at) -> struct(word, get(words, at - 1)))",
        words=tokens("text"),
    )
    toxic_df = examples_df.filter("is_toxic").selectExpr(
        "xxhash64(text) AS doc", f"inline({bigrams}) AS (word, previous)"
    )
    toxic_df = materialize(
        _explode_terms(toxic_df).selectExpr(
            "doc", "word", "term", "xxhash64(word, previous) AS context"
        )
    )
    toxic_count = least(count_distinct("doc", "word"), count_distinct("context")).alias(
        "n_toxic"
    )
    term_counts_df = toxic_df.groupBy("term").agg(
        toxic_count, expr("min(doc) < max(doc) AS is_shared")
    )
    candidates = materialize_with_metrics(
        term_counts_df.filter(
            f"is_shared AND {_wilson_lower_bound('n_toxic', '0')} >= {MIN_TOXIC_SHARE}"
        )
    )

    non_toxic_df = examples_df.filter("NOT is_toxic").selectExpr(
        f"explode(array_distinct({tokens('text')})) AS word"
    )
    non_toxic_df = (
        broadcast_or_salted_join(
            _explode_terms(non_toxic_df), candidates.table, ["term"], candidates.n_bytes
        )
        .groupBy("term")
        .count()
    )
    strength = _wilson_lower_bound("n_toxic", "coalesce(count, 0)")
    scored_df = candidates.table.join(non_toxic_df, "term", "left").selectExpr(
        "term", f"{strength} AS strength"
    )
    strong_terms = materialize_with_metrics(
        scored_df.filter(f"strength >= {MIN_TOXIC_SHARE}")
    )

    best_term = expr(
        f"max(struct(strength, NOT endswith(term, '{STEM_MARKER}') AS is_word, term)) AS best"
    )
    best_terms_df = (
        broadcast_or_salted_join(
            toxic_df, strong_terms.table, ["term"], strong_terms.n_bytes
        )
        .groupBy("doc", "word")
        .agg(best_term)
    )
    ranked_df = best_terms_df.selectExpr(
        "best", "dense_rank() OVER (PARTITION BY doc ORDER BY best DESC) AS place"
    )
    top_terms_df = (
        ranked_df.filter(f"place <= {WORDS_PER_DOCUMENT}")
        .select("best.term", "best.strength")
        .distinct()
    )
    return {
        term: (INSULT, strength) for term, strength in sorted(top_terms_df.collect())
    }


def _explode_terms(words_df: DataFrame) -> DataFrame:
    """Explode each ``word`` into one ``term`` row for the word itself and one for each of its stems."""
    stems = [
        f"IF(length(word) >= {n}, substr(word, 1, {n}) || '{STEM_MARKER}', NULL)"
        for n in STEM_LENGTHS
    ]
    return words_df.selectExpr(
        "*", f"explode(array(word, {', '.join(stems)})) AS term"
    ).filter("term IS NOT NULL")


def _wilson_lower_bound(positives: str, negatives: str) -> str:
    z = f"{STANDARD_ERRORS}D"
    n = f"({positives} + {negatives})"
    return f"({positives} + {z} * {z} / 2 - {z} * sqrt({positives} / {n} * {negatives} + {z} * {z} / 4)) / ({n} + {z} * {z})"
