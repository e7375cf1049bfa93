"""Score documents for toxicity by matching their clauses against a weighted finite-state grammar."""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from siftframe.functions import sql
from siftframe.functions.columns import unique_column_name
from siftframe.llm.batches import counts_to_offsets, split_batch
from siftframe.llm.expressions import content, with_column_once, with_struct_fields
from siftframe.llm.grammar import BREAK, INSULT, OTHER, VIOLENCE, build_abuse_grammar
from siftframe.llm.lexicon import (
    ENGLISH_LEXICON,
    STEM_LENGTHS,
    STEM_MARKER,
    Lexicon,
    learn_insult_lexicon,
    tokens,
)
from siftframe.runtime.workspace import materialize

DEFAULT_THRESHOLD = 0.3
SLICE_TOKENS = 1 << 19

# Logistic regression features, as SQL expressions over a document's match results.
FEATURES = (
    "1D",
    "IF(found.evidence > 0, 1D, 0D)",
    "IF(found.evidence > 0, ln(found.evidence), 0D)",
    "IF(found.evidence > 0, ln(1 + found.n_tokens / 100), 0D)",
)

# Coefficients of the untrained model, also used as the prior mean. One direct insult marks a short text as toxic.
PRIOR_COEFFICIENTS = (-4.0, 4.5, 1.5, -0.7)

MATCH_RESULT_SCHEMA = (
    "n_tokens BIGINT, n_clauses BIGINT, evidence DOUBLE, worst_clause STRING"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's lexicon and the logistic regression coefficients that map clause weights to a probability.

    The default ``ToxicityModel()`` scores English text without training.
    """

    lexicon: Lexicon = field(default_factory=lambda: ENGLISH_LEXICON)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        id_col: str = "doc_id",
        text_col: str = "text",
        max_examples: int = 30_000,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Learn insult terms and coefficients from a seeded sample of at most ``max_examples`` labelled ids.

        Labels are 0 or 1. Null labels and ids are ignored, an id with conflicting labels is treated as toxic, and
        examples are deduplicated by text and label. Ids serve only as the join key between labels and texts. Returns
        the untrained model if there are no examples.
        """
        labels_df = labels.selectExpr(
            f"{sql.name(id_col)} AS id",
            f"CAST({sql.name(label_col)} AS BOOLEAN) AS is_toxic",
        )
        labels_df = (
            labels_df.dropna().groupBy("id").agg(F.max("is_toxic").alias("is_toxic"))
        )
        sample_df = labels_df.orderBy(
            expr(sql.seeded_hash(labels_df, ["id"], seed)), "id"
        ).limit(max_examples)
        texts_df = docs.selectExpr(
            f"{sql.name(id_col)} AS id", f"{content(text_col)} AS text"
        )
        examples_df = materialize(
            texts_df.join(broadcast(sample_df), "id")
            .select("text", "is_toxic")
            .distinct()
        )

        lexicon = {**learn_insult_lexicon(examples_df), **ENGLISH_LEXICON}
        matches_df = with_column_once(
            examples_df, "found", _match_abuse_grammar(lexicon, "text")
        )
        feature_counts_df = matches_df.groupBy(
            expr(f"array({', '.join(FEATURES)})"), "is_toxic"
        ).count()
        return cls(
            lexicon, _fit_logistic_regression(sorted(feature_counts_df.collect()))
        )

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, between 0 and 1, and the match details ``n_clauses``, ``evidence`` and ``worst_clause``.

        ``evidence`` is the total weight of the matched clauses. The score depends only on the text, so identical texts
        score the same. All texts with no match, including empty and null ones, get the same score and a null
        ``worst_clause``.
        """
        log_odds = " + ".join(
            f"{sql.double(c)} * {feature}"
            for c, feature in zip(self.coefficients, FEATURES)
        )
        match_fields = ", ".join(
            f"found.{name} AS {name}"
            for name in ("n_clauses", "evidence", "worst_clause")
        )
        match_col = unique_column_name(docs, "found")
        result_expr = f"transform(array({match_col}), found -> struct(1 / (1 + exp(-({log_odds}))) AS score, {match_fields}))[0]"
        return with_struct_fields(
            docs.withColumn(match_col, _match_abuse_grammar(self.lexicon, text_col)),
            expr(result_expr),
        ).drop(match_col)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns unchanged."""
    scored_df = model.transform(
        docs.selectExpr("struct(*) AS document", f"{sql.name(text_col)} AS text")
    )
    return scored_df.filter(col("score") < threshold).select("document.*")


class _ClauseMatcher:
    """Tags each token with its word class and runs the grammar on clauses containing an insult or violence term."""

    def __init__(self, lexicon: Lexicon):
        self._grammar = build_abuse_grammar()
        self._terms = list(lexicon)
        self._symbols = np.array(
            [*(symbol for symbol, _ in lexicon.values()), OTHER], np.int8
        )
        self._strengths = np.array(
            [*(strength for _, strength in lexicon.values()), 0.0]
        )

    def findings(self, documents: pa.ListArray) -> pa.StructArray:
        words = documents.flatten()
        n_tokens = documents.value_lengths().to_numpy().astype(np.int64)
        term_indices = self._entries(words)
        offsets = counts_to_offsets(n_tokens)
        symbols = self._symbols[term_indices]
        clause_bounds = np.union1d(offsets, np.flatnonzero(symbols == BREAK) + 1)
        candidate_positions = np.flatnonzero(
            (symbols == INSULT) | (symbols == VIOLENCE)
        )

        matches_by_doc = [[] for _ in range(len(documents))]
        for clause_index in np.unique(
            np.searchsorted(clause_bounds, candidate_positions, "right")
        ):
            start = clause_bounds[clause_index - 1]
            stop = clause_bounds[clause_index]
            weight = self._grammar.weigh(
                symbols[start:stop].tolist(),
                self._strengths[term_indices[start:stop]].tolist(),
            )
            if weight:
                matches_by_doc[np.searchsorted(offsets, start, "right") - 1].append(
                    (weight, start, stop)
                )

        columns = {
            "n_tokens": pa.array(n_tokens),
            "n_clauses": pa.array(map(len, matches_by_doc), pa.int64()),
            "evidence": pa.array(
                [
                    math.fsum(weight for weight, *_ in clauses)
                    for clauses in matches_by_doc
                ],
                pa.float64(),
            ),
            "worst_clause": pa.array(
                [
                    (
                        " ".join(words[slice(*max(clauses)[1:])].to_pylist())
                        if clauses
                        else None
                    )
                    for clauses in matches_by_doc
                ],
                pa.string(),
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index: the exact match, else the longest matching stem, else the lexicon size."""
        encoded = words.cast(pa.string()).dictionary_encode()
        stems = [
            pc.utf8_slice_codeunits(encoded.dictionary, 0, n)
            for n in reversed(STEM_LENGTHS)
        ]
        forms = [
            encoded.dictionary,
            *(pc.binary_join_element_wise(stem, STEM_MARKER, "") for stem in stems),
        ]
        terms = pa.array(self._terms, pa.string())
        term_indices = pc.coalesce(
            *(pc.index_in(form, terms) for form in forms)
        ).fill_null(len(terms))
        return term_indices.to_numpy()[encoded.indices.to_numpy()]


def _match_abuse_grammar(lexicon: Lexicon, text_col: str) -> Column:
    matcher = _ClauseMatcher(lexicon)

    @arrow_udf(MATCH_RESULT_SCHEMA)
    def match_clauses(documents: pa.Array) -> pa.Array:
        chunks = split_batch(documents, documents.value_lengths(), SLICE_TOKENS)
        return pa.concat_arrays([matcher.findings(chunk) for chunk in chunks])

    return match_clauses(expr(tokens(text_col)))


def _fit_logistic_regression(
    feature_counts: list[tuple[list[float], bool, int]], max_iter: int = 200
) -> tuple[float, ...]:
    """Fit coefficients by damped Newton's method, with a unit-variance normal prior centred on the defaults."""
    if not feature_counts:
        return PRIOR_COEFFICIENTS
    features, labels, counts = map(np.array, zip(*feature_counts))
    coefficients = prior = np.array(PRIOR_COEFFICIENTS)
    for _ in range(max_iter):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (counts * (labels - probabilities)) - (
            coefficients - prior
        )
        neg_hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients = coefficients + step / max(np.abs(features @ step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.tolist())
