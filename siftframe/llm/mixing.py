"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

All documents in a source have the same expected number of copies, which is usually fractional. Rounding them
independently would let the source's total drift from its target. Instead, pairs of undecided documents transfer their
fractional allocations in a random, unbiased step that preserves their combined word count and leaves at least one of
them with an integer number of copies. Each small group therefore leaves at most one document undecided, and these are
grouped again at the next level of a reduction tree.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, explode, expr, lit, sequence

from siftframe.functions import sql
from siftframe.functions.columns import unique_column_name
from siftframe.functions.literals import create_literal_df
from siftframe.llm.expressions import content, row_key, split_words
from siftframe.runtime.limits import IntSetting
from siftframe.runtime.workspace import materialize

# Maximum number of sources in a mix, since their targets are computed on the driver. Exceeding it raises an error.
MAX_SOURCES = IntSetting("spark.siftframe.maxSources", 100_000)

QUOTA_SCHEMA = "quota_source STRING, tree INT, n_leaves BIGINT, source_size BIGINT, target DOUBLE, whole INT, fraction DOUBLE"


@dataclass(frozen=True)
class MixConfig:
    """The target composition of a mix, measured in words.

    ``weights`` is either a mapping from source name to weight, where unlisted sources get 0, or a list that is cycled
    over the sources in code point order, nulls last. A ``total_share`` fraction of all words is divided among the
    sources by weight. No source is repeated more than ``max_repeats`` times; any shortfall is redistributed to the
    other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_repeats) < 0:
            raise ValueError(
                "A recipe takes at least one weight, and no negative number."
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return the exact target word count per source, allocating in ascending order of capacity per unit weight."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        weights_by_source = (
            self.weights
            if isinstance(self.weights, Mapping)
            else dict(zip(sources, itertools.cycle(self.weights)))
        )
        weights = {
            source: Fraction(weights_by_source[source])
            for source in sources
            if weights_by_source.get(source)
        }
        targets = dict.fromkeys(sources, Fraction(0))
        remaining_words = Fraction(self.total_share) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            capacity = Fraction(self.max_repeats * sizes[source])
            targets[source] = min(
                remaining_words * weights[source] / remaining_weight, capacity
            )
            remaining_words -= targets[source]
            remaining_weight -= weights[source]
        return targets


def plan_mix(
    docs_df: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    fan_in: int = 1024,
) -> DataFrame:
    """Return each row's ID, source, ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``.

    ``copies`` is the source's target divided by its size, randomly rounded down or up. Only the last undecided document
    of a source is rounded to the nearest integer, so the sampled word count differs from the target by at most half
    that document's size. ``fan_in`` is the expected number of documents per tree node, regardless of source size.

    Null is treated as a regular source. Documents without words get no copies. Rows with the same ID, text and source
    are rounded together as one large document. The plan is deterministic for the same rows and config.
    """
    copy_counts_df = _compute_copy_counts(docs_df, config, doc_id, text, source, fan_in)
    exploded_df = copy_counts_df.withColumn("row", explode(sequence(lit(1), "n_rows")))
    metric_cols = ["size", "source_size", "target", "copies"]
    return exploded_df.select("id", "source", *metric_cols).toDF(
        doc_id, source, *metric_cols
    )


def mix(
    docs_df: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    fan_in: int = 1024,
) -> DataFrame:
    """Replicate each row, unchanged, according to :func:`plan_mix`. Texts are shuffled once, before replication."""
    key_col = unique_column_name(docs_df, "row")
    copies_col = unique_column_name(docs_df, "copies")
    sampled_df = (
        _compute_copy_counts(docs_df, config, doc_id, text, source, fan_in)
        .filter("copies > 0")
        .select("key", "copies")
    )
    joined_df = docs_df.withColumn(key_col, expr(row_key(doc_id, text, source))).join(
        sampled_df.toDF(key_col, copies_col), key_col
    )
    return joined_df.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def pivotal_sample(
    masses: Sequence[int], allocations: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one allocation to either 0 or its mass, preserving the sum and each expected value.

    Each allocation must be between 0 and its mass. The current undecided one (the pivot) is paired with each of the
    others in turn, whose uniform random draw determines the direction of the transfer.
    """
    allocations, pivot = list(allocations), None
    for i, draw in enumerate(draws):
        if not 0 < allocations[i] < masses[i]:
            continue
        if pivot is not None:
            pair_total = allocations[pivot] + allocations[i]
            lower = max(pair_total - masses[i], 0.0)
            upper = min(pair_total, float(masses[pivot]))
            allocations[pivot] = (
                upper if draw * (upper - lower) < allocations[pivot] - lower else lower
            )
            allocations[i] = pair_total - allocations[pivot]
        if pivot is None or not 0 < allocations[pivot] < masses[pivot]:
            pivot = i if 0 < allocations[i] < masses[i] else None
    return allocations


def _compute_copy_counts(
    docs_df: DataFrame,
    config: MixConfig,
    doc_id: str,
    text: str,
    source: str,
    fan_in: int,
) -> DataFrame:
    """Compute the number of copies of each distinct row, identified by ``key``."""
    if fan_in < 2:
        raise ValueError(f"A node joins at least two documents, not {fan_in}.")
    sizes_df = docs_df.selectExpr(
        f"{row_key(doc_id, text, source)} AS key",
        f"{sql.name(doc_id)} AS id",
        f"CAST({sql.name(source)} AS STRING) AS source",
        f"CAST(size({split_words(content(text))}) AS BIGINT) AS size",
    )
    distinct_docs_df = materialize(
        sizes_df.groupBy(sizes_df.columns).agg(count("*").alias("n_rows"))
    )
    quotas = _compute_quotas(distinct_docs_df, config, fan_in)
    quotas_df = broadcast(create_literal_df(docs_df.sparkSession, quotas, QUOTA_SCHEMA))
    undecided_df = distinct_docs_df.join(
        quotas_df, expr("source <=> quota_source")
    ).selectExpr(
        *distinct_docs_df.columns,
        *["source_size", "target", "whole", "tree"],
        f"pmod(xxhash64({int(config.seed)}L, key), n_leaves) AS node",
        "size * n_rows AS mass",
        "size * n_rows * fraction AS due",
    )

    level_dfs = []
    n_nodes = max((quota["n_leaves"] for quota in quotas), default=1)
    while n_nodes:
        draw = expr(
            f"xxhash64({int(config.seed)}L, {len(level_dfs)}, key) / pow(2, 64) + 0.5D"
        )
        node_groups = undecided_df.withColumn("draw", draw).groupBy("tree", "node")
        level_dfs.append(
            materialize(
                node_groups.applyInArrow(
                    _sample_tree_node, undecided_df.schema.toNullable()
                )
            )
        )
        undecided_df = (
            level_dfs[-1]
            .filter("due > 0 AND due < mass")
            .withColumn("node", expr(f"node DIV {fan_in}"))
        )
        n_nodes = math.ceil(n_nodes / fan_in) if n_nodes > 1 else 0

    decided_df = level_dfs.pop()
    for level_df in level_dfs:
        decided_df = decided_df.union(level_df.filter("due <= 0 OR due >= mass"))
    return decided_df.withColumn(
        "copies", expr("IF(size = 0, 0, whole + CAST(2 * due >= mass AS INT))")
    )


def _compute_quotas(
    distinct_docs_df: DataFrame, config: MixConfig, fan_in: int
) -> list[dict]:
    limit = MAX_SOURCES.get(distinct_docs_df.sparkSession)
    source_totals = (
        distinct_docs_df.groupBy("source")
        .agg(expr("sum(size * n_rows)"), count("*"))
        .limit(limit + 1)
        .collect()
    )
    if len(source_totals) > limit:
        raise ValueError(
            f"There are more than {limit} sources; merge some, or raise {MAX_SOURCES.key}."
        )
    targets = config.targets({source: size for source, size, _ in source_totals})
    return [
        {
            "quota_source": source,
            "tree": tree_id,
            "n_leaves": math.ceil(n_docs / fan_in),
            "source_size": size,
            "target": float(targets[source]),
            "whole": targets[source] // max(size, 1),
            "fraction": float(targets[source] / max(size, 1) % 1),
        }
        for tree_id, (source, size, n_docs) in enumerate(source_totals)
    ]


def _sample_tree_node(node: pa.Table) -> pa.Table:
    """Run pivotal sampling on one tree node, largest documents first so that the one left undecided is small."""
    node = node.sort_by([("mass", "descending"), ("key", "ascending")])
    allocations = pivotal_sample(
        *(node[column].to_pylist() for column in ("mass", "due", "draw"))
    )
    return node.drop_columns(["due", "draw"]).append_column(
        "due", pa.array(allocations, pa.float64())
    )
