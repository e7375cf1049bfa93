"""Seeded, exact-size sampling. Rows are chosen by a hash of their key, so results do not depend on partitioning."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from siftframe.functions import sql
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.joins import broadcast_or_salted_join
from siftframe.operators.ordering import top_rows
from siftframe.operators.reshaping import aggregate, with_expressions
from siftframe.runtime.workspace import materialize_with_metrics


def sample(df: DataFrame, key: Sequence[str], n: int, seed: int = 0) -> DataFrame:
    """Exactly ``n`` different rows, or all if there are fewer, numbered from 1 in ``draw_no``."""
    hashed_df = with_expressions(df, {"_draw": sql.seeded_hash(df, key, seed)})
    return top_rows(
        hashed_df, dict.fromkeys(["_draw", *key], "asc"), n, "draw_no"
    ).drop("_draw")


def sample_per_group(
    df: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    n: int,
    seed: int = 0,
    group_aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Exactly ``n`` different rows of each group, or all if it has fewer, with ``draw_no`` and the size ``n_group``.

    ``group_figures`` names further SQL aggregates over the whole group to set beside its rows.

    The sample is the rows with the smallest draws. A group's size tells how small those are, so only a few times
    ``n`` rows per group are shuffled. Should any group come out short, the bound is raised and the draw repeated.
    """
    valid_df = drop_incomplete_rows(df, by)
    group_stats = materialize_with_metrics(
        aggregate(valid_df, by, {"n_group": "count(*)", **(group_aggregates or {})}),
        n_due=f"coalesce(sum(least(n_group, {n})), 0)",
        largest="max(n_group)",
    )
    hashed_df = broadcast_or_salted_join(
        with_expressions(valid_df, {"_draw": sql.seeded_hash(df, key, seed)}),
        group_stats.table,
        by,
        group_stats.n_bytes,
    )
    window = f"PARTITION BY {', '.join(sql.names(by))} ORDER BY _draw, {', '.join(sql.names(key))}"

    n_candidates = n + 8 * math.sqrt(n) + 40
    while True:
        candidates_df = hashed_df.filter(
            f"(_draw / pow(2, 64) + 0.5D) * n_group <= {sql.double(n_candidates)}"
        )
        ranked_df = with_expressions(
            candidates_df, {"draw_no": f"row_number() OVER ({window})"}
        )
        result = materialize_with_metrics(
            ranked_df.filter(f"draw_no <= {n}").drop("_draw")
        )
        if (
            result.n_rows >= group_stats.figures["n_due"]
            or n_candidates >= group_stats.figures["largest"]
        ):
            return result.table
        n_candidates *= 16
