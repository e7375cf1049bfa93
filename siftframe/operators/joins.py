"""Equi-joins that handle skewed join keys."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from siftframe.functions import sql
from siftframe.functions.columns import (
    require_columns,
    unique_column_name,
    get_column_type,
)
from siftframe.operators.reshaping import with_expressions, select_columns
from siftframe.operators.sketches import build_partial_sketches
from siftframe.runtime.limits import MAX_BROADCAST_BYTES
from siftframe.runtime.sizes import (
    get_auto_broadcast_threshold,
    estimate_size_bytes,
    get_num_salt_buckets,
)

# A key is hot if it holds more than this fraction of the rows. Adaptive query execution handles any remaining skew.
HOT_KEY_FRACTION = 0.002

# Assumed ratio of a table's in-memory size to its compressed size on disk.
FILE_EXPANSION_FACTOR = 16


def join_many_to_one(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size that has one row per join key.

    Spark chooses the strategy for a lookup within the session's broadcast threshold. Larger ones use :func:`salted_join`.
    """
    if estimate_size_bytes(lookup_df) <= get_auto_broadcast_threshold(df.sparkSession):
        return df.join(lookup_df, list(keys), how)
    return salted_join(df, lookup_df, keys, how, keys_from)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    n_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of known size, using a broadcast join if it fits the limit and a salted join otherwise."""
    if n_bytes <= MAX_BROADCAST_BYTES.get(df.sparkSession):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys (including null) to spread them across all partitions.

    One pass over the key columns detects at most ``1 / HOT_KEY_FRACTION`` hot keys, and only their rows in
    ``lookup_df`` are replicated. The result does not depend on which keys are detected, so when ``df`` is expensive
    to compute, pass a cheaper DataFrame with the same keys as ``keys_from``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    key_types = {key: get_column_type(df, key).simpleString() for key in keys}
    key_hash = f"xxhash64({', '.join(f'try_cast({sql.name(key)} AS {dtype})' for key, dtype in key_types.items())})"
    hot_key_hashes = _find_frequent_values(
        df if keys_from is None else keys_from, key_hash
    )
    if not hot_key_hashes:
        return df.join(lookup_df, list(keys), how)

    is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_key_hashes)})"
    n_salts = get_num_salt_buckets(df.sparkSession)
    salt_col = unique_column_name(df, "salt")
    salted_df = df.selectExpr(
        "*", f"IF({is_hot}, {sql.salt(df, n_salts)}, 0) AS {salt_col}"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0))) AS {salt_col}"
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], keys_from: DataFrame | None = None
) -> DataFrame:
    """Left join each lookup table to ``df``. ``lookups`` maps join key columns to lookup tables.

    Rows with a null or unmatched key are kept. Small lookups are broadcast, so a star schema is joined in one stage.
    """
    max_broadcast_bytes = MAX_BROADCAST_BYTES.get(df.sparkSession)
    require_columns(df, lookups)
    joined_df, output_cols = df, list(df.columns)
    for key, lookup_df in lookups.items():
        require_columns(lookup_df, [key], "A lookup table")
        output_cols += [column for column in lookup_df.columns if column != key]
        if (
            estimate_size_bytes(lookup_df) * FILE_EXPANSION_FACTOR
            <= max_broadcast_bytes
        ):
            joined_df = joined_df.join(broadcast(lookup_df), key, "left")
        else:
            joined_df = salted_join(
                joined_df,
                lookup_df,
                [key],
                "left",
                df if keys_from is None else keys_from,
            )
    return select_columns(joined_df, output_cols)


def outer_join_with_origin(
    left: DataFrame, right: DataFrame, keys: Sequence[str], origin_col: str = "found_in"
) -> DataFrame:
    """Full outer join two tables with unique keys. ``origin_col`` records each key's source: both, left or right."""
    joined_df = left.selectExpr("*", "true AS _left").join(
        right.selectExpr("*", "true AS _right"), list(keys), "full"
    )
    origin_expr = (
        "CASE WHEN _left AND _right THEN 'both' WHEN _left THEN 'left' ELSE 'right' END"
    )
    return with_expressions(joined_df, {origin_col: origin_expr}).drop(
        "_left", "_right"
    )


def _find_frequent_values(df: DataFrame, expression: str) -> list[int]:
    """Use a frequent-items sketch to find the values of a SQL expression in over ``HOT_KEY_FRACTION`` of the rows."""
    top_k = math.ceil(1 / HOT_KEY_FRACTION)
    sketches_df = build_partial_sketches(
        df,
        [],
        {"n": "count(*)", "top": f"approx_top_k({expression}, {top_k}, {4 * top_k})"},
    )
    n_rows, counts = 0, Counter()
    for n, top_items in sketches_df.selectExpr(
        "n", f"filter(top, found -> found.count > n * {HOT_KEY_FRACTION})"
    ).collect():
        n_rows += n
        counts.update(dict(top_items))
    return sorted(
        value
        for value, count in counts.items()
        if count > max(n_rows * HOT_KEY_FRACTION, 1)
    )
