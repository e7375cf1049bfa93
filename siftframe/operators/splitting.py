"""Deterministic train/validate/test splits with exact sizes.

``randomSplit`` gives only approximate sizes, and its assignments change with the partitioning. Here each row gets a
seeded hash of its key, and histogram passes find the two hash thresholds that separate the splits. A row's split is
then a pure function of its key: the table is neither sorted nor shuffled, and task retries give the same result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from siftframe.functions import sql
from siftframe.operators.cleaning import nan_to_null
from siftframe.operators.reshaping import (
    aggregate,
    with_expressions,
    drop_columns,
    select_columns,
)
from siftframe.runtime.sizes import get_shuffle_partitions
from siftframe.runtime.workspace import materialize, materialize_with_metrics

SPLIT = "split"

# Each histogram pass extends the hash prefix by this many bits, until the boundary buckets are small enough to collect.
BITS_PER_PASS = 10
MAX_LISTED_DRAWS = 8192

# Duplicates of a row are indexed in blocks of this size, so that separate tasks can explode them.
COPIES_PER_BLOCK = 4096

REPEATED_KEY = (
    "The key does not tell the rows apart. Pass key=None for a table without a key."
)


class SplitSizes(NamedTuple):
    train: int
    validate: int
    test: int


class Splits(NamedTuple):
    train: DataFrame
    validate: DataFrame
    test: DataFrame


def holdout_sizes(n: int, test: float = 0.2, validate: float = 0.3) -> SplitSizes:
    """Hold out a fraction for testing, then a fraction of the rest for validation, rounding up (default 56/24/20)."""
    n_test = math.ceil(test * n)
    n_validate = math.ceil(validate * (n - n_test))
    return SplitSizes(n - n_test - n_validate, n_validate, n_test)


def train_share_sizes(n: int, keep: float = 0.8, train: float = 0.75) -> SplitSizes:
    """Reserve ``keep`` for train and validate, then ``train`` of that for train, rounding down (default 60/20/20)."""
    n_train_validate = math.floor(keep * n)
    n_train = math.floor(train * n_train_validate)
    return SplitSizes(n_train, n_train_validate - n_train, n - n_train_validate)


def with_split(
    df: DataFrame,
    key: Sequence[str] | None,
    sizes: Callable[[int], SplitSizes] = holdout_sizes,
    seed: int = 123,
) -> DataFrame:
    """Add a ``split`` column of 'train', 'validate' or 'test', sized by applying ``sizes`` to the row count.

    ``key`` must uniquely identify each row. Pass None for a table without a key: duplicate rows are then indexed, at
    the cost of one shuffle, and each duplicate is assigned independently.
    """
    keyed_df = df if key else _add_duplicate_index(df)
    key = key or keyed_df.columns
    hashed_df = with_expressions(
        keyed_df,
        {
            "_draw": sql.seeded_hash(keyed_df, key, seed),
            "_tie": sql.seeded_hash(keyed_df, key, seed, stream=1),
        },
    )

    counts = _count_hash_prefixes(hashed_df, 64 - BITS_PER_PASS)
    n_train, n_validate, _ = sizes(sum(counts.values()))
    end_offsets = {"train": n_train, "validate": n_train + n_validate}
    thresholds = _get_hashes_at_positions(
        hashed_df,
        counts,
        {name: end - 1 for name, end in end_offsets.items() if end > 0},
    )
    cases = " ".join(
        f"WHEN _draw < {hash_value}L OR (_draw = {hash_value}L AND _tie <= {tiebreaker}L) THEN '{name}'"
        for name, (hash_value, tiebreaker) in thresholds.items()
    )
    split_expr = f"CASE {cases} ELSE 'test' END" if cases else "'test'"
    return hashed_df.selectExpr(*sql.names(df.columns), f"{split_expr} AS {SPLIT}")


def materialize_by_split(df: DataFrame) -> DataFrame:
    """Materialize a table partitioned by ``split``. Scans can prune partitions, but cannot prune on a computed hash."""
    return materialize(df, partition_by=[SPLIT])


def split_tables(df: DataFrame) -> Splits:
    """Return the train, validate and test DataFrames based on the ``split`` column, which is dropped."""
    return Splits(
        *[df.filter(f"{SPLIT} = '{name}'").drop(SPLIT) for name in Splits._fields]
    )


def split_features_and_target(
    df: DataFrame, key: Sequence[str], target: str
) -> tuple[DataFrame, DataFrame]:
    """Return the features and the target as separate DataFrames. Both keep the key so they can be rejoined."""
    return drop_columns(df, [target]), select_columns(df, [*key, target])


@dataclass(frozen=True)
class _Bucket:
    """A bucket of ``n`` hashes that share a prefix, and a position within that bucket."""

    prefix: int
    n: int
    position: int

    @classmethod
    def holding(cls, position: int, counts: dict[int, int]) -> "_Bucket":
        for prefix, n in sorted(counts.items()):
            if position < n:
                return cls(prefix, n, position)
            position -= n
        raise ValueError("The split sizes exceed the number of rows.")


def _get_hashes_at_positions(
    hashed_df: DataFrame, counts: dict[int, int], positions: dict[str, int]
) -> dict[str, tuple[int, int]]:
    """Return the (hash, tiebreaker) pair at each named position in ascending sort order."""
    if not positions:
        return {}
    shift = 64 - BITS_PER_PASS
    buckets = {
        name: _Bucket.holding(position, counts) for name, position in positions.items()
    }
    while True:
        candidates_df = hashed_df.filter(
            f"shiftright(_draw, {shift}) IN ({', '.join(f'{b.prefix}L' for b in buckets.values())})"
        )
        if all(bucket.n <= MAX_LISTED_DRAWS for bucket in buckets.values()):
            break
        if shift < BITS_PER_PASS:
            raise ValueError(REPEATED_KEY)
        shift -= BITS_PER_PASS
        counts = _count_hash_prefixes(candidates_df, shift)
        for name, bucket in buckets.items():
            child_counts = {
                prefix: n
                for prefix, n in counts.items()
                if prefix >> BITS_PER_PASS == bucket.prefix
            }
            buckets[name] = _Bucket.holding(bucket.position, child_counts)

    sorted_hashes = sorted(
        map(tuple, candidates_df.selectExpr("_draw", "_tie").collect())
    )
    thresholds = {
        name: [pair for pair in sorted_hashes if pair[0] >> shift == b.prefix][
            b.position
        ]
        for name, b in buckets.items()
    }
    if any(sorted_hashes.count(threshold) > 1 for threshold in thresholds.values()):
        raise ValueError(REPEATED_KEY)
    return thresholds


def _count_hash_prefixes(hashed_df: DataFrame, shift: int) -> dict[int, int]:
    return dict(
        hashed_df.selectExpr(f"shiftright(_draw, {shift}) AS prefix")
        .groupBy("prefix")
        .count()
        .collect()
    )


def _add_duplicate_index(df: DataFrame) -> DataFrame:
    """The same rows with ``_copy``, which numbers identical rows. No task expands all copies of a frequent row."""
    row_counts = materialize_with_metrics(
        aggregate(nan_to_null(df), df.columns, {"_copies": "count(*)"}),
        most="coalesce(max(_copies), 0)",
    )
    blocks_df = row_counts.table.filter(f"_copies <= {COPIES_PER_BLOCK}").selectExpr(
        "*", "1L AS _first"
    )
    if row_counts.figures["most"] > COPIES_PER_BLOCK:
        skewed_df = row_counts.table.filter(f"_copies > {COPIES_PER_BLOCK}")
        block_starts_df = skewed_df.selectExpr(
            "*", f"explode(sequence(1L, _copies, {COPIES_PER_BLOCK})) AS _first"
        )
        blocks_df = blocks_df.unionByName(
            block_starts_df.repartition(
                get_shuffle_partitions(df.sparkSession),
                *sql.names(block_starts_df.columns),
            )
        )
    index_expr = f"explode(sequence(_first, least(_first + {COPIES_PER_BLOCK - 1}, _copies))) AS _copy"
    return blocks_df.selectExpr(*sql.names(df.columns), index_expr)
