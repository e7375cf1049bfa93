"""Partition documents into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Iterative histogram passes find the split keys first, so the documents are shuffled only once.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    get,
    lit,
    row_number,
    shiftright,
    when,
)

from siftframe.functions import sql
from siftframe.functions.columns import unique_column_name
from siftframe.functions.literals import nested_literal
from siftframe.llm.expressions import content
from siftframe.runtime.sizes import get_shuffle_partitions
from siftframe.runtime.workspace import materialize_with_metrics

MIN_KEY, MAX_KEY = -(1 << 63), (1 << 63) - 1

# The low bits of a sort key come from the id hash and the remaining bits from the text hash.
ID_BITS = 24

# The first histogram pass divides the key space into 2 ** 12 bins; each later pass divides an interval into 2 ** 4.
FIRST_PROBE_BITS, PROBE_BITS = 12, 4

# Approximate limit on the text that one task sorts, and therefore on the text in one output file.
MAX_RANGE_BYTES = 1 << 30


class SplitPoint(NamedTuple):
    """A boundary just below ``key``, with the exact byte and row counts below it."""

    key: int
    n_bytes: int
    n_rows: int


class SplitTarget(NamedTuple):
    """A requested split with ``n_bytes`` below it, within a tolerance of ``slack`` bytes."""

    n_bytes: float
    slack: float


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``size`` (the UTF-8 bytes of the text, plus 1), ``shard`` and ``slot``, the contiguous index in the shard.

    Rows are in a seeded pseudorandom order with identical texts adjacent. Each boundary deviates from its target by at
    most ``tolerance`` of a shard or half a document, whichever is larger; a group of duplicates is split only when
    needed to meet that bound. Each shard is divided into ranges, one per task, so tasks can far outnumber shards.

    A null text has size 1. Rows with the same id and text get different slots, but are never split across shards and
    so count as one document for balancing. With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError(
            "It takes at least one shard and a tolerance that is not negative."
        )
    size = expr(f"octet_length({content(text)}) + 1L")
    text_hash = f"xxhash64({int(seed)}L, {content(text)})"
    id_hash = sql.seeded_hash(docs, [doc_id], seed)
    key = expr(f"shiftleft({text_hash}, {ID_BITS}) | pmod({id_hash}, {1 << ID_BITS})")
    sizes = materialize_with_metrics(
        docs.select(key.alias("key"), size.alias("size")),
        total="coalesce(sum(size), 0)",
    )

    n_tasks = max(
        get_shuffle_partitions(docs.sparkSession),
        sizes.figures["total"] / MAX_RANGE_BYTES,
    )
    ranges_per_shard = math.ceil(n_tasks / n_shards)
    step = sizes.figures["total"] / (n_shards * ranges_per_shard)
    slacks = [
        step / 4 if i % ranges_per_shard else step * ranges_per_shard * tolerance
        for i in range(n_shards * ranges_per_shard)
    ]
    splits = find_split_points(
        sizes.table,
        [SplitTarget(i * step, slack) for i, slack in enumerate(slacks)][1:],
    )
    splits.insert(0, SplitPoint(MIN_KEY, 0, 0))

    shard_splits = sorted(splits[::ranges_per_shard])
    range_splits = sorted(set(splits))
    shard_ids = [bisect.bisect_right(shard_splits, split) - 1 for split in range_splits]
    slot_offsets = [
        split.n_rows - shard_splits[shard].n_rows
        for split, shard in zip(range_splits, shard_ids)
    ]

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    keyed_df = docs.withColumn(key_col, key).withColumn(
        range_col, find_range_index(key_col, [split.key for split in range_splits[1:]])
    )
    row_index = (
        row_number().over(
            Window.partitionBy(range_col).orderBy(key_col, sql.name(doc_id))
        )
        - 1
    )
    output_cols = {
        "size": size,
        "shard": nested_literal(shard_ids, "ARRAY<INT>")[col(range_col)],
        "slot": nested_literal(slot_offsets, "ARRAY<BIGINT>")[col(range_col)]
        + row_index,
    }
    return (
        keyed_df.repartitionById(len(range_splits), col(range_col))
        .withColumns(output_cols)
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory: ``shard=<n>/`` holds files of consecutive slots."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_split_points(
    sizes_df: DataFrame, targets: Sequence[SplitTarget]
) -> list[SplitPoint]:
    """Return a split point for each target, given rows with a 64-bit ``key`` and a positive ``size``.

    Each pass spreads probe keys over every interval with an unresolved target, and counts the bytes below all probes
    in one aggregation. A target resolves to the nearest probe once that is within its slack, or once the interval
    contains a single key and cannot be subdivided. How a split divides the rows does not depend on the other targets.
    """
    splits = [SplitPoint(MIN_KEY, 0, 0)] * len(targets)
    pending = {SplitPoint(MIN_KEY, 0, 0): list(range(len(targets)))} if targets else {}
    interval_bits = 64
    bin_bits = 64 - FIRST_PROBE_BITS
    while pending:
        histogram = _histogram(
            sizes_df, [start.key for start in pending], interval_bits, bin_bits
        )
        unresolved, varying_bits = defaultdict(list), 0
        for start, target_indices in pending.items():
            bins, cumulative = [], start
            for row in histogram[start.key]:
                low = SplitPoint(
                    row.number << bin_bits, cumulative.n_bytes, cumulative.n_rows
                )
                cumulative = SplitPoint(
                    low.key + (1 << bin_bits),
                    low.n_bytes + row.n_bytes,
                    low.n_rows + row.n_rows,
                )
                bins.append((low, cumulative, row.varying))
            for i in target_indices if bins else []:
                target = targets[i]
                bin_index = bisect.bisect_left(
                    bins,
                    target.n_bytes,
                    hi=len(bins) - 1,
                    key=lambda edges: edges[1].n_bytes,
                )
                low, high, varying = bins[bin_index]
                splits[i] = (
                    low
                    if target.n_bytes - low.n_bytes <= high.n_bytes - target.n_bytes
                    else high
                )
                if abs(splits[i].n_bytes - target.n_bytes) > target.slack and varying:
                    unresolved[low].append(i)
                    varying_bits |= varying
        # Skip passes in which no interval's keys would span multiple bins.
        pending, interval_bits, bin_bits = (
            unresolved,
            bin_bits,
            (varying_bits.bit_length() - 1) // PROBE_BITS * PROBE_BITS,
        )
    return splits


def find_range_index(key: str, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` that are at or below the value of the column ``key``, by binary search."""
    valid_boundaries = nested_literal(
        [boundary for boundary in boundaries if boundary <= MAX_KEY], "ARRAY<BIGINT>"
    )
    strides = nested_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "ARRAY<INT>",
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(valid_boundaries, index + stride - 1) <= col(key), index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _histogram(
    sizes_df: DataFrame, starts: Sequence[int], interval_bits: int, bin_bits: int
) -> dict[int, list]:
    """Return the sorted, non-empty bins of ``2 ** bin_bits`` keys in each interval of ``2 ** interval_bits`` keys."""
    if interval_bits < 64:
        prefixes = ", ".join(f"{start >> interval_bits}L" for start in starts)
        sizes_df = sizes_df.filter(f"shiftright(key, {interval_bits}) IN ({prefixes})")
    counts_df = sizes_df.groupBy(shiftright("key", bin_bits).alias("number")).agg(
        F.sum("size").alias("n_bytes"),
        count("*").alias("n_rows"),
        expr("min(key) ^ max(key) AS varying"),
    )
    histogram = defaultdict(list)
    for row in sorted(counts_df.collect()):
        key = row.number << bin_bits
        histogram[key - (key - MIN_KEY) % (1 << interval_bits)].append(row)
    return histogram
