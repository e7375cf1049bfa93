"""Find and drop near duplicates using SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first, so exact copies add no search cost. If the bits are split into ``radius + 1``
bands, two fingerprints within the Hamming radius match on at least one band, and so share a bucket. An oversized bucket
is split recursively on its remaining bits, without losing any matches. Buckets are searched by bit-sliced comparison.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, expr

from siftframe.functions import sql
from siftframe.functions.columns import unique_column_name
from siftframe.functions.literals import nested_literal
from siftframe.llm.batches import WordIndex, concat_ranges, split_batch
from siftframe.llm.bit_planes import BITS, find_spanning_edges
from siftframe.llm.components import connected_components
from siftframe.llm.expressions import content, row_key
from siftframe.operators.joins import broadcast_or_salted_join, join_many_to_one
from siftframe.runtime.sizes import get_shuffle_partitions
from siftframe.runtime.workspace import materialize, materialize_with_metrics

HASH_SEED = 42
SLICE_BYTES = 1 << 20

# Bounds on the expected number of fingerprints in each batch of buckets to search.
MIN_BATCH, MAX_BATCH = 1 << 9, 1 << 19


def simhash(text: str, shingle: int = 3) -> Column:
    """Return the 64-bit SimHash of a text column: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle`` consecutive words, lowercased (ASCII only), and is weighted by its frequency. A shorter
    text is a single shingle. A null text, or one without words, has the fingerprint 0.
    """
    if shingle < 1:
        raise ValueError(f"A shingle has at least one word, not {shingle}.")

    @arrow_udf("BIGINT")
    def fingerprint(texts: pa.Array) -> pa.Array:
        batches = split_batch(texts, pc.binary_length(texts), SLICE_BYTES)
        return pa.array(
            np.concatenate([_compute_fingerprints(batch, shingle) for batch in batches])
        )

    return fingerprint(expr(content(text)))


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Empty and null texts have the
    fingerprint 0, which is treated like any other. A row with a null id still connects other rows; a component with
    only null ids has a null ``component_id``.
    """
    fingerprints_df = materialize(
        docs.select(
            col(sql.name(doc_id)).alias("id"),
            simhash(text, shingle).alias("fingerprint"),
        )
    )
    groups_df = materialize(_group_fingerprints(fingerprints_df, col("id"), radius))
    labelled_df = join_many_to_one(
        groups_df,
        groups_df.groupBy("root").agg(F.min("first").alias("component_id")),
        ["root"],
    )
    result_df = join_many_to_one(
        fingerprints_df,
        labelled_df.select("fingerprint", "component_id"),
        ["fingerprint"],
    )
    return result_df.select(col("id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group of :func:`near_duplicate_groups`: the one with the smallest id.

    Null ids rank last. Ties between rows with the same id and text are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "row")
    keyed_df = docs.withColumn(key_col, expr(row_key(doc_id, text)))
    rank = expr(
        f"struct({sql.name(doc_id)} IS NULL AS has_no_id, {sql.name(doc_id)} AS id, {key_col} AS key)"
    )
    fingerprints_df = materialize(
        keyed_df.select(rank.alias("rank"), simhash(text, shingle).alias("fingerprint"))
    )
    canonical_df = (
        _group_fingerprints(fingerprints_df, col("rank"), radius)
        .groupBy("root")
        .agg(F.min("first")["key"].alias(key_col))
    )
    return (
        keyed_df.join(canonical_df, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def find_fingerprint_edges(
    fingerprints_df: DataFrame, radius: int, max_bucket: int = 1 << 14
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values, with the same components as all pairs within ``radius``.

    A bucket larger than ``max_bucket`` is split recursively until it fits or has at most ``radius`` unmasked bits.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius is 0 to {BITS - 1} bits, not {radius}.")
    level_dfs = []
    masks, oversized_df = {0}, fingerprints_df.selectExpr("fingerprint", "0L AS mask")
    while masks:
        refined_masks = {mask: _refine_masks(mask, radius) for mask in masks}
        lookup = nested_literal(refined_masks, "MAP<STRING, ARRAY<BIGINT>>")[
            col("mask").cast("string")
        ]
        entries_df = oversized_df.select("fingerprint", explode(lookup).alias("mask"))
        entries_df = entries_df.withColumn("bucket", expr("fingerprint & mask"))
        sizes_df = entries_df.groupBy("mask", "bucket").count()
        large_buckets = materialize_with_metrics(
            sizes_df.filter(f"count > {max_bucket} AND bit_count(~mask) > {radius}")
        )
        if large_buckets.n_rows:
            flagged_df = materialize(
                broadcast_or_salted_join(
                    entries_df,
                    large_buckets.table,
                    ["mask", "bucket"],
                    large_buckets.n_bytes,
                    "left",
                )
            )
            entries_df = flagged_df.filter("count IS NULL")
            oversized_df = flagged_df.filter("count IS NOT NULL")
        level_dfs.append(entries_df.select("mask", "bucket", "fingerprint"))
        masks = (
            {mask for child_masks in refined_masks.values() for mask in child_masks}
            if large_buckets.n_rows
            else set()
        )

    def find_batch_edges(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("mask", "ascending"), ("bucket", "ascending")])
        mask, bucket, values = (
            batch[column].to_numpy() for column in ("mask", "bucket", "fingerprint")
        )
        ends = np.append(
            np.flatnonzero((mask[1:] != mask[:-1]) | (bucket[1:] != bucket[:-1])) + 1,
            len(values),
        )
        left, right = find_spanning_edges(
            values, np.repeat(ends, np.diff(ends, prepend=0)), radius
        )
        return pa.table({"one": values[left], "other": values[right]})

    entries_df = level_dfs.pop()
    for level_df in level_dfs:
        entries_df = entries_df.union(level_df)
    n_entries = entries_df.count()
    n_partitions = get_shuffle_partitions(entries_df.sparkSession)
    n_batches = max(
        math.ceil(n_entries / MAX_BATCH),
        min(n_entries // MIN_BATCH, 4 * n_partitions),
        1,
    )
    batches = entries_df.withColumn(
        "batch", expr(f"pmod(xxhash64(mask, bucket), {n_batches})")
    ).groupBy("batch")
    return batches.applyInArrow(find_batch_edges, "one BIGINT, other BIGINT")


def _group_fingerprints(
    fingerprints_df: DataFrame, rank: Column, radius: int
) -> DataFrame:
    """Return each distinct fingerprint with ``first``, its rows' minimum rank, and ``root``, its component label."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    )
    roots_df = connected_components(find_fingerprint_edges(distinct_df, radius)).toDF(
        "fingerprint", "root"
    )
    return distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _refine_masks(mask: int, radius: int) -> list[int]:
    """Split the unmasked bits into ``radius + 1`` bands, and return ``mask`` extended by each, as signed integers."""
    free_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(free_bits[band :: radius + 1]) for band in range(radius + 1)]


def _compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = WordIndex(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle)
    n_shingles = words.counts - lengths + (lengths > 0)
    starts = concat_ranges(words.first, n_shingles)
    shingles = words.runs(starts, starts + np.repeat(lengths, n_shingles))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(ngram, HASH_SEED) for ngram in shingles),
        "<u8",
        len(starts),
    )

    # Count set bits eight at a time, using a histogram of the byte values in each text's hashes.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    row_offsets = 256 * np.repeat(np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view("<i8")
