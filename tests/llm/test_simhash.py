import random

import numpy as np
import pytest
import xxhash

from siftframe.llm.bit_planes import find_close_pairs, find_spanning_edges
from siftframe.llm.components import connected_components
from siftframe.llm.jobs import near_duplicates
from siftframe.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows, make_df
from tests.llm.made_up_documents import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    make_documents_df,
    load_rows_by_doc_id,
    generate_text,
    collect_dicts,
    with_conflicting_columns,
    words_of,
)


def compute_reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def all_close_pairs(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    unsigned = [value % 2**64 for value in fingerprints]
    return [
        (i, j)
        for j, b in enumerate(unsigned)
        for i, a in enumerate(unsigned[:j])
        if (a ^ b).bit_count() <= radius
    ]


def find_connected_components(edges) -> dict[int, frozenset]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = frozenset(components.get(a, {a}) | components.get(b, {b}))
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_duplicates(
    rows, shingle_size: int = 3, radius: int = 2
) -> list[tuple]:
    fingerprints = [compute_reference_simhash(text, shingle_size) for _, text in rows]
    components = find_connected_components(all_close_pairs(fingerprints, radius))
    member_ids = [
        [rows[member][0] for member in components.get(i, [i])] for i in range(len(rows))
    ]
    return [
        (row[0], fingerprint, min(set(doc_ids) - {None}, default=None))
        for row, fingerprint, doc_ids in zip(rows, fingerprints, member_ids)
    ]


def make_clustered_fingerprints(n: int, seed: int) -> np.ndarray:
    """Generate distinct random fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64).view(np.int64)


def test_job_matches_brute_force(spark, given_dir):
    expected = brute_force_near_duplicates(
        [
            (doc_id, row["text"])
            for doc_id, row in load_rows_by_doc_id(given_dir).items()
        ]
    )
    assert_same_rows(
        near_duplicates(spark, given_dir),
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 30, 63])
def test_bit_sliced_search_matches_brute_force_per_bucket(radius):
    fingerprints = np.append(make_clustered_fingerprints(400, radius), [5, 5])
    boundaries = np.array([1, 63, 64, 130, len(fingerprints)])
    bucket_ends = np.repeat(boundaries, np.diff(boundaries, prepend=0))
    expected = [
        (i, j)
        for i, j in all_close_pairs(fingerprints.tolist(), radius)
        if j < bucket_ends[i]
    ]
    actual = [
        pair
        for left, right in find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual) == sorted(expected)
    assert find_connected_components(
        zip(*find_spanning_edges(fingerprints, bucket_ends, radius))
    ) == find_connected_components(expected)


def test_large_bucket_is_searched_in_multiple_batches():
    fingerprints = make_clustered_fingerprints(2000, 1)
    bucket_ends = np.full(len(fingerprints), len(fingerprints))
    assert len(list(find_close_pairs(fingerprints, bucket_ends, 2))) > 1
    assert find_connected_components(
        zip(*find_spanning_edges(fingerprints, bucket_ends, 2))
    ) == find_connected_components(all_close_pairs(fingerprints.tolist(), 2))


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(500, 5).tolist()
    edges = find_fingerprint_edges(
        make_df(spark, fingerprint=fingerprints), radius=2, max_bucket=6
    ).collect()
    assert find_connected_components(edges) == find_connected_components(
        (fingerprints[i], fingerprints[j]) for i, j in all_close_pairs(fingerprints, 2)
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(6).sample(range(-30, 30), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (70, 71),
        (71, 72),
        (72, 70),
        (8, 8),
    ]
    roots_df = connected_components(
        make_df(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    assert_same_rows(
        roots_df,
        [
            (node, min(component))
            for node, component in find_connected_components(edges).items()
            if node != min(component)
        ],
    )


def make_corpus_with_duplicates() -> list[tuple]:
    rng = random.Random(7)
    original_text = generate_text(rng, 1500)
    near_duplicate_rows = [
        (300 + n, f"{original_text} {generate_text(rng, n % 5)}") for n in range(40)
    ]
    extra_edge_cases = [
        (None, "a text that only rows without an id have"),
        (400, "two words"),
        (401, "TWO\nwords"),
    ]
    return (
        make_edge_case_documents()
        + near_duplicate_rows
        + extra_edge_cases
        + [(500 + n, "one text, many copies") for n in range(100)]
    )


def test_edge_case_rows_and_skewed_groups_match_brute_force(tight_spark):
    rows = make_corpus_with_duplicates()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(tight_spark, rows), "fingerprint"),
        shingle=2,
        radius=3,
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in groups_df.collect()
        ],
        brute_force_near_duplicates(rows, 2, 3),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_corpus_with_duplicates()
    deduplicated = collect_dicts(
        drop_near_duplicates(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert_conflicting_columns_preserved(deduplicated)
    assert all((row["doc_id"], row["text"]) in rows for row in deduplicated)
    assert_same_rows(
        [(row["doc_id"],) for row in deduplicated],
        {(component_id,) for *_, component_id in brute_force_near_duplicates(rows)},
    )


def test_empty_table(spark):
    groups_df = near_duplicate_groups(make_documents_df(spark, []))
    assert groups_df.collect() == [] and groups_df.columns == [
        "doc_id",
        "fingerprint",
        "component_id",
    ]
