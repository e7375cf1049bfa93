"""Helpers for processing Arrow batches of text inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word spans are extracted in batches of this size to limit the number of Python objects in memory.
RUNS_PER_BATCH = 1 << 15


def split_batch(batch: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split a batch into consecutive slices, each exceeding ``limit`` by at most the size of its last row."""
    slice_ids = counts_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(batch)]
    return (batch[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets into them. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class WordIndex:
    """Index of the words in a batch of non-null texts, numbered from 0 across the whole batch.

    ``first`` holds the index of each text's first word, and ``counts`` holds each text's word count.
    """

    def __init__(self, texts: pa.Array):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty, space)
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        text_boundaries = np.searchsorted(starts, offsets)
        self.first = text_boundaries[:-1]
        self.counts = np.diff(text_boundaries)

        normalized = np.where(in_word, data, np.uint8(0x20))
        in_word[ends] = True
        self._joined = normalized[in_word].tobytes()
        self._offsets = counts_to_offsets(ends - starts + 1)

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each index range ``[start, stop)``, joined by single spaces."""
        joined = self._joined
        for batch_start in range(0, len(starts), RUNS_PER_BATCH):
            batch = slice(batch_start, batch_start + RUNS_PER_BATCH)
            byte_starts, byte_ends = (
                self._offsets[starts[batch]].tolist(),
                (self._offsets[stops[batch]] - 1).tolist(),
            )
            yield from [joined[start:end] for start, end in zip(byte_starts, byte_ends)]
