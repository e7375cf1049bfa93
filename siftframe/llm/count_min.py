"""A count-min sketch (Cormode and Muthukrishnan, 2005), partitioned into blocks to scale beyond one machine.

Each input chunk builds a sparse partial sketch for every block it touches. The partial sketches are summed per block,
and each chunk gets back a bitmask marking which of its counters reached two. The merged sketch is therefore never
collected or broadcast, and can grow with the input to keep its error rate constant. Counters saturate at two.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

DEPTH = 2

# Maximum number of one-byte counters merged by a single task.
MAX_BLOCK_COUNTERS = 1 << 27

PARTIAL_SKETCH_SCHEMA = "block INT, chunk INT, n_counters INT, counters BINARY"
REPEAT_MASK_SCHEMA = "block INT, chunk INT, n_counters INT, reached_two BINARY"


@dataclass(frozen=True)
class BlockedCountMin:
    """Sketch layout: ``DEPTH`` rows of ``width`` counters, flattened and split into blocks of ``block_size``.

    Each item is a 128-bit digest, given as two unsigned 64-bit integers that each select a counter in one sketch row.
    """

    width: int
    block_size: int

    @classmethod
    def of_width(cls, width: int, min_blocks: int) -> "BlockedCountMin":
        return cls(
            width, min(math.ceil(DEPTH * width / min_blocks), MAX_BLOCK_COUNTERS)
        )

    def sketch(self, chunk_id: int, items: np.ndarray) -> pa.Table:
        """Sketch one chunk's items, returning one ``PARTIAL_SKETCH_SCHEMA`` row per block touched."""
        counter_ids, counts = np.unique(self._counters(items), return_counts=True)
        blocks, offsets = np.divmod(counter_ids, self.block_size)
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        stops = np.append(starts[1:], len(blocks))[: len(starts)]
        packed = [
            _pack_counters(offsets[start:stop], counts[start:stop])
            for start, stop in zip(starts, stops)
        ]
        return pa.table(
            {
                "block": pa.array(blocks[starts], pa.int32()),
                "chunk": pa.array([chunk_id] * len(starts), pa.int32()),
                "n_counters": pa.array(stops - starts, pa.int32()),
                "counters": pa.array(packed, pa.binary()),
            }
        )

    def merge(self, partial_sketches: pa.Table) -> pa.Table:
        """Sum the partial sketches of one block and return a ``REPEAT_MASK_SCHEMA`` row for each."""
        packed = list(
            zip(
                partial_sketches["counters"].to_pylist(),
                partial_sketches["n_counters"].to_pylist(),
            )
        )
        totals = np.zeros(self.block_size, np.uint8)
        for partial in packed:
            offsets, counts = _unpack_counters(*partial)
            totals[offsets] = np.minimum(totals[offsets] + counts, 2)
        repeat_masks = [
            np.packbits(totals[_unpack_counters(*partial)[0]] == 2).tobytes()
            for partial in packed
        ]
        return partial_sketches.drop_columns("counters").append_column(
            "reached_two", pa.array(repeat_masks, pa.binary())
        )

    def may_repeat(self, items: np.ndarray, repeat_masks: pa.Table) -> np.ndarray:
        """Flag a chunk's sketched items whose estimated count is at least 2. There are no false negatives."""
        if not len(items):
            return np.zeros(0, bool)
        bits = [
            np.unpackbits(
                np.frombuffer(row["reached_two"], np.uint8), count=row["n_counters"]
            )
            for row in repeat_masks.sort_by("block").to_pylist()
        ]
        _, positions = np.unique(self._counters(items), return_inverse=True)
        return np.concatenate(bits)[positions].reshape(-1, DEPTH).all(axis=1)

    def _counters(self, items: np.ndarray) -> np.ndarray:
        return (
            (items % np.uint64(self.width)).view(np.int64)
            + self.width * np.arange(DEPTH)
        ).ravel()


def _pack_counters(offsets: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted offsets, each with a flag bit for a count above one. Byte shuffling improves compression."""
    codes = (2 * np.diff(offsets, prepend=0) + (counts > 1)).astype("<u4")
    return pa.compress(
        codes.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def _unpack_counters(packed: bytes, n_counters: int) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(pa.decompress(packed, 4 * n_counters, "zstd"), np.uint8)
    codes = byte_planes.reshape(4, -1).T.copy().view("<u4").ravel()
    return np.cumsum(codes >> 1, dtype=np.int64), 1 + (codes & 1)
