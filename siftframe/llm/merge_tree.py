"""The merge loop of byte-pair encoding, implemented with a segment tree.

Each piece of n bytes has a tree with one leaf per byte position. The leaf at a token's start position stores the rank
of that token merged with the next, with the position packed into the low bits. Each internal node stores the minimum
of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three leaves (the new
token, the absorbed token and the preceding token), so a piece takes O(n log n) steps instead of O(n^2).

Pieces of similar length are batched and vectorized with NumPy, applying one merge per piece in each iteration. The
last few unfinished pieces, such as a single very long one, are processed sequentially.
"""

import bisect
from collections.abc import Mapping

import numpy as np

from siftframe.llm.batches import concat_ranges

POSITION_BITS = 32
NO_RANK = (1 << 31) - 1
NO_MERGE = NO_RANK << POSITION_BITS
NO_TOKEN = -1
MAX_RANK = 1 << 24

# With fewer unfinished pieces than this, NumPy call overhead outweighs the benefit of vectorization.
MIN_VECTORIZED_PIECES = 16


class PairRanks:
    """Maps a token pair to the rank of its concatenation, or to ``NO_RANK`` if that is not in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = sorted(
            (ranks[token[:split]] * MAX_RANK + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = np.array([*merges, (MAX_RANK**2, NO_RANK)]).T.copy()

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * MAX_RANK + right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_RANK)

    def of_one(self, left: int, right: int) -> int:
        pair = left * MAX_RANK + right
        pairs = self._pairs.data
        index = bisect.bisect_left(pairs, pair)
        return self._ranks.item(index) if pairs[index] == pair else NO_RANK


def merge_pieces(
    tokens: np.ndarray, offsets: np.ndarray, pair_ranks: PairRanks
) -> np.ndarray:
    """Merge the single-byte tokens of each piece ``tokens[offsets[i]:offsets[i + 1]]`` until no pair can be merged.

    In the result, each token is stored at the position of its first byte and its other positions hold ``NO_TOKEN``.
    """
    merged, lengths = tokens.copy(), np.diff(offsets)
    depths = np.frexp(np.maximum(lengths - 1, 0))[1]
    for depth in np.unique(depths[depths > 0]).tolist():
        pieces = np.flatnonzero(depths == depth)
        positions = concat_ranges(offsets[pieces], lengths[pieces])
        leaves = concat_ranges(np.arange(len(pieces)) << depth, lengths[pieces])
        padded = np.full(len(pieces) << depth, NO_TOKEN)
        padded[leaves] = tokens[positions]
        _PieceBatch(padded, depth, pair_ranks).merge_all()
        merged[positions] = padded[leaves]
    return merged


class _PieceBatch:
    """A batch of pieces, each padded with ``NO_TOKEN`` to ``2 ** depth`` positions and merged in place.

    ``before`` and ``after`` form a doubly linked list of the remaining tokens, with -1 at piece boundaries. ``levels``
    stores the segment trees of all pieces, one array per level, from the leaves up to one root per piece.
    """

    def __init__(self, tokens: np.ndarray, depth: int, pair_ranks: PairRanks):
        self.tokens = tokens
        self.depth = depth
        self.pair_ranks = pair_ranks
        self.before = np.full(len(tokens), -1)
        self.after = np.full(len(tokens), -1)
        positions = np.flatnonzero(tokens != NO_TOKEN)
        positions = positions[positions % (1 << depth) > 0]
        self.before[positions], self.after[positions - 1] = positions - 1, positions
        self.levels = [np.full(len(tokens), NO_MERGE)]
        self.levels[0][positions - 1] = self._leaves(positions - 1, positions)
        for _ in range(depth):
            self.levels.append(np.minimum(self.levels[-1][0::2], self.levels[-1][1::2]))

    def merge_all(self) -> None:
        unfinished = np.flatnonzero(self.levels[-1] < NO_MERGE)
        while len(unfinished) >= MIN_VECTORIZED_PIECES:
            self._merge_once_in_each(unfinished)
            unfinished = unfinished[self.levels[-1][unfinished] < NO_MERGE]
        for piece in unfinished.tolist():
            self._finish(piece)

    def _merge_once_in_each(self, pieces: np.ndarray) -> None:
        rank, pos = np.divmod(self.levels[-1][pieces], 1 << POSITION_BITS)
        absorbed_pos = self.after[pos]
        left = self.before[pos]
        right = self.after[absorbed_pos]
        self.tokens[pos], self.tokens[absorbed_pos] = rank, NO_TOKEN
        self.after[pos], self.before[right[right >= 0]] = right, pos[right >= 0]
        self._update(absorbed_pos, NO_MERGE)
        self._update(pos, self._leaves(pos, right))
        self._update(left[left >= 0], self._leaves(left[left >= 0], pos[left >= 0]))

    def _leaves(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pair_ranks.of_many(self.tokens[left], self.tokens[right])
        return np.where(right < 0, NO_MERGE, ranks << POSITION_BITS | left)

    def _update(self, nodes: np.ndarray, values: np.ndarray | int) -> None:
        """Set at most one leaf per tree and propagate the new minimums up to the roots."""
        for level in self.levels[:-1]:
            level[nodes] = values
            nodes, values = nodes >> 1, np.minimum(values, level[nodes ^ 1])
        self.levels[-1][nodes] = values

    def _finish(self, piece: int) -> None:
        """Apply the remaining merges to a single piece, using Python integers instead of NumPy operations."""
        tokens = self.tokens.data
        before = self.before.data
        after = self.after.data
        *levels, roots = (level.data for level in self.levels)

        def update_leaf(node: int, next_pos: int) -> None:
            rank = (
                NO_RANK
                if next_pos < 0
                else self.pair_ranks.of_one(tokens[node], tokens[next_pos])
            )
            value = rank << POSITION_BITS | node
            for level in levels:
                if level[node] == value:
                    return
                level[node] = value
                node, value = node >> 1, min(value, level[node ^ 1])
            roots[node] = value

        while roots[piece] < NO_MERGE:
            rank, pos = divmod(roots[piece], 1 << POSITION_BITS)
            absorbed_pos = after[pos]
            left, right = before[pos], after[absorbed_pos]
            tokens[pos], tokens[absorbed_pos], after[pos] = rank, NO_TOKEN, right
            if right >= 0:
                before[right] = pos
            if left >= 0:
                update_leaf(left, pos)
            update_leaf(absorbed_pos, -1)
            update_leaf(pos, right)
