"""Column functions for byte-level BPE encoding and decoding that match tiktoken's output."""

import base64
import itertools
import sys
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8

from siftframe.functions import sql
from siftframe.llm.batches import get_bytes_and_offsets, counts_to_offsets, split_batch
from siftframe.llm.expressions import content
from siftframe.llm.merge_tree import MAX_RANK, NO_TOKEN, PairRanks, merge_pieces

# Standard byte-level pre-tokenization pattern: contractions, and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tasks process input in slices of about this size. BPE merges run once per distinct piece in a slice.
SLICE_BYTES = 1 << 21
SLICE_TOKENS = 1 << 20


class Vocabulary:
    """A BPE vocabulary: token ranks and the pre-tokenization pattern that splits text into separately merged pieces."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes."
            )
        if (
            len(set(ranks.values())) < len(ranks)
            or not 0 <= min(ranks.values()) <= max(ranks.values()) < MAX_RANK
        ):
            raise ValueError(f"Ranks are distinct numbers from 0 to below {MAX_RANK}.")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_ranks = PairRanks(ranks)
        self._splitter = _PreTokenizer(pattern)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as lists of token ids. The input must not contain nulls."""
        pieces = self._splitter.split(texts)
        dict_encoded = pieces.flatten().dictionary_encode()
        ids_by_piece = self._encode_pieces(
            dict_encoded.dictionary.cast(pa.binary())
        ).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(pieces.offsets), ids_by_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes. A list that is null or contains an unknown id decodes to null."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        offsets = pa.array(
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(pieces)
        merged = merge_pieces(self._byte_ranks[data], offsets, self._pair_ranks)

        # A piece that exactly matches a token encodes as that token, even if no sequence of merges produces it.
        exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        )
        is_exact_match = (exact_match_ids != NO_TOKEN) & (np.diff(offsets) > 0)
        merged[np.repeat(is_exact_match, np.diff(offsets))] = NO_TOKEN
        merged[offsets[:-1][is_exact_match]] = exact_match_ids[is_exact_match]

        is_token_start = merged != NO_TOKEN
        token_offsets = pa.array(counts_to_offsets(is_token_start)[offsets], pa.int32())
        return pa.ListArray.from_arrays(
            token_offsets, pa.array(merged[is_token_start], pa.int32())
        )


def token_ids(vocabulary: Vocabulary, text_col: str = "text") -> Column:
    """Encode a text column as ``ARRAY<INT>`` token ids, with no truncation, special tokens or shuffle.

    Empty and null texts produce an empty array. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("ARRAY<INT>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(vocabulary, batches)

    return encode(make_valid_utf8(expr(content(text_col))))


def decode_token_ids(vocabulary: Vocabulary, ids_col: str = "token_ids") -> Column:
    """Decode a column of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""

    @arrow_udf("BINARY")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from map(
                vocabulary.decode,
                split_batch(id_lists, id_lists.value_lengths(), SLICE_TOKENS),
            )

    return decode(col(sql.name(ids_col)))


def round_trip(vocabulary: Vocabulary, text_col: str = "text") -> Column:
    """Return a struct of ``token_ids`` (see :func:`token_ids`) and the bytes ``decoded`` from them.

    Encoding and decoding in a single UDF uses one Python worker instead of two.
    """

    @arrow_udf("token_ids ARRAY<INT>, decoded BINARY")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(vocabulary, batches):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
            )

    return encode_and_decode(make_valid_utf8(expr(content(text_col))))


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    for texts in batches:
        yield from map(
            vocabulary.encode, split_batch(texts, pc.binary_length(texts), SLICE_BYTES)
        )


class _PreTokenizer:
    """Splits texts into regex matches, consistently with tiktoken.

    The regex package may support a newer Unicode version than tiktoken. Letters and digits that tiktoken does not
    recognize are therefore masked with U+FFFD, which is neither a letter nor a digit, during matching.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        code_points = np.delete(
            np.arange(sys.maxunicode + 1, dtype="<u4"), slice(0xD800, 0xE000)
        )
        alnum_chars = "".join(
            regex.findall(r"[\p{L}\p{N}]+", code_points.tobytes().decode("utf-32-le"))
        )
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        probe = tiktoken.Encoding(
            "probe",
            pat_str=r"[\p{L}\p{N}]{1,16}",
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        unsupported = sorted(
            map(
                ord,
                set(alnum_chars).difference(
                    probe.decode(probe.encode_ordinary(alnum_chars))
                ),
            )
        )
        runs = (
            list(run)
            for _, run in itertools.groupby(
                enumerate(unsupported), lambda item: item[1] - item[0]
            )
        )
        self._too_new = (
            "[\ufffd"
            + "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)
            + "]"
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        needs_masking = pc.match_substring_regex(texts, self._too_new).to_pylist()
        pieces_per_text = map(self._pieces, texts.to_pylist(), needs_masking)
        arrays = [pa.array(pieces, pa.string()) for pieces in pieces_per_text]
        offsets = pa.array(
            counts_to_offsets(np.array([len(array) for array in arrays])), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, pa.chunked_array(arrays, pa.string()).combine_chunks()
        )

    def _pieces(self, text: str, needs_masking: bool) -> list[str]:
        if not needs_masking and not self._pattern.groups:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(self._too_new, "\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]
