"""A self-indexing token file format, stored as a compressed wavelet matrix.

Each token is encoded as its frequency rank, and each bit of that code is stored in one *bit plane*. Between planes,
tokens are stably sorted by the bit just stored, so a position maps to the next plane with a rank query and back to
the previous one with a select query. Reading, counting and locating a token each touch one or two blocks per plane.
File layout (all integers are little-endian):

    header     magic bytes, then token count, document count, alphabet size and directory size in bytes, 64 bits each
    directory  one Zstandard frame of 64-bit integers: the token for each code; the document ids, has-id flags and
               end offsets; the popcount of each block in each plane, then the compressed size of each block
    blocks     the planes in order, as checksummed Zstandard frames of 65,536 bits each
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"WAVETOK1"
BLOCK_BITS = 1 << 16

_HEADER_FORMAT = "<8s4Q"


def write_matrix(
    file: BinaryIO,
    tokens: np.ndarray,
    doc_ids: Sequence[int | None],
    doc_ends: Sequence[int],
) -> None:
    """Write the tokens and their document metadata as a wavelet matrix. ``tokens`` must not be empty."""
    counts = np.bincount(tokens)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = token_to_code.take(tokens)

    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    blocks, popcounts = [], []
    for shift in reversed(range(_plane_count(len(alphabet)))):
        bits = (codes & (1 << shift)) > 0
        zero_codes, one_codes = [], []
        for start in range(0, len(bits), BLOCK_BITS):
            block_bits = bits[start : start + BLOCK_BITS]
            block_codes = codes[start : start + BLOCK_BITS]
            blocks.append(compressor.compress(np.packbits(block_bits).tobytes()))
            zero_codes.append(block_codes.compress(~block_bits))
            one_codes.append(block_codes.compress(block_bits))
        popcounts.extend(map(len, one_codes))
        codes = np.concatenate(zero_codes + one_codes)

    doc_metadata = (
        [doc_id or 0 for doc_id in doc_ids],
        [doc_id is not None for doc_id in doc_ids],
        doc_ends,
    )
    parts = (alphabet, *doc_metadata, popcounts, list(map(len, blocks)))
    directory = compressor.compress(
        b"".join(np.asarray(part, "<i8").tobytes() for part in parts)
    )
    header = struct.pack(
        _HEADER_FORMAT, MAGIC, len(tokens), len(doc_ids), len(alphabet), len(directory)
    )
    file.write(b"".join([header, directory, *blocks]))


class WaveletMatrix:
    """Queries a wavelet matrix in a seekable file, keeping only the directory in memory."""

    def __init__(self, file: BinaryIO) -> None:
        header = file.read(struct.calcsize(_HEADER_FORMAT))
        if not header.startswith(MAGIC):
            raise ValueError("not a wavelet token file")
        _, self.n_tokens, n_docs, n_codes, directory_bytes = struct.unpack(
            _HEADER_FORMAT, header
        )
        directory = np.frombuffer(
            zstandard.decompress(file.read(directory_bytes)), "<i8"
        )
        self._alphabet, doc_metadata, block_metadata = np.split(
            directory, [n_codes, n_codes + 3 * n_docs]
        )
        ids, has_id_flags, self.doc_ends = doc_metadata.reshape(3, -1)
        self.doc_ids = [
            doc_id if has_id else None
            for doc_id, has_id in zip(ids.tolist(), has_id_flags)
        ]

        self._planes = []
        offset = len(header) + directory_bytes
        for popcounts, sizes in zip(
            *block_metadata.reshape(2, _plane_count(n_codes), -1)
        ):
            self._planes.append(
                _BitPlane(
                    file,
                    self.n_tokens,
                    popcounts,
                    offset + np.append(0, np.cumsum(sizes)),
                )
            )
            offset += sizes.sum()

    def token_at(self, position: int) -> int:
        return int(self.tokens_at(np.array([position]))[0])

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``, which may be unsorted. Each required block is decompressed once."""
        if np.any((positions < 0) | (positions >= self.n_tokens)):
            raise IndexError(f"positions must lie in range({self.n_tokens})")
        order = np.argsort(positions)
        codes = np.zeros(len(positions), np.int64)
        plane_positions = positions[order]
        for plane in self._planes:
            plane_positions = plane.follow(plane_positions)
            bits = plane_positions >= plane.n_zeros
            codes[order] = 2 * codes[order] + bits
            sort_indices = np.argsort(bits, kind="stable")
            order = order[sort_indices]
            plane_positions = plane_positions[sort_indices]
        return self._alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in the slice ``start:end``."""
        start, end, _ = slice(start, end).indices(self.n_tokens)
        return len(self._bottom_range(self._code_bits(token), start, end))

    def positions(self, token: int, occurrences: slice = slice(None)) -> np.ndarray:
        """Return the positions of ``token`` in ascending order; ``slice(n, n + 1)`` selects only occurrence ``n``."""
        bits = self._code_bits(token)
        selected_range = self._bottom_range(bits, 0, self.n_tokens)[occurrences]
        positions = np.sort(
            np.arange(selected_range.start, selected_range.stop, selected_range.step)
        )
        for plane, bit in reversed(list(zip(self._planes, bits))):
            positions = plane.ascend(bit, positions)
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens by inverting each plane's sort, from the last plane to the first."""
        codes = np.zeros(self.n_tokens, np.min_scalar_type(len(self._alphabet) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            codes[plane.n_zeros :] |= 1 << shift
            codes = plane.unsort(codes)
        return self._alphabet.astype("<u4").take(codes)

    def _code_bits(self, token: int) -> list[int]:
        """Return the token's bit for each plane, or an empty list if the token does not occur."""
        codes = np.flatnonzero(self._alphabet == token).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(len(self._planes)))
        ]

    def _bottom_range(self, bits: list[int], start: int, end: int) -> range:
        """Map a token's occurrences in ``start:end`` to the final sort order, where equal tokens are contiguous."""
        for plane, bit in zip(self._planes, bits):
            start = plane.descend(bit, start)
            end = plane.descend(bit, end)
        return range(start, end) if bits else range(0)


class _BitPlane:
    """A compressed bit vector with rank and select."""

    def __init__(
        self, file: BinaryIO, length: int, popcounts: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._file = file
        self._length = length
        self._offsets = offsets.tolist()
        self._decompress = zstandard.ZstdDecompressor().decompress
        ones_before = np.append(0, np.cumsum(popcounts))
        self.n_zeros = length - int(ones_before[-1])
        zeros_before = (
            np.minimum(np.arange(len(ones_before)) * BLOCK_BITS, length) - ones_before
        )
        # Indexed by [bit][block]: the next-plane position of the block's first token with that bit.
        self._landing = zeros_before, self.n_zeros + ones_before

    def block(self, block_index: int) -> np.ndarray:
        self._file.seek(self._offsets[block_index])
        packed = self._decompress(
            self._file.read(self._offsets[block_index + 1] - self._offsets[block_index])
        )
        return np.unpackbits(np.frombuffer(packed, np.uint8))[
            : self._length - block_index * BLOCK_BITS
        ].view(bool)

    def descend(self, bit: int, position: int) -> int:
        """Return the next-plane position of the first ``bit`` at or after ``position`` (rank query)."""
        block_index, bit_offset = divmod(position, BLOCK_BITS)
        return int(
            self._landing[bit][block_index]
            + (
                bit_offset
                and np.count_nonzero(self.block(block_index)[:bit_offset] == bit)
            )
        )

    def follow(self, positions: np.ndarray) -> np.ndarray:
        """Map ascending ``positions`` to their positions on the next plane (access and rank queries)."""
        bounds = positions.searchsorted(np.arange(len(self._offsets)) * BLOCK_BITS)
        next_positions = [positions[:0]]
        for block_index in np.flatnonzero(np.diff(bounds)):
            bits = self.block(block_index)
            bit_offsets = (
                positions[bounds[block_index] : bounds[block_index + 1]] % BLOCK_BITS
            )
            ones_before = np.flatnonzero(bits).searchsorted(bit_offsets)
            zeros_start, ones_start = (starts[block_index] for starts in self._landing)
            next_positions.append(
                np.where(
                    bits[bit_offsets],
                    ones_start + ones_before,
                    zeros_start + bit_offsets - ones_before,
                )
            )
        return np.concatenate(next_positions)

    def ascend(self, bit: int, next_positions: np.ndarray) -> np.ndarray:
        """Map the ascending ``next_positions`` of tokens with ``bit`` back to this plane (select query)."""
        starts = self._landing[bit]
        bounds = next_positions.searchsorted(starts)
        positions = [next_positions[:0]]
        for block_index in np.flatnonzero(np.diff(bounds)):
            block_ranks = (
                next_positions[bounds[block_index] : bounds[block_index + 1]]
                - starts[block_index]
            )
            positions.append(
                block_index * BLOCK_BITS
                + np.flatnonzero(self.block(block_index) == bit)[block_ranks]
            )
        return np.concatenate(positions)

    def unsort(self, sorted_values: np.ndarray) -> np.ndarray:
        """Reorder values from the next plane's order into this plane's order."""
        values = np.empty_like(sorted_values)
        for block_index in range(len(self._offsets) - 1):
            bits = self.block(block_index)
            block_values = values[block_index * BLOCK_BITS :]
            for starts, mask in zip(self._landing, (~bits, bits)):
                block_values[np.flatnonzero(mask)] = sorted_values[
                    starts[block_index] : starts[block_index + 1]
                ]
        return values


def _plane_count(n_codes: int) -> int:
    return max((n_codes - 1).bit_length(), 1)
