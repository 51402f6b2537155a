"""Patched frame-of-reference packing of integers.

Numbers are stored in blocks of 1,024.  A block keeps its minimum, the
differences to it packed at the width that fits nine tenths of them, and the
rest (the exceptions) as a list of positions and full differences.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 1024
FITTING = 0.9  # share of a block's differences that its width must fit
_HEADER = struct.Struct("<qBHH")  # minimum, width, exceptions, numbers in the block


def pack_blocks(values: np.ndarray) -> list[bytes]:
    """The blocks of up to some ten thousand 64-bit integers; only the last block may be short."""
    if not len(values):
        return []
    n_blocks = -(-len(values) // BLOCK)
    padded = np.full(n_blocks * BLOCK, values[-1], dtype=np.int64)
    padded[: len(values)] = values
    rows = padded.reshape(n_blocks, BLOCK)
    least = rows.min(axis=1)
    above = (rows - least[:, None]).view(np.uint64)  # wraps to the right difference even across the sign
    lengths = np.minimum(np.frexp(above.astype(np.float64))[1], 64)
    widths = np.sort(lengths, axis=1)[:, int(np.ceil(BLOCK * FITTING)) - 1]
    outside = lengths > widths[:, None]
    bits = np.unpackbits(np.where(outside, 0, above).astype("<u8").view(np.uint8).reshape(n_blocks, BLOCK, 8), axis=2, bitorder="little")
    blocks = []
    for i, width in enumerate(widths.tolist()):
        at = np.flatnonzero(outside[i])
        count = min(BLOCK, len(values) - i * BLOCK)
        packed = np.packbits(bits[i, :, :width], bitorder="little").tobytes()
        exceptions = at.astype("<u2").tobytes() + above[i, at].astype("<u8").tobytes()
        blocks.append(_HEADER.pack(int(least[i]), width, len(at), count) + packed + exceptions)
    return blocks


def unpack_block(data: bytes) -> np.ndarray:
    """The integers of one block."""
    least, width, n_exceptions, count = _HEADER.unpack_from(data)
    end = _HEADER.size + BLOCK * width // 8
    above = np.zeros(BLOCK, dtype=np.uint64)
    if width:
        bits = np.unpackbits(np.frombuffer(data, np.uint8, end - _HEADER.size, _HEADER.size), bitorder="little")
        whole = np.zeros((BLOCK, 64), dtype=np.uint8)
        whole[:, :width] = bits.reshape(BLOCK, width)
        above = np.packbits(whole, axis=1, bitorder="little").view("<u8").ravel()
    if n_exceptions:
        at = np.frombuffer(data, "<u2", n_exceptions, end)
        above[at] = np.frombuffer(data, "<u8", n_exceptions, end + 2 * n_exceptions)
    return (above.view(np.int64) + np.int64(least))[:count]


def joined_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)]
