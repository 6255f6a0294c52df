"""Integer blocks packed by patched frame of reference.

A block holds 128 integers. Its minimum is subtracted, and the differences are
packed with the width that a given share of them needs. The high bits of the
others, the outliers, go to a list of exceptions.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 128
PERCENTILE = 95
_HEADER = struct.Struct("<4sIIQ")  # magic, blocks, exceptions, integers
_MAGIC = b"PFR1"


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each value needs."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _pack(rows: np.ndarray, width: int) -> np.ndarray:
    lanes = np.ascontiguousarray(rows.T)
    out = np.zeros((BLOCK * width // 32, len(rows)), np.uint32)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 32)
        out[word] |= lanes[i] << np.uint32(shift)
        if shift + width > 32:
            out[word + 1] |= lanes[i] >> np.uint32(32 - shift)
    return np.ascontiguousarray(out.T)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    lanes, mask = np.ascontiguousarray(words.T), np.uint32((1 << width) - 1)
    out = np.zeros((BLOCK, words.shape[0]), np.uint32)
    for i in range(BLOCK if width else 0):
        word, shift = divmod(i * width, 32)
        out[i] = lanes[word] >> np.uint32(shift)
        if shift + width > 32:
            out[i] |= lanes[word + 1] << np.uint32(32 - shift)
        out[i] &= mask
    return np.ascontiguousarray(out.T)


def encode(values: np.ndarray) -> bytes:
    """``values`` (unsigned 32-bit) as bytes: a header, the block index, the packed blocks and the exceptions.

    The index has each block's minimum, width and first word, so that any block
    can be read alone.
    """
    blocks = -(-len(values) // BLOCK)
    rows = np.zeros(blocks * BLOCK, np.uint32)
    rows[: len(values)] = values
    if len(values):
        rows[len(values) :] = values[-1]
    rows = rows.reshape(blocks, BLOCK)
    least = rows.min(axis=1, initial=np.iinfo(np.uint32).max)
    rows -= least[:, None]
    rank = BLOCK * PERCENTILE // 100
    widths = _bits(np.partition(rows, rank, axis=1)[:, rank])
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 32))])
    packed = np.zeros(starts[-1], np.uint32)
    high = rows >> np.minimum(widths, 31).astype(np.uint32)[:, None]
    high[widths == 32] = 0
    block, place = np.nonzero(high)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        mask = np.uint32((1 << int(width)) - 1)
        words = _pack(rows[own] & mask, int(width))
        packed[starts[own][:, None] + np.arange(words.shape[1])] = words
    parts = (least, widths, starts[:-1].astype("<u8"), packed, (block * BLOCK + place).astype("<u4"), high[block, place])
    return _HEADER.pack(_MAGIC, blocks, len(block), len(values)) + b"".join(p.tobytes() for p in parts)


def decode(data: bytes) -> np.ndarray:
    """The integers that :func:`encode` was given."""
    magic, blocks, exceptions, count = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a packed integer block")
    at = _HEADER.size

    def take(kind: str, number: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, number, at)
        at += part.nbytes
        return part

    least, widths, starts = take("<u4", blocks), take("u1", blocks), take("<u8", blocks).astype(np.int64)
    packed = take("<u4", int(widths.astype(np.int64).sum()) * (BLOCK // 32))
    places, high = take("<u4", exceptions), take("<u4", exceptions)
    rows = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        rows[own] = _unpack(packed[starts[own][:, None] + np.arange(int(width) * BLOCK // 32)], int(width))
    rows.reshape(-1)[places] |= high << widths[places // BLOCK].astype(np.uint32)
    rows += least[:, None]
    return rows.reshape(-1)[:count]
