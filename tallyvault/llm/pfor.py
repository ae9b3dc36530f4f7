"""Patched frame-of-reference (PFOR) codec (Zukowski et al., "Super-Scalar RAM-CPU Cache Compression", 2006).

Each block stores 128 unsigned 32-bit values as offsets from the block minimum. The low bits are bit-packed at a
width that fits a given percentile of the values. Larger values are *exceptions*, whose high bits are stored in a
trailing patch list. All fields are little-endian:

    header    minimum (4 bytes), width in bits (1), number of exceptions (1), bytes per exception (1)
    low bits  16 bytes per bit of width
    patches   one byte for each exception's position, then the high bits of each
"""

import math

import numpy as np

from tallyvault.llm.tasks import offsets_of, concat_ranges

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


class _BlockLayout:
    """Byte offsets of each block's sections, relative to the start of the block."""

    def __init__(self, headers: np.ndarray):
        self.widths, self.counts, self.high_bytes = (
            headers[name].astype(np.int64) for name in HEADER_DTYPE.names[1:]
        )
        self.positions = HEADER_DTYPE.itemsize + self.widths * (BLOCK_SIZE // 8)
        self.highs = self.positions + self.counts
        self.sizes = self.highs + self.counts * self.high_bytes

    def used_high_bytes(self) -> np.ndarray:
        """Return a mask per exception indicating which of the four bytes of its high bits are stored."""
        return np.arange(4) < np.repeat(self.high_bytes, self.counts)[:, None]


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated encoded blocks and their byte sizes. A partial block is padded with the last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1
    headers["width"] = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    high_bits = blocks >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    offsets = offsets_of(layout.sizes)
    data = np.empty(offsets[-1], np.uint8)
    starts = offsets[:-1]
    _sliding_windows(data, HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)
    for width in np.unique(layout.widths).tolist():
        mask = layout.widths == width
        _sliding_windows(data, width * BLOCK_SIZE // 8)[
            starts[mask] + HEADER_DTYPE.itemsize
        ] = _pack_bits(blocks[mask], width)
    exception_indices = np.flatnonzero(high_bits)
    data[concat_ranges(starts + layout.positions, layout.counts)] = (
        exception_indices % BLOCK_SIZE
    )
    high_bytes = high_bits.ravel()[exception_indices].view(np.uint8).reshape(-1, 4)
    data[concat_ranges(starts + layout.highs, layout.counts * layout.high_bytes)] = (
        high_bytes[layout.used_high_bytes()]
    )
    return data, layout.sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data`` into a flat array of values."""
    headers = (
        _sliding_windows(data, HEADER_DTYPE.itemsize)[starts].ravel().view(HEADER_DTYPE)
    )
    layout = _BlockLayout(headers)
    blocks = np.empty((len(starts), BLOCK_SIZE), "<u4")
    for width in np.unique(layout.widths).tolist():
        mask = layout.widths == width
        blocks[mask] = _unpack_bits(
            _sliding_windows(data, width * BLOCK_SIZE // 8)[
                starts[mask] + HEADER_DTYPE.itemsize
            ],
            width,
        )
    block_indices = np.repeat(np.arange(len(starts)), layout.counts)
    positions = data[concat_ranges(starts + layout.positions, layout.counts)]
    high_bytes = np.zeros((len(block_indices), 4), np.uint8)
    high_bytes[layout.used_high_bytes()] = data[
        concat_ranges(starts + layout.highs, layout.counts * layout.high_bytes)
    ]
    blocks[block_indices, positions] |= (
        high_bytes.ravel().view("<u4") << headers["width"][block_indices]
    )
    return (blocks + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row ``i`` contains the ``size`` bytes starting at offset ``i``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, size, writeable=data.flags.writeable
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value into one row per block. Every 64 values fill ``width`` 64-bit words."""
    lanes = blocks.reshape(-1, 64).T.astype("<u8", order="C") & np.uint64(
        (1 << width) - 1
    )
    packed = np.zeros((width + 1, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 64)
        packed[word] |= values << shift
        if shift + width > 64:
            packed[word + 1] |= values >> (64 - shift)
    return (
        packed[:width]
        .T.ravel()
        .view(np.uint8)
        .reshape(len(blocks), width * BLOCK_SIZE // 8)
    )


def _unpack_bits(data: np.ndarray, width: int) -> np.ndarray:
    packed = np.zeros((width + 1, len(data) * BLOCK_SIZE // 64), "<u8")
    packed[:width] = data.ravel().view("<u8").reshape(packed.shape[1], width).T
    lanes = np.empty((64, packed.shape[1]), "<u4")
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        values = packed[word] >> shift
        if shift + width > 64:
            values |= packed[word + 1] << (64 - shift)
        lanes[lane] = values & np.uint64((1 << width) - 1)
    return lanes.T.reshape(-1, BLOCK_SIZE)
