"""Bit-sliced Hamming distance search.

Fingerprints are transposed in blocks of 64: word ``p`` of a block holds bit ``p`` of each fingerprint. One XOR
then compares a query bit with the whole block, and carry-save adders update 64 distances at once. After
every eight bit planes, blocks in which all distances exceed the radius are pruned.
"""

from collections.abc import Iterator

import numpy as np

from tallyvault.llm.tasks import concat_ranges, split_by_size

LANES = 64
ALL_LANES_MASK = ~np.uint64(0)

# Candidates share long runs of adjacent bits, so each group of planes is strided across the whole word.
PLANE_GROUPS = np.arange(64).reshape(8, 8).T.tolist()

_COMPARISON_BATCH_SIZE = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned 64-bit fingerprints into an array of words indexed by bit plane and block."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_near_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare fingerprint ``i`` with those in ``starts[i]:stops[i]``; yield batches of index pairs within ``radius``."""
    planes = to_bit_planes(fingerprints)
    first_blocks = starts // LANES
    block_counts = np.where(stops > starts, (stops - 1) // LANES - first_blocks + 1, 0)
    for batch_start, batch_stop in split_by_size(block_counts, _COMPARISON_BATCH_SIZE):
        queries = np.repeat(
            np.arange(batch_start, batch_stop), block_counts[batch_start:batch_stop]
        )
        blocks = concat_ranges(
            first_blocks[batch_start:batch_stop], block_counts[batch_start:batch_stop]
        )
        masks = _lane_mask_from(starts[queries] - blocks * LANES) & ~_lane_mask_from(
            stops[queries] - blocks * LANES
        )
        hits, hit_masks = _compare_blocks(
            planes, fingerprints[queries], blocks, masks, radius
        )
        hit_indices, lane = np.divmod(
            np.flatnonzero(np.unpackbits(hit_masks.view(np.uint8), bitorder="little")),
            LANES,
        )
        yield queries[hits[hit_indices]], blocks[hits[hit_indices]] * LANES + lane


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return ALL_LANES_MASK << np.clip(first_lane, 0, LANES).astype(np.uint64)


def _compare_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the query-block comparisons with lanes within the radius, and masks of those lanes.

    ``digits`` holds the binary digits of 64 counters, biased to overflow as soon as a distance exceeds the radius.
    """
    width = max(3, radius.bit_length())
    bias = (1 << width) - 1 - radius
    digits = [
        np.full(len(blocks), ALL_LANES_MASK * np.uint64(bias >> bit & 1))
        for bit in range(width)
    ]
    active = np.arange(len(blocks))
    for group in PLANE_GROUPS:
        carries = [planes[plane][blocks] ^ -(queries >> plane & 1) for plane in group]
        for bit in range(width):
            digits[bit], carries = _carry_save_add(digits[bit], carries)
        masks = masks & ~carries[0]
        keep = np.flatnonzero(masks)
        if len(keep) < len(masks):
            active, queries, blocks, masks, *digits = (
                arr[keep] for arr in (active, queries, blocks, masks, *digits)
            )
        if not len(active):
            break
    return active, masks


def _carry_save_add(
    digit: np.ndarray, addends: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bits to the counter digit of the same weight. Each pair of addends produces one carry for the next digit."""
    if len(addends) == 1:
        return digit ^ addends[0], [digit & addends[0]]
    carries = []
    for a, b in zip(addends[::2], addends[1::2]):
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & digit)
        digit = digit ^ partial_sum
    return digit, carries
