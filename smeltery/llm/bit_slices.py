"""Arithmetic on bit-sliced integers (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", SIGMOD 2001).

A slice is a bitmap holding one bit of every row's value, packed into 64-bit words. The last two array axes are slices
(least significant first) and words. Sums use two's complement and wrap around on overflow.
"""

from collections.abc import Iterator

import numpy as np

_DIGIT_BITS = 5
_WORDS_PER_BATCH = 2**15
_MAX_TABLE_WORDS = 2**22


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    padded = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        "<u8"
    )


def unpack_bitmaps(words: np.ndarray) -> np.ndarray:
    """Unpack the output of `pack_bitmaps` into booleans, including the padding."""
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little").view(bool)


def slice_attributes(values: np.ndarray) -> np.ndarray:
    """Bit-slice each column of an integer matrix. The last slice holds the sign bit."""
    n_slices = int(np.abs(values).max(initial=0)).bit_length() + 1
    return np.stack(
        [pack_bitmaps((values.T >> bit & 1).astype(bool)) for bit in range(n_slices)],
        axis=1,
    )


def weighted_sums(
    attributes: np.ndarray, weights: np.ndarray, n_slices: int
) -> np.ndarray:
    """Compute the weighted sum of the bit-sliced attributes for each row of `weights`, as `n_slices` slices.

    Weights are applied digit by digit using a lookup table of small multiples of each attribute. Carry-save addition
    processes all slices at once and defers carry propagation to the end.
    """
    n_words = attributes.shape[-1]
    sums, carries = np.zeros((2, len(weights), n_slices, n_words), np.uint64)
    query_batch_size = max(_WORDS_PER_BATCH // (n_slices * n_words), 1)
    attribute_batch_size = max(
        _MAX_TABLE_WORDS // (n_slices * n_words << _DIGIT_BITS), 1
    )
    for columns in _batch_slices(len(attributes), attribute_batch_size):
        multiples = _build_multiples_table(attributes[columns], n_slices)
        for queries in _batch_slices(len(weights), query_batch_size):
            for shift, digits in _signed_digits(weights[queries, columns], n_slices):
                for table, attribute_digits in zip(multiples, digits.T):
                    addend = np.zeros_like(sums[queries])
                    addend[:, shift:] = table[attribute_digits, : n_slices - shift]
                    _carry_save_add(sums[queries], carries[queries], addend)
    return _add(sums, carries)


def select_top_k_rows(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of each query's top `k` eligible rows, breaking ties by row order.

    Scans from the most significant slice, tracking rows confirmed in the top `k` and rows still tied at the cutoff.
    """
    top, tied = np.zeros_like(eligible), eligible
    for bit in reversed(range(scores.shape[1])):
        higher = ~scores[:, bit] if bit == scores.shape[1] - 1 else scores[:, bit]
        candidates = top | tied & higher
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        top = np.where(exceeds_k, top, candidates)
        tied = tied & np.where(exceeds_k, higher, ~higher)

    n_remaining = k - np.bitwise_count(top).sum(axis=1, keepdims=True, dtype=np.int32)
    is_tied = unpack_bitmaps(tied)
    queries, rows = np.nonzero(
        unpack_bitmaps(top)
        | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )
    bits = (
        scores[queries, :, rows // 64] >> (rows % 64).astype(np.uint64)[:, None] & 1
    ).astype(np.int64)
    sign_shift = 64 - scores.shape[1]
    return (
        queries,
        rows,
        (bits << np.arange(scores.shape[1])).sum(axis=1) << sign_shift >> sign_shift,
    )


def _batch_slices(length: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, length, batch_size))


def _signed_digits(
    weights: np.ndarray, n_slices: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a signed-digit decomposition as `(shift, digits)` pairs whose shifted digits sum to the weights."""
    half_radix = 1 << _DIGIT_BITS - 1
    for shift in range(0, n_slices, _DIGIT_BITS):
        if not weights.any():
            return
        digits = (weights + half_radix) % (2 * half_radix) - half_radix
        yield shift, digits
        weights = weights - digits >> _DIGIT_BITS


def _build_multiples_table(attributes: np.ndarray, n_slices: int) -> np.ndarray:
    """Build a lookup table of each attribute multiplied by every digit. Negative digits index from the end."""
    sign_index = attributes.shape[1] - 1
    doubled = attributes[:, None, np.minimum(np.arange(n_slices), sign_index)]
    table = np.zeros_like(doubled)
    for _ in range(_DIGIT_BITS - 1):
        table = np.concatenate([table, _add(table, doubled)], axis=1)
        doubled = _add(doubled, doubled)
    return np.concatenate([table, ~_add(~table, doubled)], axis=1)


def _carry_save_add(sums: np.ndarray, carries: np.ndarray, addend: np.ndarray) -> None:
    partial_sum = sums ^ carries
    carry_out = sums & carries | partial_sum & addend
    np.bitwise_xor(partial_sum, addend, out=sums)
    carries[:, 1:] = carry_out[:, :-1]


def _add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = left ^ right
    generated_carry = left & right
    carry = np.zeros_like(total[..., 0, :])
    for bit in range(total.shape[-2]):
        total[..., bit, :], carry = (
            total[..., bit, :] ^ carry,
            generated_carry[..., bit, :] | total[..., bit, :] & carry,
        )
    return total
