"""Counting quotient filters that lose nothing: compact sorted tables of integer keys and their counts.

A key of ``bits`` bits is permuted by an invertible function, so that keys spread
evenly whatever they stand for. The upper bits of the result, the quotient, are
not stored: how many keys share each quotient is written in unary. The rest, the
remainder, is kept in full, so the filter gives every key back. A counter takes
one byte; the few larger counts follow at the end. Filters are sorted and merge
like sorted lists.
"""

from __future__ import annotations

import numpy as np

_FACTORS = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03
_LARGE = 255


def permute(keys: np.ndarray, bits: int) -> np.ndarray:
    """Spread keys below ``2 ** bits`` over the same range, each to a place of its own."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    keys = keys.astype(np.uint64)
    for factor in _FACTORS:
        keys = keys * np.uint64(factor) & mask
        keys ^= keys >> half
    return keys


def restore(places: np.ndarray, bits: int) -> np.ndarray:
    """The keys that ``permute`` put at these places."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    places = places.astype(np.uint64)
    for factor in reversed(_FACTORS):
        places ^= places >> half
        places = places * np.uint64(pow(factor, -1, 1 << 64)) & mask
    return places


def pack(places: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of sorted distinct places and their counts; ``bits`` is a multiple of eight."""
    quotient_bits = 8 * min(max(len(places).bit_length() - 1, 0) // 8, bits // 8 - 1, 2)
    rest = bits - quotient_bits
    unary = np.zeros(len(places) + (1 << quotient_bits), dtype=np.uint8)
    unary[(places >> np.uint64(rest)).astype(np.int64) + np.arange(len(places))] = 1
    remainders = (places & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : rest // 8]
    large = counts >= _LARGE
    head = np.array([len(places), bits, quotient_bits, large.sum()], dtype="<i8")
    parts = head, np.packbits(unary), remainders, np.where(large, _LARGE, counts).astype(np.uint8), counts[large].astype("<i8")
    return b"".join(part.tobytes() for part in parts)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted places and counts of a filter."""
    n, bits, quotient_bits, n_large = np.frombuffer(data, "<i8", 4).tolist()
    size, at, width = n + (1 << quotient_bits), 32, (bits - quotient_bits) // 8
    unary = np.unpackbits(np.frombuffer(data, np.uint8, (size + 7) // 8, at), count=size)
    at += (size + 7) // 8
    places = np.zeros((n, 8), dtype=np.uint8)
    places[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    quotients = (np.flatnonzero(unary) - np.arange(n)).astype(np.uint64)
    at += n * width
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    counts[counts == _LARGE] = np.frombuffer(data, "<i8", n_large, at + n)
    places = places.view("<u8").reshape(n)
    return (places | quotients << np.uint64(8 * width) if quotient_bits else places), counts


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct places of several filters, their summed counts, and for every entry in turn which of them it is."""
    places, counts = (np.concatenate(column) for column in zip(*filters, strict=True))
    order = np.argsort(places, kind="stable")  # runs that are sorted already are merged, not sorted anew
    ordered = places[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)]
    which = np.empty(len(places), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    return ordered[first], np.add.reduceat(counts[order], first) if len(first) else counts, which
