"""Words of whole Arrow batches as 64-bit hashes, computed with numpy.

A batch's texts lie one after another in a single byte buffer.  Scanning that
buffer once gives every word's place and hash without making a Python object
per word.  The hash is multilinear: each byte is multiplied by a fixed random
number for its place in the word and the products are summed modulo 2**64, so
two different words collide with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of the numpy steps.
SLICE_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Base of the rolling sums over words, and its inverse modulo 2**64.
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_cache: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """For each byte: 0 if it separates words, else a number from 1 (capitals as small letters if folded)."""
    table = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


def _place_factors(n: int) -> np.ndarray:
    have = _cache.get("places")
    if have is None or len(have) < n:
        size = max(256, 1 << int(n - 1).bit_length())
        have = _cache["places"] = mix(np.arange(1, size + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    return have


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) < n:
        size = 1 << int(n).bit_length()
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _cache[name] = np.multiply.accumulate(factors)
    return _cache["up"][:n], _cache["down"][:n]


@dataclass
class Words:
    """The words of some texts: hash, first byte and byte length of each; ``bounds[t]`` is text t's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def rolling(self) -> np.ndarray:
        """Prefix sums from which ``span_hash`` takes the hash of any run of words."""
        up, _ = _powers(len(self.hashes) + 1)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up[:-1])])


def span_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from ``begin`` up to ``end``, equal wherever the same words stand."""
    _, down = _powers(len(sums))
    return mix((sums[end] - sums[begin]) * down[begin])


def scan(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, alone: np.ndarray | None = None) -> Words:
    """Find and hash the words of the texts that lie in ``data`` at ``offsets``.

    ``alone`` flags bytes that are words by themselves, such as punctuation marks.
    """
    values = table[data]
    inside = values != 0
    first = inside.copy()
    if alone is None:
        first[1:] &= ~inside[:-1]
    else:
        single = alone[data]
        first[1:] &= ~inside[:-1] | single[1:] | single[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), data)
    gaps = np.diff(starts, append=len(data))
    values, inside = values[starts[0]:], inside[starts[0]:]
    place = np.arange(len(values), dtype=np.int64) - np.repeat(starts - starts[0], gaps)
    lengths = np.add.reduceat(inside, starts - starts[0], dtype=np.int64)
    place *= inside
    values *= _place_factors(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return Words(hashes, starts, lengths, np.searchsorted(starts, offsets), data)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``limit`` bytes: (first row, end row, bytes, offsets).

    A null text counts as empty.  A text longer than ``limit`` is a range of its own, never cut.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, at, raw = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
