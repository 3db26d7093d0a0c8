"""Words of whole texts as 64-bit hashes, computed for an Arrow batch at a time with numpy.

A word is a maximal run of bytes outside a set of ASCII separators, so UTF-8 letters stay whole.
Null texts count as empty. Texts are never cut; batches are only sliced between documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII bytes but digits and lower-case letters; upper-case ones are folded before the test.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))

#: Bytes whose sums and places are worked out at a time; these take many times the room of the bytes.
PORTION = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


class Words(NamedTuple):
    """Word hashes of several documents end to end; document d has words[bounds[d]:bounds[d + 1]].

    stems: by length in bytes, the hashes of the words' beginnings.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    stems: dict[int, np.ndarray]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a bucket or a sample."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("_powers", _BASE), ("_inverse_powers", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            globals()[name] = np.cumprod(factors)
    return _powers, _inverse_powers


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each one starts (with the end at last)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; one longer document is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def words(texts: pa.Array, separators: bytes, stems: tuple[int, ...] = ()) -> Words:
    """Hash every word of every text, A-Z folded to lower case, and its first bytes for each length in ``stems``."""
    data, at = utf8(texts)
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    data = fold[data]
    n = len(data)
    open_ = np.zeros(n + 2, bool)
    open_[1:-1] = inside[data]
    first = np.zeros(n + 1, bool)
    first[at] = True  # a document's first byte never continues a word
    change = open_[1:] & (~open_[:-1] | first)
    starts = np.flatnonzero(change[:n])
    ends = np.flatnonzero((open_[:-1] & (~open_[1:] | first)))
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])

    def hashed(until: np.ndarray) -> np.ndarray:
        return mix((total[until] - total[starts]) * inverse[starts])

    return Words(hashed(ends), np.searchsorted(starts, at),
                 {k: hashed(np.minimum(ends, starts + k)) for k in stems})


def word_hash(word: str) -> np.uint64:
    """The hash that ``words`` gives this one word."""
    return words(pa.array([word]), b"").hashes[0]


def among(values: Iterable[int]) -> np.ndarray:
    """A table that is true for these byte values."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


def fold(data: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def spans(inside: np.ndarray, at: np.ndarray, cut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are ``inside``; runs end with their text, and before a byte marked ``cut``."""
    held = np.zeros(len(inside) + 2, bool)
    held[1:-1] = inside
    first = np.zeros(len(inside) + 1, bool)
    first[at] = True
    if cut is not None:
        first[:-1] |= cut
    return np.flatnonzero(inside & (~held[:-2] | first[:-1])), np.flatnonzero(inside & (~held[2:] | first[1:])) + 1


def gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """pool[start:start + size] for each start and size, end to end."""
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]) if len(ends) else 0, pool.dtype)
    cuts = np.unique([0, *(np.flatnonzero(np.diff(ends // PORTION)) + 1), len(ends)])
    for a, b in zip(cuts, cuts[1:]):
        place = ends[a:b] - sizes[a:b]
        out[place[0]:ends[b - 1]] = pool[np.arange(place[0], ends[b - 1]) + np.repeat(starts[a:b] - place, sizes[a:b])]
    return out


def strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The UTF-8 texts data[start:start + size]."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(gather(data, starts, sizes))]).cast(pa.string())


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash data[start:end] for each pair, as ``words`` hashes a word. Starts must not decrease."""
    hashes = np.zeros(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + 1 + PORTION, PORTION))
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        first, until = starts[a:b] - starts[a], ends[a:b] - starts[a]
        part = data[starts[a]:starts[a] + until.max()]
        power, inverse = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=total[1:])
        hashes[a:b] = mix((total[until] - total[first]) * inverse[first])
    return hashes


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash data[i:i + width] for each i that has as many bytes."""
    n = len(data)
    if n < width:
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    return mix((total[width:] - total[:-width]) * inverse[:n - width + 1])


def binary_bytes(column: pa.ChunkedArray) -> np.ndarray:
    """All values of a binary column without nulls, end to end."""
    parts = [utf8(chunk)[0] for chunk in column.chunks]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def ngrams(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash the words at i + offset, in order, for each i that has them all (across documents too)."""
    n = max(0, len(hashes) - offsets[-1])
    out = np.full(n, len(offsets) * 31 + offsets[-1], np.uint64)
    for k in offsets:
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + n])
    return out
