"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Equal words have equal hashes whatever batch, task or machine they are in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

SPACES = b" \t\n\v\f\r"
#: White space and ASCII punctuation.
MARKS = SPACES + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_WINDOW = 1 << 20  # bytes hashed at a time, to bound memory


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One multiplier per place in a word; places repeat after 4096 bytes.
_PLACES = mix(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass
class Words:
    """blob: the UTF-8 texts, each followed by a line feed; text_at: where each text starts, and the
    blob's length; starts, ends: each word's bytes in the blob; hashes; first: each text's first word,
    and the number of words."""

    blob: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        for k in range(min(size, n)):
            out[: n - k] = mix(out[: n - k] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[k:])
        return out, np.arange(n) + size <= np.repeat(self.first[1:], self.counts)


def hash_words(texts: list[str], separators: bytes = SPACES) -> Words:
    """separators: the ASCII characters between words; a line feed must be one of them."""
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    text_at = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in encoded], out=text_at[1:])
    blob = np.frombuffer(b"\n".join(encoded) + b"\n" if encoded else b"", np.uint8)
    starts, ends, hashes, at = [], [], [], 0
    while at < len(blob):
        stop = min(at + _WINDOW, len(blob))
        while stop < len(blob) and not apart[blob[stop - 1]]:  # never cut a word
            more = np.flatnonzero(apart[blob[stop : stop + _WINDOW]])
            stop = stop + int(more[0]) + 1 if len(more) else min(stop + _WINDOW, len(blob))
        part = blob[at:stop]
        letter = np.concatenate(([False], ~apart[part], [False]))
        edge = np.flatnonzero(letter[1:] != letter[:-1])
        a, b = edge[::2], edge[1::2]
        if len(a):
            before = np.cumsum(b - a) - (b - a)
            place = np.arange(int((b - a).sum())) - np.repeat(before, b - a)
            value = part[letter[1:-1]].astype(np.uint64) + np.uint64(1)
            hashes.append(mix(np.add.reduceat(value * _PLACES[place & 4095], before) + (b - a).astype(np.uint64)))
            starts.append(a + at)
            ends.append(b + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return Words(blob, text_at, starts, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(starts, text_at))


def occurrences(keys: np.ndarray) -> np.ndarray:
    """How many equal keys stand before each key."""
    order = np.argsort(keys, kind="stable")
    new = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))[: len(keys)]
    first, out = np.flatnonzero(new), np.empty(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return out


def slices(frames: Iterator[pd.DataFrame], column: str, size: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The rows in frames of about ``size`` characters, so that a task's memory doesn't follow the batch
    size; a null text becomes an empty one."""
    for frame in frames:
        frame = frame.assign(**{column: frame[column].fillna("")})
        part = (frame[column].str.len().cumsum() // size).to_numpy()
        for k in np.unique(part):
            yield frame[part == k]
