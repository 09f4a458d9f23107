"""Utilities for vectorized text processing in tasks: size-bounded Arrow batches, word offsets and rolling hashes."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
BLOCK = 2**15
"""Number of symbols hashed at a time. Keeps the arrays in the CPU cache regardless of text length."""

HASH_BASE = 0x9E3779B97F4A7C15

NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """Tokenized texts: word ``i`` is ``data[starts[i]:stops[i]]``, and ``bounds`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def single_spaced(self) -> "Words":
        """Return a copy in which each word is followed by exactly one space."""
        data = self.data.copy()
        data[self.stops] = ord(" ")
        extra_bytes = self.starts - np.concatenate([[0], self.stops + 1])[:-1]
        padded_indices = np.flatnonzero(extra_bytes)
        gap_indices, gap_offsets = expand_counts(extra_bytes[padded_indices])
        shifts = np.cumsum(extra_bytes)
        data = np.delete(
            data, self.starts[padded_indices][gap_indices] - gap_offsets - 1
        )
        return Words(data, self.starts - shifts, self.stops - shifts, self.bounds)

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words with indices in ``[start, stop)``."""
        return [
            self.data[a:b].tobytes()
            for a, b in zip(self.starts[start:stop], self.stops[start:stop])
        ]


class RollingHash:
    """Polynomial rolling hash modulo 2**64. Collisions are possible, so equal hashes are only candidate matches."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def of_windows(self, symbols: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of each sliding window of ``length`` symbols, indexed by start position."""
        prefix_sums = self._sums(symbols)
        n_windows = max(len(symbols) - length + 1, 0)
        return (prefix_sums[length:] - prefix_sums[:n_windows]) * self._inverses[
            :n_windows
        ]

    def of_words(self, words: Words) -> np.ndarray:
        """Return the hash of each word, suitable as a symbol for :meth:`of_windows`."""
        hashes = np.empty(len(words.starts), np.uint64)
        for block_start in range(0, len(hashes), BLOCK // 4):
            block = slice(block_start, block_start + BLOCK // 4)
            byte_offset = words.starts[block_start]
            starts = words.starts[block] - byte_offset
            stops = words.stops[block] - byte_offset
            prefix_sums = self._sums(words.data[byte_offset : byte_offset + stops[-1]])
            lengths = (stops - starts).view(np.uint64)
            hashes[block] = mix_hash_bits(
                (prefix_sums[stops] - prefix_sums[starts]) * self._inverses[starts]
                + lengths
            )
        return hashes

    def _sums(self, symbols: np.ndarray) -> np.ndarray:
        if len(symbols) > len(self._powers):
            self._powers = np.cumprod(
                np.full(len(symbols) + BLOCK, HASH_BASE, np.uint64)
            ) * np.uint64(HASH_BASE)
            self._inverses = np.cumprod(
                np.full(len(self._powers), pow(HASH_BASE, -1, 2**64), np.uint64)
            )
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        return prefix_sums


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche step so that every output bit depends on all input bits."""
    mixed = (hashes ^ (hashes >> 32)) * np.uint64(HASH_BASE)
    return mixed ^ (mixed >> 29)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``target_bytes`` bytes of ``text`` each."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // target_bytes
        )
        boundaries = np.append(run_starts(chunk_ids), len(batch))
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key``, ending each batch at the first key change after ``min_rows`` rows."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        key_starts = run_starts(pending[key].to_numpy())
        offset = 0
        while (index := np.searchsorted(key_starts, offset + min_rows)) < len(
            key_starts
        ):
            yield pending.slice(offset, key_starts[index] - offset)
            offset = key_starts[index]
        pending = pending.slice(offset)
    if pending:
        yield pending


def flatten(texts: pa.Array, terminator: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, each followed by ``terminator``, and their boundary offsets."""
    if terminator:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar(b"", texts.type), pa.scalar(terminator, texts.type)
        )
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def find_words(
    texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False
) -> Words:
    """Tokenize texts into maximal runs of ``word_bytes``, a boolean lookup table that must exclude the space byte."""
    data, bounds = flatten(texts, b" ")
    if lower:
        data = translate_bytes(data, LOWER_CASE)
    edges = np.flatnonzero(np.diff(translate_bytes(data, word_bytes), prepend=False))
    return Words(data, edges[::2], edges[1::2], np.searchsorted(edges, bounds) // 2)


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for a lookup table of 256 one-byte values, without upcasting the bytes to indices."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its offset within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )
