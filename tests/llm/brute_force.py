"""Brute-force reference implementations of the operators. Rows are ``(doc_id, text)`` tuples."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import xxhash


def encode_text(text: str | None) -> bytes:
    return (text or "").encode()


def find_consecutive_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def windows(symbols: bytes | list, length: int) -> list:
    symbols = symbols if isinstance(symbols, bytes) else tuple(symbols)
    return [
        symbols[start : start + length] for start in range(len(symbols) - length + 1)
    ]


def get_covered_positions(starts: Iterable[int], length: int) -> set[int]:
    return {
        pos
        for start, stop in find_consecutive_spans(starts)
        for pos in range(start, stop + length - 1)
    }


def repeated_places(sequences: list, length: int) -> list[set[int]]:
    counts = Counter(
        window for sequence in sequences for window in windows(sequence, length)
    )
    return [
        get_covered_positions(
            (i for i, w in enumerate(windows(seq, length)) if counts[w] > 1), length
        )
        for seq in sequences
    ]


def later_places(ids: list[int | None], sequences: list, length: int) -> list[set[int]]:
    ranked = [
        (math.inf if doc_id is None else doc_id, windows(seq, length))
        for doc_id, seq in zip(ids, sequences)
    ]
    first_seen = {}
    for rank, doc_windows in sorted(ranked, key=lambda pair: pair[0]):
        for start, window in enumerate(doc_windows):
            first_seen.setdefault(window, (rank, start))
    return [
        get_covered_positions(
            (i for i, w in enumerate(doc_windows) if first_seen[w] < (rank, i)), length
        )
        for rank, doc_windows in ranked
    ]


def word_bytes(text: bytes, positions: set[int]) -> set[int]:
    words = list(re.finditer(rb"\S+", text))
    return {
        offset
        for start, stop in find_consecutive_spans(positions)
        for offset in range(words[start].start(), words[stop - 1].end())
    }


def remove_positions(symbols: bytes | list, positions: set[int]) -> list:
    return [symbol for pos, symbol in enumerate(symbols) if pos not in positions]


def remove_bytes_and_decode(text: bytes, positions: set[int]) -> str:
    return "".join(
        text[start:stop].decode(errors="ignore")
        for start, stop in find_consecutive_spans(set(range(len(text))) - positions)
    )


def simhash(text: str | None, length: int = 3) -> int:
    words = encode_text(text).lower().split()
    shingles = windows(words, min(length, len(words))) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, frozenset[int]]:
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            component += neighbors
            unvisited -= neighbors
        components |= dict.fromkeys(component, frozenset(component))
    return components


def simhash_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [simhash(text) for _, text in rows]
    groups = find_connected_components(fingerprints, 2)
    ids = defaultdict(list)
    for (doc_id, _), value in zip(rows, fingerprints):
        ids[groups[value]] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, value, min(ids[groups[value]], default=None))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def compute_contamination(
    text: str | None, items: list[tuple], min_overlap: float
) -> tuple[int, list, list]:
    def tokenize(raw_text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_text(raw_text).lower()
        )

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for window in (
            windows(item_words, min(len(item_words), 10)) if item_words else []
        ):
            shingles, vocabulary = windows(window, min(len(window), 3)), set(window)
            for start, doc_window in enumerate(windows(words, len(window))):
                if vocabulary.isdisjoint(doc_window):
                    continue
                if sum(
                    a == b
                    for a, b in zip(
                        shingles, windows(doc_window, min(len(doc_window), 3))
                    )
                ) >= min_overlap * len(shingles):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
    return len(words), find_consecutive_spans(hit_positions), sorted(item_ids - {None})


def quality_counts(text: str | None) -> tuple:
    words = [word.decode() for word in encode_text(text).split()]
    lines = [line for line in encode_text(text).split(b"\n") if line.split()]
    n_repeat_words = len(repeated_places([words], 8)[0])
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def unigram_model(training_texts: list[str | None]) -> Callable[[str | None], tuple]:
    def tokenize(text: str | None) -> list[bytes | None]:
        return [*encode_text(text).lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()

    def score(text: str | None) -> tuple:
        freqs = [counts[token] for token in tokenize(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in freqs),
        )

    return score


class PartialMatcher:
    """Prediction by partial matching (PPM, method C with exclusion) over a dictionary-based trie.

    Byte 255 serves as both start padding and the end-of-text marker.
    """

    def __init__(self, training_texts: list[str | None], order: int):
        self.order = order
        self.trie = defaultdict(Counter)
        for ngram, n in Counter(
            ngram for text in training_texts for ngram in self._grams(text)
        ).items():
            for skip in range(order + 1):
                self.trie[ngram[skip:-1]][ngram[-1]] += n

    def probability(self, ngram: bytes) -> float:
        escape_prob, excluded = 1.0, set()
        for skip in range(self.order + 1):
            if counts := self.trie.get(ngram[skip:-1]):
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                if ngram[-1] in counts:
                    return escape_prob * counts[ngram[-1]] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(ngram))
            for ngram, n in Counter(self._grams(text)).items()
        )

    def _grams(self, text: str | None) -> list[bytes]:
        return windows(
            b"\xff" * self.order + encode_text(text).lower() + b"\xff", self.order + 1
        )
