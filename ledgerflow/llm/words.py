"""Words of many texts as flat arrays, the common ground of the text models.

A task sees texts in Arrow batches.  ``slices`` cuts a batch into runs of whole
texts of bounded size, and ``Words`` holds one run: each distinct word once,
and for every text the sequence of its words as indices into that list.
Whatever is costly per word is then done once per distinct word.
"""

from __future__ import annotations

import ctypes
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_CHARS = 2_000_000
SLICE_ROWS = 500


def slices(texts: list[str | None], budget: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Runs of whole texts of about ``budget`` characters; NULL becomes the empty text."""
    run: list[str] = []
    held = 0
    for text in texts:
        text = text or ""
        if run and held + len(text) > budget:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run


def give_back() -> None:
    """Return freed memory to the system, which a worker would otherwise keep, even while it waits for its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_runs(texts: pa.Array, rows: int = SLICE_ROWS, budget: int = SLICE_CHARS) -> Iterator[list[str]]:
    """``slices`` of an Arrow array of texts, of at most ``rows`` texts each.

    Only the rows at hand become Python text, and what a run's work has freed
    is given back before the next one.
    """
    for start in range(0, len(texts), rows):
        for run in slices(texts.slice(start, rows).to_pylist(), budget):
            yield run
            give_back()


class Words:
    """``distinct`` words, ``codes`` of all words in order, ``counts`` of words per text."""

    def __init__(self, texts: list[str], split=str.split):
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__  # a new word gets the next number
        counts = np.zeros(len(texts), np.int64)
        codes = [np.zeros(0, np.int64)]
        for i, text in enumerate(texts):
            words = split(text)
            counts[i] = len(words)
            codes.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        self.codes = np.concatenate(codes)
        self.distinct = list(number)
        self.counts = counts
        self.starts = np.concatenate([[0], np.cumsum(counts)])

    def sums(self, of_word: np.ndarray) -> np.ndarray:
        """Per text, the sum over its words of a value known for each distinct word."""
        return self.totals(of_word[self.codes]) if len(self.codes) else np.zeros(len(self.counts))

    def totals(self, of_position: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value known for each word position."""
        run = np.concatenate([[0.0], np.cumsum(of_position, dtype=np.float64)])
        return run[self.starts[1:]] - run[self.starts[:-1]]


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words end to end, and each word's length."""
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return flat, np.fromiter(map(len, words), np.int64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def hashes(units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``units`` (bytes or code points), equal on every machine."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(units)) - np.repeat(starts, lengths)).astype(np.uint64)
    with np.errstate(over="ignore"):
        terms = (units.astype(np.uint64) + np.uint64(1)) * mixed(place + np.uint64(1))
        return mixed(np.add.reduceat(terms, starts) + lengths.astype(np.uint64))
