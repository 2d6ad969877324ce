"""The words of many texts at once, as NumPy arrays, for the steps that run inside tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The arrays for a text take some thirty times its size, so a task works through its batch in slices.
SLICE_BYTES = 1 << 20

SPACE, _TAB, _CARRIAGE_RETURN = b" \t\r"


def slice_by_size(
    sizes: Sequence[int] | np.ndarray, limit: int = SLICE_BYTES
) -> list[slice]:
    """Cut items into consecutive slices that exceed ``limit`` by no more than their last item."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit)
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Slices of a column of texts, each with its texts in UTF-8. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    for rows in slice_by_size(pc.binary_length(texts).to_numpy(), limit):
        yield rows, texts[rows].to_pylist()


def apply_text_udf(
    function: Callable[[list[bytes]], pa.Array],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """A column computed from ``text`` by a function of many texts."""

    @arrow_udf(result_type)
    def in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(some) for _, some in iter_text_slices(texts, limit)]
        )

    return in_slices("text")


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The places at which any of the keys differs from the place before, the first included."""
    opens = np.ones(len(keys[0]), bool)
    opens[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(opens)


def enumerate_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every ``owner`` as often as its count, and beside it 0, 1, 2 and so on."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def cumulative_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several adjoining items starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class TokenizedTexts:
    """The runs of characters between ASCII blanks, numbered through all the texts.

    ``raw`` holds the texts' bytes, each followed by a space and starting at its ``text_starts``.
    Word ``i`` lies between ``starts[i]`` and ``ends[i]`` there. Text ``t`` has ``counts[t]`` words,
    from number ``first[t]`` on.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        self.text_starts = cumulative_offsets([len(text) + 1 for text in texts])
        inside = (self.raw != SPACE) & (
            (self.raw < _TAB) | (self.raw > _CARRIAGE_RETURN)
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

        inside[self.ends] = True
        spaced = self.raw[inside]
        self._offsets = cumulative_offsets(self.ends - self.starts + 1)
        spaced[self._offsets[1:] - 1] = SPACE
        self._spaced = spaced.tobytes()

    def vocabulary(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's place among the distinct words, and those words, each with a space after it."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._spaced)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every run of ``length`` words within one text."""
        text, place = enumerate_counts(np.maximum(self.counts - length + 1, 0))
        return text, self.first[text] + place

    def window_ranks(self, length: int) -> np.ndarray:
        """For each word, a number for the ``length`` words from there on: equal just where those are equal.

        Ranks of short windows are paired and sorted into ranks of windows twice as long, as when
        building a suffix array. No hash is involved, so different windows never get the same number.
        """
        ranks, covered = self.vocabulary()[0], 1
        while covered < length:
            step = min(covered, length - covered)
            ranks = np.unique(
                ranks[:-step] * len(ranks) + ranks[step:], return_inverse=True
            )[1]
            covered += step
        return ranks

    def passages(self, first: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        """The words from each ``first`` up to its ``stop``, joined by single spaces."""
        bounds = map(
            slice, self._offsets[first].tolist(), (self._offsets[stop] - 1).tolist()
        )
        return map(self._spaced.__getitem__, bounds)

    def characters_before(self, *places: np.ndarray) -> list[np.ndarray]:
        """Turn places in ``raw`` from bytes into code points."""
        continuations = np.flatnonzero((self.raw & 0xC0) == 0x80)
        return [place - np.searchsorted(continuations, place) for place in places]

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Sum an amount per word over each text."""
        return np.diff(cumulative_offsets(amounts)[self.first])
