"""Byte-level and word-level utilities for processing batches of text inside a Spark task."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from adtally.llm.workers import prepare_workers

SLICE_BYTES = 3 * 2**20
SLICE_ROWS = 4096

# Major Unicode categories that count as word characters.
LETTERS, LETTERS_AND_DIGITS = "LM", "LMN"

_SPACE = ord(" ")


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null to an empty string and invalid UTF-8 to replacement characters, as all operators expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF with one result per text. Each call receives a few megabytes of complete texts."""
    prepare_workers()

    @arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in _iter_slices(texts.cast(pa.string()))]
        )

    return map_batch(sanitize_text(text))


def _iter_slices(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    slice_ids = (
        to_utf8(texts)[1][:-1] // SLICE_BYTES + np.arange(len(texts)) // SLICE_ROWS
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    ):
        yield texts[start:stop]


def to_utf8(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offsets that delimit each text."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def lookup_indices(values: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return the index of each value in the distinct ``keys``, or -1 if missing. Hashes the smaller array."""
    if len(keys) <= len(values):
        return pc.index_in(values, keys).fill_null(-1).to_numpy().astype(np.intp)
    encoded = values.dictionary_encode()
    dictionary_indices = lookup_indices(keys, encoded.dictionary)
    positions = np.full(len(encoded.dictionary), -1)
    positions[dictionary_indices[dictionary_indices >= 0]] = np.flatnonzero(
        dictionary_indices >= 0
    )
    return positions[encoded.indices.to_numpy()]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy array to nested Arrow lists, with one element per entry along the first axis."""
    if matrix.ndim == 1:
        return pa.array(matrix)
    num_rows, width, *inner_dims = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, to_list_array(matrix.reshape(num_rows * width, *inner_dims))
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. Text ``i`` has the words ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``.

    Values that depend only on the word are computed once per vocabulary entry.
    """

    vocabulary: pa.StringArray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.StringArray) -> "Words":
        """Split texts on ASCII whitespace, without normalizing the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = words.indices.to_numpy()
        bounds = word_lists.offsets.to_numpy()
        empty = np.flatnonzero(ids == words.dictionary.index("").as_py())
        return cls(
            words.dictionary,
            np.delete(ids, empty),
            (bounds - np.searchsorted(empty, bounds)).astype(np.int32),
        )

    @classmethod
    def of(cls, texts: pa.StringArray, categories: str = LETTERS_AND_DIGITS) -> "Words":
        """Tokenize texts into lowercase runs of characters in the given Unicode categories."""

        def is_word_char(code_point: int) -> bool:
            return unicodedata.category(chr(code_point))[0] in categories

        data, offsets = to_utf8(pc.utf8_lower(texts))
        table = bytes(
            byte if byte > 0x7F or is_word_char(byte) else _SPACE for byte in range(256)
        )
        data = np.frombuffer(bytearray(data).translate(table), np.uint8)
        non_ascii = np.flatnonzero(data > 0x7F)
        code_points = to_code_points(data[non_ascii])
        if separators := [
            code
            for code in pc.unique(pa.array(code_points)).to_pylist()
            if not is_word_char(code)
        ]:
            char_indices = np.cumsum(data[non_ascii] >= 0xC0) - 1
            data[non_ascii[np.isin(code_points, separators)[char_indices]]] = _SPACE
        return cls.between_spaces(from_utf8(data, offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by vocabulary id, over the words of each text."""
        return np.bincount(self.owners, values[self.ids], len(self.counts))

    def lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds, self.vocabulary.take(self.ids))


def extract_words(
    text: Column | str = "text", categories: str = LETTERS_AND_DIGITS
) -> Column:
    """Tokenize a text column with :meth:`Words.of`, so Spark aggregations and in-task lookups use the same words."""
    return map_texts(
        lambda texts: Words.of(texts, categories).lists(), "array<string>", text
    )
