"""Tokenize Arrow batches of texts without creating a Python object per token."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Approximate chunk size, which bounds memory per task. A longer text is still processed whole.
_CHUNK_BYTES = 2 << 20
_LOWER_ASCII = bytes(range(256)).lower()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply `func` to batches of whole texts as an Arrow UDF, treating nulls as empty strings."""

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and run it twice.
    return process_batch.asNondeterministic()(
        make_valid_utf8(coalesce(text_col, lit("")))
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of bounded size, without splitting any text."""
    texts = texts.cast(pa.string())
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:stop] for start, stop in pairwise(offsets))


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches the pattern and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(strings: list[str]) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class JoinedTexts:
    """Newline-terminated texts in a single UTF-8 buffer, with their byte offsets in `borders`."""

    data: bytes
    borders: np.ndarray

    def count_bytes(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a `byte_class` table."""
        mask = np.frombuffer(self.data.translate(byte_table), np.uint8)
        return (
            np.add.reduceat(mask, self.borders[:-1], dtype=np.int32)
            - byte_table[ord("\n")]
        )


def join_texts(texts: pa.Array) -> JoinedTexts:
    """Concatenate texts into a single buffer. The input must not contain nulls."""
    lines = pc.binary_join_element_wise(texts, "", "\n")
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(lines).to_numpy())])
    return JoinedTexts(lines.buffers()[2].slice(0, offsets[-1]).to_pybytes(), offsets)


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order.

    Word `i` is `vocabulary[codes[i]]` and spans bytes `starts[i]:ends[i]` of `joined`.
    Text `t` contains the words `borders[t]:borders[t + 1]`.
    """

    joined: JoinedTexts
    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.borders)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.borders) - 1), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.borders]
        )


def split_words(
    texts: pa.Array, word_bytes: bytes, fold_case: bool = True
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of a `byte_class`, lowercasing A-Z if `fold_case` is set."""
    joined = join_texts(texts)
    is_word_byte = np.frombuffer(b"\0" + joined.data.translate(word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    separators = bytes(byte for byte in range(256) if not word_bytes[byte])
    word_data = joined.data.translate(_LOWER_ASCII if fold_case else None, separators)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(word_data)
    )
    encoded = words.dictionary_encode()
    text_offsets = np.searchsorted(starts, joined.borders)
    return TokenizedTexts(
        joined,
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        text_offsets,
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)
