"""Utilities for ragged arrays stored as flat values, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each sequence as one value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_list_groups(
    lists: pa.ListArray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists in each group delimited by ``group_offsets`` and return the values and offsets."""
    return (
        lists.flatten().to_numpy(),
        sizes_to_offsets(lists.value_lengths().to_numpy())[group_offsets],
    )


class DictionaryEncodedWords(NamedTuple):
    """Texts encoded as ``codes`` that index a dictionary of ``distinct`` words, so each word is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace."""
        return cls._from_lists(pc.ascii_split_whitespace(texts))

    def split_at(self, pattern: str) -> Self:
        """Split the words further at each match of the regular expression ``pattern``."""
        parts = self._from_lists(
            pc.ascii_split_whitespace(
                pc.replace_substring_regex(self.distinct, pattern, " ")
            )
        )
        return DictionaryEncodedWords(
            parts.distinct,
            *concat_list_groups(
                to_list_array(parts.codes, parts.bounds).take(self.codes), self.bounds
            )
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each code belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @classmethod
    def _from_lists(cls, lists: pa.ListArray) -> Self:
        encoded = lists.flatten().dictionary_encode()
        is_nonempty = pc.binary_length(encoded.dictionary).to_numpy() > 0
        codes = encoded.indices.to_numpy()
        keep_mask = is_nonempty[codes]
        code_mapping = np.cumsum(is_nonempty, dtype=np.int32) - 1
        offsets = sizes_to_offsets(keep_mask)[
            sizes_to_offsets(lists.value_lengths().to_numpy())
        ]
        return cls(
            encoded.dictionary.filter(is_nonempty),
            code_mapping[codes[keep_mask]],
            offsets,
        )
