"""Tokenization from a ``tokenizers`` file with a word-level cache, several times faster than encoding whole texts."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tricorne.llm.kernels.ragged import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    concat_list_groups,
    utf8_bytes,
)

_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 11


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_GAP = _byte_lookup_table(b" \n")
_IS_STOP = _byte_lookup_table(b",.;:!?")
_IS_LETTER = _byte_lookup_table(
    bytes(byte for byte in range(128) if chr(byte).isalpha())
)
# Every whitespace character starts with one of these bytes in UTF-8.
_MAY_START_SPACE = _byte_lookup_table(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer never merges across certain boundaries. Texts are split into words at those boundaries, and
    only cache misses are sent to the tokenizer. Other tokenizer types encode whole texts. With ``plain_specials``,
    special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_specials: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._goes_by_words = _uses_byte_level_pretokenizer(json.loads(tokenizer_json))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids and per-text offsets, appending ``end_id`` to each text if given."""
        if self._goes_by_words:
            data, offsets = utf8_bytes(texts)
            word_offsets = _find_word_boundaries(data, offsets)
            ids, offsets = concat_list_groups(
                self._recall(to_binary_array(data, word_offsets)),
                np.searchsorted(word_offsets, offsets),
            )
        else:
            ids, offsets = concat_list_groups(
                self._ask_about_texts(texts), np.arange(len(texts) + 1)
            )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        # Evict the newest cache entries, since the words seen first tend to be the most frequent.
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES
        ):
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        encoded = words.dictionary_encode()
        # Looking up cached words in the batch dictionary needs a much smaller hash table than the reverse.
        batch_codes = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(encoded.dictionary), -1, np.int32)
        cache_idx[batch_codes[batch_codes >= 0]] = np.flatnonzero(batch_codes >= 0)
        uncached_words = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._ask_about_words(uncached_words)])
        return self._ids.take(cache_idx[encoded.indices.to_numpy()])

    def _ask_about_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in batches, using token byte lengths to find where each word's ids end."""
        id_chunks = [np.empty(0, np.uint32)]
        for batch in _batch_texts(words):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        return to_list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), utf8_bytes(words)[1]
            ),
        )

    def _ask_about_texts(self, texts: pa.Array) -> pa.ListArray:
        id_chunks = [self._ids[:0]]
        for batch in _batch_texts(texts):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_chunks)


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    _, batch_starts = np.unique(
        utf8_bytes(texts)[1][:-1] // _BYTES_PER_CALL, return_index=True
    )
    strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    return (
        strings[start:stop] for start, stop in pairwise([*batch_starts, len(texts)])
    )


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Check whether a tokenizer splits its input with the standard byte-level regex before any other processing."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config["model"].get("type", "BPE") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n,.;:!?")
            for token in config.get("added_tokens", ())
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which the byte-level regex always splits.

    These are the text boundaries, the last space or newline before a word, and punctuation that follows a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    whitespace_idx = np.flatnonzero(_IS_GAP[data[:-1]])
    is_boundary[whitespace_idx[~_MAY_START_SPACE[data[whitespace_idx + 1]]]] = True
    before_punct_idx = np.flatnonzero(_IS_STOP[data[1:]])
    is_boundary[before_punct_idx[_IS_LETTER[data[before_punct_idx]]] + 1] = True
    return np.flatnonzero(is_boundary)
