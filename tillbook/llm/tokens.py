"""Encode whole texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.batches import (
    array_from_buffers,
    lengths_to_offsets,
    chunk_texts,
    get_utf8_buffers,
)

# Binary columns store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PORTION_BYTES = 4 << 20
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 64
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file accessible to every executor, and the end-of-document token id.

    The tokenizer adds no special tokens, but any that appear in the text are encoded as their ids.
    """

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Create a vocabulary from a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def encode(
        self, documents: pa.RecordBatch
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id`` values, flattened token ids and offsets for each chunk of documents."""
        row_offset = 0
        for texts in chunk_texts(documents["text"], _PORTION_BYTES):
            id_lists = _load_encoder(self.path).encode(texts)
            offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
            ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], self.end_id)
            doc_ids = documents["doc_id"][row_offset : row_offset + len(texts)]
            yield doc_ids, ids.astype(ID_TYPE, copy=False), offsets + np.arange(
                len(offsets)
            )
            row_offset += len(texts)
        # The worker outlives this job, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()


class _TextEncoder:
    """Encoder that passes every text to the tokenizer, without caching."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self._ids(texts), pa.list_(pa.uint32()))

    def _ids(self, texts: pa.Array) -> Iterator[list[int]]:
        for chunk in chunk_texts(texts, 1 << 16):
            encoded = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encoded)


class _CachingWordEncoder(_TextEncoder):
    """Encoder for byte-level vocabularies that tokenizes only uncached words.

    These tokenizers always start a new token at a space followed by a visible character. Splitting
    there and concatenating each word's cached ids gives the same result as ``_TextEncoder``.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[list(_WIDE_SPACE_LEADS)] = False
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._begins_word[token.content.encode()[0]] = False
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._met_again = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_utf8_buffers(texts)
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = array_from_buffers(pa.string(), data, bounds).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids = self._word_ids.take(cache_indices[words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids.offsets.take(bounds.searchsorted(offsets)), ids.values
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_start[spaces] = self._begins_word[data[spaces + 1]]
        return is_start

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache the given distinct words and return their cache indices.

        When the cache is full, entries with no hits since the last eviction are evicted.
        """
        if len(self._words) > _REMEMBERED_WORDS:
            self._words = self._words.filter(self._met_again)
            self._word_ids = self._word_ids.filter(self._met_again)
            self._met_again = np.zeros(len(self._words), bool)
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        is_hit = input_indices >= 0
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[is_hit]] = np.flatnonzero(is_hit)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(new_words)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._met_again = np.concatenate(
            [self._met_again | is_hit, np.zeros(len(new_words), bool)]
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        data, offsets = get_utf8_buffers(words)
        joins_previous = self._word_starts(data)[offsets]
        joins_previous[:-1] &= np.diff(offsets) > 1
        joins_previous[::_WORDS_PER_CALL] = False
        phrases = array_from_buffers(pa.string(), data, offsets[~joins_previous])
        ids = np.fromiter(chain.from_iterable(self._ids(phrases)), np.uint32)
        token_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return pa.ListArray.from_arrays(pa.array(token_offsets, pa.int32()), ids)


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> _TextEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachingWordEncoder(tokenizer)
        if _splits_at_spaces(tokenizer)
        else _TextEncoder(tokenizer)
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )
