"""Tokenizer adapters for alignment, whose tokens concatenate to the text with a leading space."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from textgate.llm.arrays import (
    sizes_to_bounds,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from textgate.llm.bpe import Encoder
from textgate.llm.vocabulary import Vocabulary, load_vocabulary, read_tokenizer_file

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Per-worker cache limits: the number of words, and the maximum size in bytes of a cached word.
CACHED_WORDS, CACHED_WORD_BYTES = 1 << 18, 64


class TokenizerAdapter(NamedTuple):
    """A worker-side tokenizer: an encode function for space-prefixed texts and each id's bytes."""

    encode: Callable[[pa.Array], pa.ListArray]
    token_bytes: pa.Array


def load_tokenizer_adapter(
    name: str, directory: str | None = None
) -> Callable[[], TokenizerAdapter]:
    """Load a byte-level BPE `.json` or a SentencePiece `.model`; see `read_tokenizer_file`.

    Returns:
        A factory that builds the adapter on a worker. Both types treat special tokens as plain text.
    """
    if name.endswith(".model"):
        return partial(
            _build_sentencepiece_adapter, read_tokenizer_file(name, directory)
        )
    return partial(
        _build_bpe_adapter, replace(load_vocabulary(name, directory), special_ids={})
    )


def _build_bpe_adapter(vocabulary: Vocabulary) -> TokenizerAdapter:
    return TokenizerAdapter(
        Encoder(vocabulary).encode, pa.array(vocabulary.token_bytes, pa.large_binary())
    )


def _build_sentencepiece_adapter(model: bytes) -> TokenizerAdapter:
    encoder = CachedSentencePieceEncoder(model)
    return TokenizerAdapter(
        encoder.encode, pa.array(encoder.token_bytes, pa.large_binary())
    )


class CachedSentencePieceEncoder:
    """A SentencePiece encoder that encodes word by word and caches the results.

    This is equivalent to encoding the whole text as long as no piece spans a word and the space
    after it. Models with such pieces fall back to encoding whole texts.
    """

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.token_bytes = [
            self._spelling(token_id) for token_id in range(len(self._model))
        ]
        self._by_word = not any(
            re.search(b"[^ ] ", token) for token in self.token_bytes
        )
        self._remembered = lru_cache(CACHED_WORDS)(self._pieces)

    def encode(self, prefixed_texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Its leading space represents the model's dummy prefix."""
        content, bounds = unpack_binary(prefixed_texts)
        word_bounds = self._word_bounds(content, bounds) if self._by_word else bounds
        words = pack_binary(content, word_bounds).dictionary_encode()
        encoded_words = [
            (
                self._remembered(word)
                if len(word) <= CACHED_WORD_BYTES
                else self._pieces(word)
            )
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        flat_ids = np.frombuffer(b"".join(encoded_words), np.int32)
        starts = sizes_to_bounds(list(map(len, encoded_words))) // flat_ids.itemsize
        word_indices = words.indices.to_numpy()
        counts = np.diff(starts)[word_indices]
        offsets = sizes_to_bounds(counts)[np.searchsorted(word_bounds, bounds)]
        return pa.ListArray.from_arrays(
            offsets, flat_ids[concat_ranges(starts[word_indices], counts)]
        )

    def _pieces(self, prefixed_text: bytes) -> bytes:
        return np.array(
            self._model.encode(prefixed_text[1:].decode()), np.int32
        ).tobytes()

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    @staticmethod
    def _word_bounds(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return word bounds, including leading spaces. A text's final space never starts a word."""
        is_space = content == ord(" ")
        is_word_start = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])
        is_word_start[bounds[1:] - 1] = False
        is_word_start[bounds] = True
        return np.flatnonzero(is_word_start)


class TokenizedChunk(NamedTuple):
    """The flattened tokens of a chunk of texts: ids, sizes in bytes, and per-text bounds."""

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def only(self, text_mask: np.ndarray) -> TokenizedChunk:
        """Drop the tokens of texts where `text_mask` is false, leaving those texts as empty entries."""
        if text_mask.all():
            return self
        counts = np.diff(self.bounds)
        token_mask = np.repeat(text_mask, counts)
        return TokenizedChunk(
            self.ids[token_mask],
            self.sizes[token_mask],
            sizes_to_bounds(counts * text_mask),
        )


def encode_both(
    texts: pa.Array, a: TokenizerAdapter, b: TokenizerAdapter
) -> tuple[TokenizedChunk, TokenizedChunk]:
    """Encode with both tokenizers. Texts that are empty or fail either round trip get no tokens."""
    prefixed_texts = pc.binary_join_element_wise(" ", texts, "")
    is_valid = pc.binary_length(texts).to_numpy() > 0
    encodings = []
    for tokenizer in (a, b):
        encoded = tokenizer.encode(prefixed_texts)
        ids = encoded.values.to_numpy()
        bounds = encoded.offsets.to_numpy().astype(np.int64)
        content, token_bounds = unpack_binary(tokenizer.token_bytes.take(ids))
        decoded = pack_binary(content, token_bounds[bounds])
        is_valid &= pc.equal(decoded, prefixed_texts.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )
        encodings.append(TokenizedChunk(ids, np.diff(token_bounds), bounds))
    return encodings[0].only(is_valid), encodings[1].only(is_valid)
