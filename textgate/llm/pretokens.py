"""Split a chunk of texts into pre-tokens, the spans that BPE never merges across.

Standard pre-tokenizer regexes split where the character class changes. Finding those boundaries
with vectorized array operations is about 20x faster than the regex and gives the same spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from textgate.llm.arrays import (
    LOW_BYTE_MASKS,
    sizes_to_bounds,
    byte_windows,
    hash_spans,
    is_run_start,
    unpack_binary,
)
from textgate.llm.vocabulary import Vocabulary

UNSEEN, LETTER, NUMBER, SPACE, OTHER = range(5)
KIND_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
# English contraction suffixes that form their own pre-tokens.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Outside Latin letters and common punctuation, NFC and lowercasing depend on the Unicode version.
NON_LATIN_PATTERN = r"[^\x00-\x{012F}\x{0131}-\x{017F}\x{2010}-\x{2027}]"


@dataclass(frozen=True)
class PreTokens:
    """The pre-tokens of a chunk of texts, and the special tokens between them.

    Attributes:
        content: Normalized bytes of the texts.
        starts: Start offset of each pre-token in `content`.
        ends: End offset of each pre-token in `content`.
        keys: 64-bit hash of each pre-token's bytes.
        bounds: Offsets delimiting each text's pre-tokens.
        special_ids: Special token IDs, in order of occurrence.
        special_places: Number of pre-tokens before each special token.
        special_bounds: Offsets delimiting each text's special tokens.
    """

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray
    special_ids: np.ndarray
    special_places: np.ndarray
    special_bounds: np.ndarray


class PreTokenizer:
    """Splits texts into the same pre-tokens as the vocabulary's tokenizer."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._words_only = vocabulary.words_only
        self._special_ids = vocabulary.special_ids
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = "|".join(map(re.escape, longest_first))
        self._kinds = np.full(0x110000, UNSEEN, np.uint8)
        self._byte_kinds = self._kinds_of(np.arange(256)).tobytes()

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens. The texts must not be null."""
        segments, special_ids, special_bounds = self._around_specials(texts)
        content, bounds = unpack_binary(
            _normalize(segments) if self._words_only else segments
        )
        starts, ends = self._spans(content, bounds)
        segment_bounds = np.searchsorted(starts, bounds)
        first_segments = special_bounds + np.arange(len(texts) + 1)
        return PreTokens(
            content=content,
            starts=starts,
            ends=ends,
            keys=hash_spans(content, starts, ends),
            bounds=segment_bounds[first_segments],
            special_ids=special_ids,
            special_places=np.delete(segment_bounds, first_segments),
            special_bounds=special_bounds,
        )

    def _around_specials(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split on special tokens, returning the segments, token IDs and per-text ID offsets."""
        if (
            not self._special
            or not pc.match_substring_regex(texts, self._special).true_count
        ):
            return texts, np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        split_texts = [
            re.split(f"({self._special})", text) for text in texts.to_pylist()
        ]
        segments = pa.array(
            [segment for parts in split_texts for segment in parts[::2]], pa.string()
        )
        ids = [
            self._special_ids[token] for parts in split_texts for token in parts[1::2]
        ]
        return (
            segments,
            np.array(ids, np.int32),
            sizes_to_bounds([len(parts) // 2 for parts in split_texts]),
        )

    def _spans(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        char_classes = self._kind_of_each_byte(content)
        split_mask = np.append(is_run_start(char_classes), True)
        if self._words_only:
            split_mask[:-1] |= (char_classes == NUMBER) & ~_is_utf8_continuation(
                content
            )
        else:
            _split_trailing_whitespace(split_mask, content, char_classes, bounds)
        split_mask[bounds] = True
        _split_contractions(split_mask, content, bounds)
        offsets = np.flatnonzero(split_mask)
        if not self._words_only:
            return offsets[:-1], offsets[1:]
        word_idx = np.flatnonzero(char_classes[offsets[:-1]] != SPACE)
        return offsets[word_idx], offsets[word_idx + 1]

    def _kind_of_each_byte(self, content: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(content).translate(self._byte_kinds), np.uint8
        )
        multibyte_idx = np.flatnonzero(content >= 0x80)
        code_points = np.frombuffer(
            content[multibyte_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[multibyte_idx] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point, caching the results.

        Cache misses use the tokenizer's own regex engine, so that the Unicode tables match.
        """
        uncached = np.unique(code_points[self._kinds[code_points] == UNSEEN]).tolist()
        if uncached:
            self._kinds[uncached] = OTHER
            for char_class, pattern in KIND_PATTERNS.items():
                remove_matches = tokenizers.normalizers.Replace(
                    tokenizers.Regex(pattern), ""
                ).normalize_str
                self._kinds[
                    [
                        code_point
                        for code_point in uncached
                        if not remove_matches(chr(code_point))
                    ]
                ] = char_class
        return self._kinds[code_points]


def _normalize(texts: pa.Array) -> pa.Array:
    """Apply NFC and lowercasing. Non-Latin texts fall back to the tokenizer's slower normalizer."""
    normalizers = tokenizers.normalizers
    normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    has_non_latin = pc.match_substring_regex(texts, NON_LATIN_PATTERN)
    normalized = [
        normalizer.normalize_str(text)
        for text in texts.filter(has_non_latin).to_pylist()
    ]
    return pc.replace_with_mask(
        pc.utf8_lower(texts), has_non_latin, pa.array(normalized, pa.string())
    )


def _is_utf8_continuation(content: np.ndarray) -> np.ndarray:
    return content & 0xC0 == 0x80


def _split_trailing_whitespace(
    split_mask: np.ndarray,
    content: np.ndarray,
    char_classes: np.ndarray,
    bounds: np.ndarray,
) -> None:
    """Split off the last character of each whitespace run that is followed by other text.

    If that character is an ASCII space, it joins the next pre-token. Updates `split_mask` in place.
    """
    split_mask[bounds] = False
    is_last_whitespace = (char_classes == SPACE) & split_mask[1:]
    split_mask[1:] &= ~(is_last_whitespace & (content == ord(" ")))
    split_mask[:-1] |= is_last_whitespace & (content < 0x80)
    multibyte_idx = np.flatnonzero(is_last_whitespace & (content >= 0x80)) - 1
    split_mask[multibyte_idx - _is_utf8_continuation(content[multibyte_idx])] = True


def _split_contractions(
    split_mask: np.ndarray, content: np.ndarray, bounds: np.ndarray
) -> None:
    """Make a contraction suffix its own pre-token when its apostrophe starts a pre-token."""
    apostrophe_idx = np.flatnonzero(split_mask[:-1] & (content == ord("'")))
    lookahead = byte_windows(content)[apostrophe_idx]
    remaining_bytes = (
        bounds[np.searchsorted(bounds, apostrophe_idx, "right")] - apostrophe_idx
    )
    for suffix in CONTRACTIONS:
        is_match = lookahead & LOW_BYTE_MASKS[len(suffix)] == int.from_bytes(
            suffix, "little"
        )
        match_starts = apostrophe_idx[is_match & (remaining_bytes >= len(suffix))]
        split_mask[match_starts + 1] = False
        split_mask[match_starts + len(suffix)] = True
