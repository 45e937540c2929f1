"""Align two tokenizations of the same bytes.

Between consecutive token boundaries from either tokenizer, exactly one A token overlaps one B token.
Every boundary therefore ends one link, and a boundary shared by both tokenizers also ends a group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from textgate.llm.alignment.sides import TokenizerAdapter, TokenizedChunk, encode_both
from textgate.llm.arrays import sizes_to_bounds, pack_binary, unpack_binary

ENDS_A, ENDS_B = 1, 2
# Indices into `SEPARATORS`: between one tokenizer's ids, after a group's A ids, after its B ids, end of text.
INSIDE, AFTER_A, AFTER_B, AFTER_TEXT = range(4)
SEPARATORS = (",", "|", ";", "")


class AlignedChunk(NamedTuple):
    """The alignment of a chunk of texts.

    Attributes:
        a_ids, b_ids: The A and B token ids of every link, concatenated across texts.
        figures: Per-text `n_a`, `n_b`, `n_groups`, `n_links` and serialized `groups`.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    figures: dict[str, np.ndarray | pa.Array]


class Aligner:
    """Aligns the output of two tokenizers on a worker."""

    def __init__(self, a: TokenizerAdapter, b: TokenizerAdapter) -> None:
        self._sides = a, b
        self.id_count = max(len(a.token_bytes), len(b.token_bytes))
        id_strings = (
            f"{token_id}{separator}"
            for token_id in range(self.id_count)
            for separator in SEPARATORS
        )
        self._written = pa.array(id_strings, pa.large_string())

    def align(self, texts: pa.Array) -> AlignedChunk:
        """Compute the links and groups of non-null texts."""
        a, b = encode_both(texts, *self._sides)
        a_offsets = sizes_to_bounds(a.sizes)
        b_offsets = sizes_to_bounds(b.sizes)
        end_flags = np.zeros(a_offsets[-1] + 1, np.uint8)
        end_flags[a_offsets[1:]] = ENDS_A
        end_flags[b_offsets[1:]] |= ENDS_B
        link_ends = np.flatnonzero(end_flags > 0)
        group_ends = np.flatnonzero(end_flags == ENDS_A | ENDS_B)
        link_flags = end_flags[link_ends]
        text_offsets = a_offsets[a.bounds]

        def count_per_text(ends: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(ends, text_offsets, "right"))

        def get_link_ids(ids: np.ndarray, end_flag: int) -> np.ndarray:
            return ids[sizes_to_bounds(link_flags & end_flag > 0)[:-1]]

        a_ends_group, b_ends_group = (
            end_flags[offsets[1:]] == ENDS_A | ENDS_B
            for offsets in (a_offsets, b_offsets)
        )
        stats = {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": count_per_text(group_ends),
            "n_links": count_per_text(link_ends),
            "groups": self._write(a, b, a_ends_group, b_ends_group),
        }
        return AlignedChunk(
            get_link_ids(a.ids, ENDS_A), get_link_ids(b.ids, ENDS_B), stats
        )

    def _write(
        self,
        a: TokenizedChunk,
        b: TokenizedChunk,
        a_ends_group: np.ndarray,
        b_ends_group: np.ndarray,
    ) -> pa.Array:
        """Serialize each text as `a1,a2|b1;a3|b2,b3`, given masks of the tokens that end a group."""
        a_group_bounds = np.append(0, np.flatnonzero(a_ends_group) + 1)
        b_group_bounds = np.append(0, np.flatnonzero(b_ends_group) + 1)
        a_positions = np.arange(len(a.ids)) + np.repeat(
            b_group_bounds[:-1], np.diff(a_group_bounds)
        )
        b_positions = np.arange(len(b.ids)) + np.repeat(
            a_group_bounds[1:], np.diff(b_group_bounds)
        )
        codes = np.empty(len(a.ids) + len(b.ids), np.int32)
        bounds = a.bounds + b.bounds
        codes[a_positions] = a.ids * len(SEPARATORS) + np.where(
            a_ends_group, AFTER_A, INSIDE
        )
        codes[b_positions] = b.ids * len(SEPARATORS) + np.where(
            b_ends_group, AFTER_B, INSIDE
        )
        codes[np.unique(bounds)[1:] - 1] += AFTER_TEXT - AFTER_B
        content, code_bounds = unpack_binary(self._written.take(codes))
        return pack_binary(content, code_bounds[bounds]).view(pa.string())
