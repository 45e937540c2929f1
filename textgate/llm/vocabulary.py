"""Load byte-level BPE vocabularies from the JSON files of the `tokenizers` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from textgate.errors import InputError
from textgate.llm.arrays import HashTable

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# The vocabulary is broadcast, so the tokenizer file size is capped.
MAX_FILE_BYTES = 64 << 20

# The two supported preprocessing pipelines, as they appear in a tokenizer file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
BYTE_LEVEL_PIPELINE = {
    "normalizer": None,
    "pre_tokenizer": _BYTE_LEVEL | {"use_regex": True},
}
WORDS_ONLY_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
}
UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The tokens and merge rules of a BPE tokenizer.

    Attributes:
        words_only: Whether preprocessing lowercases the text and drops whitespace.
        inner_ids: The token id of each byte in a non-final position of a pre-token.
        final_ids: The token id of each byte at the end of a pre-token.
        merge_ranks: The rank of each mergeable pair of token ids, keyed by `pair_key`.
        merged_ids: The token id produced by each merge, indexed by rank.
        token_bytes: The decoded bytes of each token, indexed by id.
        special_ids: The id of each special token, which is never split wherever it appears.
    """

    words_only: bool
    inner_ids: np.ndarray
    final_ids: np.ndarray
    merge_ranks: dict[int, int]
    merged_ids: np.ndarray
    token_bytes: list[bytes]
    special_ids: dict[str, int]

    def rank_table(self) -> HashTable:
        """Return `merge_ranks` as a hash table for vectorized lookups."""
        keys = np.fromiter(self.merge_ranks, np.uint64)
        return HashTable.of(keys, np.fromiter(self.merge_ranks.values(), np.int32))


def pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two token ids into one integer key. Works element-wise on 64-bit arrays."""
    return left << 32 | right


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file, resolving a relative name against `folder` (default `$TOKENIZER_DIR`).

    Raises:
        InputError: The file is missing or too large to broadcast.
    """
    path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, "."), name)
    if not path.is_file():
        raise InputError(
            f"Tokenizer not found: {path}; give its folder or set {TOKENIZER_DIR_ENV_VAR}"
        )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise InputError(f"A tokenizer file may have at most {MAX_FILE_BYTES} bytes")
    return path.read_bytes()


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a vocabulary from the file resolved by `read_tokenizer_file`.

    Raises:
        InputError: The file cannot be read, or it describes an unsupported tokenizer whose token
            ids could not be reproduced exactly.
    """
    content = read_tokenizer_file(name, folder)
    if Path(name).suffix != ".json":
        raise InputError(f"{name} is not a JSON file of the tokenizers library")
    config = json.loads(content)
    pipeline = {step: config.get(step) for step in BYTE_LEVEL_PIPELINE}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        pipeline not in (BYTE_LEVEL_PIPELINE, WORDS_ONLY_PIPELINE)
        or model["type"] != "BPE"
        or any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in added_tokens
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise InputError(f"{name} is not a supported kind of byte-level BPE")

    token_to_id = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    return Vocabulary(
        words_only=pipeline == WORDS_ONLY_PIPELINE,
        inner_ids=np.array(
            [token_to_id[symbol] for symbol in _byte_symbols()], np.int32
        ),
        final_ids=np.array(
            [token_to_id[symbol + word_suffix] for symbol in _byte_symbols()], np.int32
        ),
        merge_ranks={
            pair_key(token_to_id[a], token_to_id[b]): rank
            for rank, (a, b) in enumerate(merges)
        },
        merged_ids=np.array([token_to_id[a + b] for a, b in merges], np.int32),
        token_bytes=_token_bytes(token_to_id, special_ids, word_suffix),
        special_ids=special_ids,
    )


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode mapping used in tokenizer files.

    Visible characters map to themselves; other bytes map to code points from U+0100 upwards.
    """
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _token_bytes(
    token_to_id: dict[str, int], special_ids: dict[str, int], word_suffix: str
) -> list[bytes]:
    byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(_byte_symbols())}
    id_to_bytes = {
        token_id: content.encode() for content, token_id in special_ids.items()
    }
    for token, token_id in token_to_id.items():
        if token_id not in id_to_bytes:
            stem = token.removesuffix(word_suffix)
            id_to_bytes[token_id] = stem.translate(byte_decoder).encode(
                "latin-1"
            ) + b" " * (stem != token)
    return [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
