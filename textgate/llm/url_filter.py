"""URL allowlists and blocklists, matched by a single bit-parallel wildcard automaton.

Each rule is converted to a glob over the canonical form `.host#path`, and each glob is compiled to
a chain of states. All chains are packed into one bit vector of 64-bit words, which the Shift-And
algorithm (Baeza-Yates and Gonnet, 1992) updates for each byte of a URL:

    active = ((active << 1) & advances[byte]) | (active & stays[byte])

The cost depends on the total length of the rules; wildcards never cause backtracking.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, regexp_replace, translate

from textgate.llm.arrays import make_struct_array, unpack_binary
from textgate.llm.columns import (
    WorkerSingleton,
    map_texts,
    sanitized_text,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"
# This character cannot appear in a host or a path, so it is a safe separator.
HOST_PATH_SEPARATOR = "#"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
CREDENTIALS_PORT_OR_FINAL_DOT = r"(?s)^.*@|\.?(?::[0-9]*)?\z"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Each state needs 64 bytes of masks, so this keeps the automaton under 64 MB per worker.
MAX_STATES = 1 << 20
# URLs are matched in blocks whose state vectors total this many 64-bit words.
BLOCK_WORDS = 1 << 16

_BYTES = np.arange(256)
NO_BYTE = _BYTES[:0]
ANY_BYTE = _BYTES[_BYTES != ord(HOST_PATH_SEPARATOR)]
UTF8_CONTINUATION_BYTES = _BYTES[0x80:0xC0]
UTF8_LEADING_BYTES = np.setdiff1d(ANY_BYTE, UTF8_CONTINUATION_BYTES)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`.

    In both `host` and `path`, `*` matches any sequence of characters and `?` matches exactly one.
    The longest matching rule takes precedence, and block rules win ties. A `fallback` rule applies
    only if no regular rule matches.
    """

    verdict: str
    host: str
    path: str = ""
    fallback: bool = False

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or HOST_PATH_SEPARATOR in self.name
        ):
            raise ValueError(
                f"A rule must {ALLOW} or {BLOCK} a host, and hold no {HOST_PATH_SEPARATOR}"
            )

    @property
    def name(self) -> str:
        """The identifier reported in the `rule` output column."""
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The glob pattern to match against canonical URLs."""
        return f"*.{self.host.translate(ASCII_LOWER)}{HOST_PATH_SEPARATOR}{self.path}*"

    def precedence(self) -> tuple:
        """Return a sort key that puts higher-precedence rules first."""
        return self.fallback, -len(self.name), self.verdict != BLOCK, self.name


def with_url_verdicts(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    url_col: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = True,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` (or null) and its `verdict` (or `default`).

    The host follows the first `://` and is ASCII-lowercased. The path runs from the end of the host
    to the first `?` or `#`. Both are empty if the URL is null or has no `://`. With `bare_hosts`,
    credentials, the port and a trailing dot are stripped from the host so that they cannot be used
    to bypass a rule.
    """
    sorted_rules = sorted(set(rules), key=UrlRule.precedence)
    if sum(len(rule.glob.encode()) for rule in sorted_rules) > MAX_STATES:
        raise ValueError(f"The rules may have at most {MAX_STATES} bytes together")
    matcher = WorkerSingleton(
        pages.sparkSession, lambda: _RuleMatcher(sorted_rules, default)
    )
    parsed_df = pages.withColumns(
        _parse_host_and_path(sanitized_text(pages, url_col), bare_hosts)
    )
    canonical_url = concat(lit("."), "host", lit(HOST_PATH_SEPARATOR), "path")
    verdicts = map_texts(
        canonical_url, lambda urls: matcher.get()(urls), "rule string, verdict string"
    )
    return with_struct_fields(parsed_df, verdicts)


def _parse_host_and_path(url: Column, bare_hosts: bool) -> dict[str, Column]:
    host, path = (regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    if bare_hosts:
        host = regexp_replace(host, CREDENTIALS_PORT_OR_FINAL_DOT, "")
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


class GlobAutomaton:
    """Matches texts against many globs at once. Wildcards never match `HOST_PATH_SEPARATOR`."""

    def __init__(self, globs: list[str]) -> None:
        states = [state for glob in globs for state in _compile_glob_states(glob)]
        self._words = len(states) // 64 + 1
        self._advances, self._stays = np.zeros((2, 256, self._words), np.uint64)
        for state_id, (entry_bytes, loop_bytes) in enumerate(states):
            self._advances[entry_bytes, state_id // 64] |= 1 << state_id % 64
            self._stays[loop_bytes, state_id // 64] |= 1 << state_id % 64
        # Initial states have no entry bytes, so a shift cannot carry a bit over from the previous glob.
        is_initial = np.array(
            [len(entry_bytes) == 0 for entry_bytes, _ in states], bool
        )
        self._initial, self._accepting = self._vector(is_initial), self._vector(
            np.roll(is_initial, -1)
        )
        self._first_states = np.flatnonzero(is_initial)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        content, bounds = unpack_binary(texts)
        longest_first = np.argsort(-np.diff(bounds))
        matches = np.empty(len(texts), np.int64)
        rows_per_block = max(1, BLOCK_WORDS // self._words)
        for start in range(0, len(texts), rows_per_block):
            rows = longest_first[start : start + rows_per_block]
            matches[rows] = self._first_accepted(
                self._run(content, bounds[rows], bounds[rows + 1])
            )
        return matches

    def _run(
        self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the final state vector for each text. Texts must be sorted longest first."""
        states = np.tile(self._initial, (len(starts), 1))
        unfinished_counts = np.searchsorted(
            starts - ends, -np.arange(ends[0] - starts[0])
        )
        for position, count in enumerate(unfinished_counts):
            active = states[:count]
            byte = content[starts[:count] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._stays[byte]
            active |= shifted & self._advances[byte]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._accepting
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        lowest_state = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits, np.searchsorted(self._first_states, lowest_state, "right") - 1, -1
        )

    def _vector(self, flags: np.ndarray) -> np.ndarray:
        padded = np.pad(flags, (0, 64 * self._words - len(flags)))
        return np.packbits(padded, bitorder="little").view("<u8")


def _compile_glob_states(glob: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compile a glob to a chain of states, each a pair of (entry bytes, self-loop bytes)."""
    states = [(NO_BYTE, NO_BYTE)]
    for byte in glob.encode():
        if byte == ord("*"):
            states[-1] = (states[-1][0], ANY_BYTE)
        elif byte == ord("?"):
            states.append((UTF8_LEADING_BYTES, UTF8_CONTINUATION_BYTES))
        else:
            states.append((_BYTES[byte : byte + 1], NO_BYTE))
    return states


class _RuleMatcher:
    """Maps canonical URLs to a rule and verdict. Rules must be sorted by precedence."""

    def __init__(self, sorted_rules: list[UrlRule], default: str) -> None:
        self._automaton = GlobAutomaton([rule.glob for rule in sorted_rules])
        self._outcomes = make_struct_array(
            rule=pa.array([None, *(rule.name for rule in sorted_rules)], pa.string()),
            verdict=pa.array([default, *(rule.verdict for rule in sorted_rules)]),
        )

    def __call__(self, urls: pa.Array) -> pa.StructArray:
        return self._outcomes.take(self._automaton.first_match(urls) + 1)
