"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Card numbers, IBANs, social security numbers, phone numbers, IP addresses and dates are validated
and then mapped to another valid value by a keyed Feistel permutation. Email addresses and secrets
are permuted letter for letter and digit for digit. The mapping is deterministic across documents
and one-to-one, and it needs no lookup table or shuffle.

This is not anonymization: anyone with the key can reverse it, and value frequencies are preserved.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from textgate.errors import InputError
from textgate.llm.arrays import make_struct_array
from textgate.llm.columns import (
    WorkerSingleton,
    map_texts,
    sanitized_text,
    with_struct_fields,
)
from textgate.llm.feistel import FeistelPermuter
from textgate.llm.personal_formats import PiiFormat, build_pii_formats

MIN_KEY_BYTES = 16
# Every supported PII value contains a match for this pattern, and no value spans multiple lines.
PII_PREFILTER_PATTERN = "[0-9@]|AKIA|ASIA"
SPAN_FIELDS = ("start", "length", "new_start", "new_length")


def with_pseudonyms(
    documents: DataFrame,
    key: bytes,
    text: str = "text",
    formats: Sequence[PiiFormat] = build_pii_formats(),
    undo: bool = False,
) -> DataFrame:
    """Add `pseudonymized` (the rewritten text) and `findings` (the replaced spans) columns.

    Each finding has a `kind`, the `start` and `length` of the original value, and the `new_start`
    and `new_length` of its pseudonym, in code points with 0-based offsets. The spans differ only
    when a month name changes length. Text without findings is unchanged; null text becomes empty.

    Args:
        documents: The input DataFrame.
        key: The secret key that determines the pseudonyms. It never appears in a query plan.
        text: The name of the text column.
        formats: The PII formats to detect.
        undo: Restore the original values from pseudonyms generated with this key.
    """
    if len(key) < MIN_KEY_BYTES:
        raise InputError(f"A pseudonym key needs at least {MIN_KEY_BYTES} bytes")
    pseudonymizer = WorkerSingleton(
        documents.sparkSession,
        lambda: Pseudonymizer(FeistelPermuter(key, undo), formats),
    )
    span_schema = ", ".join(f"{name}: long" for name in SPAN_FIELDS)
    rewritten = map_texts(
        sanitized_text(documents, text),
        lambda chunk: pseudonymizer.get().rewrite_all(chunk),
        f"pseudonymized string, findings array<struct<kind: string, {span_schema}>>",
    )
    return with_struct_fields(documents, rewritten)


class Pseudonymizer:
    """Detects PII in the given formats and replaces it with pseudonyms."""

    def __init__(self, permuter: FeistelPermuter, formats: Sequence[PiiFormat]) -> None:
        self._permuter = permuter
        self._kinds = [(re.compile(fmt.pattern, re.ASCII), fmt) for fmt in formats]
        self._any = re.compile(
            "|".join(fmt.pattern for fmt in formats) or "(?!)", re.ASCII
        )
        self._hint = re.compile(PII_PREFILTER_PATTERN)

    def rewrite_all(self, texts: pa.Array) -> pa.StructArray:
        """Compute the `with_pseudonyms` columns for a batch of texts.

        Only texts that match the prefilter are converted to Python strings.
        """
        candidate_mask = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
        results = [
            self.rewrite(text) for text in texts.filter(candidate_mask).to_pylist()
        ]
        rewritten = pa.array([text for text, _ in results], pa.string())
        finding_type = pa.struct(
            {"kind": pa.string()} | dict.fromkeys(SPAN_FIELDS, pa.int64())
        )
        findings = pa.array(
            [[], *(spans for _, spans in results)], pa.list_(finding_type)
        )
        is_candidate = candidate_mask.to_numpy(zero_copy_only=False)
        return make_struct_array(
            pseudonymized=pc.replace_with_mask(texts, candidate_mask, rewritten),
            findings=findings.take(np.cumsum(is_candidate) * is_candidate),
        )

    def rewrite(self, text: str) -> tuple[str, list[tuple]]:
        """Return the pseudonymized text and the kind and `SPAN_FIELDS` of each finding."""
        parts, findings, cursor, shift = [], [], 0, 0
        for line_start, line_end in self._hinted_lines(text):
            for kind, (start, end), pseudonym in self._values(
                text, line_start, line_end
            ):
                parts += [text[cursor:start], pseudonym]
                findings.append(
                    (kind, start, end - start, start + shift, len(pseudonym))
                )
                cursor = end
                shift = shift + len(pseudonym) - (end - start)
        return "".join(parts) + text[cursor:], findings

    def _hinted_lines(self, text: str) -> Iterator[tuple[int, int]]:
        end = 0
        while match := self._hint.search(text, end):
            end = text.find("\n", match.end())
            end = len(text) if end < 0 else end
            yield text.rfind("\n", 0, match.start()) + 1, end

    def _values(
        self, text: str, position: int, end: int
    ) -> Iterator[tuple[str, tuple, str]]:
        """Yield each value's kind, span and pseudonym, using the first format that validates it."""
        while candidate := self._any.search(text, position, end):
            position = candidate.start() + 1
            for pattern, fmt in self._kinds:
                match = pattern.match(text, candidate.start(), end)
                if match and (pseudonym := fmt.disguise(match[1], self._permuter)):
                    yield fmt.kind, match.span(1), pseudonym
                    position = match.end()
                    break
