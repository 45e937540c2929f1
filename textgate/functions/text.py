"""Column expressions for free text: whitespace handling, tokenization and hashing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sha2,
    sort_array,
    split,
    unhex,
)

from textgate.kernels.vectors import GRAM_SIZES

# With (?U), \s matches Unicode whitespace, including non-breaking spaces.
WHITESPACE_PATTERN = r"(?U)\s+"
NON_WHITESPACE_PATTERN = r"(?U)\S"
# A model term is a run of two or more letters, digits or underscores.
MODEL_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# A whole-word match must not be adjacent to a letter, combining mark, digit or underscore.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}_"


def has_content(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; false for null text."""
    return coalesce(rlike(text, lit(NON_WHITESPACE_PATTERN)), lit(False))


def char_count(text: Column | str) -> Column:
    """Return the text length in code points."""
    return length(text).cast("long")


def words(text: Column | str) -> Column:
    """Lowercase the text and split on whitespace, preserving punctuation and accents."""
    return array_remove(split(lower(text), WHITESPACE_PATTERN), "")


def canonical_text(text: Column | str) -> Column:
    """Join the sorted words with single spaces. Equal results imply equal character n-grams."""
    return array_join(sort_array(words(text)), " ")


def char_grams(text: Column | str) -> Column:
    """Extract character 3- to 5-grams from lowercased words padded with one space on each side."""
    padded = concat(
        lit(" "), regexp_replace(lower(text), WHITESPACE_PATTERN, " "), lit(" ")
    )
    patterns = (f"(?s)(?=(.[^ ]{{{size - 2}}}.))." for size in GRAM_SIZES)
    return concat(
        *(regexp_extract_all(padded, lit(pattern), 1) for pattern in patterns)
    )


def model_terms(text: Column | str) -> Column:
    """Tokenize the text into the classifier's lowercase terms; empty for null text."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(MODEL_TERM_PATTERN), 0)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest used in place of the text in shuffles and joins."""
    return unhex(sha2(text, 256))


def contains_word(text: Column | str, word: str) -> Column:
    """Check for a case-insensitive whole-word match; null for null text."""
    return rlike(text, lit(_whole_word_pattern(word)))


def mask_words(text: Column | str, masked_words: Sequence[str]) -> Column:
    """Replace each case-insensitive whole-word match with a space."""
    return regexp_replace(
        text, "|".join(_whole_word_pattern(word) for word in masked_words), " "
    )


def _whole_word_pattern(word: str) -> str:
    """Build a regex that checks word boundaries only after the word matches, which is faster.

    Java lookbehind counts UTF-16 code units, so `{1,2}` is needed to match a surrogate pair.
    """
    pattern = "".join(_case_insensitive_pattern(char) for char in word)
    return f"{pattern}(?<![{WORD_CHARACTERS}]{{1,2}}{pattern})(?![{WORD_CHARACTERS}])"


def _case_insensitive_pattern(char: str) -> str:
    forms = sorted(
        form for form in {char, char.lower(), char.upper()} if len(form) == 1
    )
    return f"[{re.escape(''.join(forms))}]"
