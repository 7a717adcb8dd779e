"""String helpers for whitespace removal, case folding and substring matching."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LOOKAHEAD_LENGTH = 4


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    # The lookbehind ensures each whitespace run is tried once, so long runs match in linear time.
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|{_WHITESPACE_PATTERN}(?<!{_WHITESPACE_PATTERN}{{2}}){_WHITESPACE_PATTERN}*+\z",
        "",
    )


def remove_space(text: Column) -> Column:
    """Remove all Unicode whitespace from ``text``."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, "")


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_case(text: str) -> str:
    """Lowercase a Python string using the same rules as :func:`ascii_lower`."""
    return text.translate(_TO_LOWER)


def replace_substrings(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply each ``(old, new)`` substring replacement in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def equals_any(text: Column, choices: Sequence[str]) -> Column:
    """Return whether ``text`` is in ``choices``, ignoring ASCII case and surrounding whitespace.

    Null input returns false.
    """
    if not choices:
        return F.lit(False)
    pattern = rf"\A{_WHITESPACE_PATTERN}*+(?i:{'|'.join(map(re.escape, choices))}){_WHITESPACE_PATTERN}*+\z"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def contains_any(
    text: Column, substrings: Sequence[str], word_suffixes: Sequence[str] = ()
) -> Column:
    """Return whether ``text`` contains any of the literal ``substrings``, ignoring ASCII case.

    ``word_suffixes`` match only when not followed by a letter, digit or underscore. Null input
    returns false.
    """
    if not substrings and not word_suffixes:
        return F.lit(False)
    alternatives = [re.escape(substring) for substring in substrings]
    alternatives += [
        re.escape(suffix) + r"(?![\p{L}\p{N}_])" for suffix in word_suffixes
    ]
    pattern = f"(?i){_build_prefix_lookahead([*substrings, *word_suffixes])}(?:{'|'.join(alternatives)})"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def _build_prefix_lookahead(substrings: Sequence[str]) -> str:
    """Build a lookahead on the first few characters to reject most positions early.

    Without it, Java tries every alternative at every position, which is about five times slower.
    """
    prefix_length = min(_LOOKAHEAD_LENGTH, *map(len, substrings))
    char_classes = (
        "".join(sorted({substring[i] for substring in substrings}))
        for i in range(prefix_length)
    )
    return "(?=" + "".join(f"[{re.escape(chars)}]" for chars in char_classes) + ")"
