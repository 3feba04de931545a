"""Tokenizers for post text.

Two splitters exist because the recommender comes in two variants: one
splits at every single space (so doubled spaces yield empty tokens that count
as words), the other splits at runs of Unicode white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points treated as white space by the word splitter (Python's str.split
# set): U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. Written as a Java regex class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"


def whitespace_tokens(text: Column | str) -> Column:
    """Array of the pieces between runs of white space, empty pieces dropped.

    Null text gives null (no tokens after explode); blank text gives [].
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(col, WHITESPACE_RUN, -1), "")


def space_tokens(text: Column | str) -> Column:
    """Array of the pieces between single U+0020 spaces, empty pieces kept.

    '' gives [''], 'a  b' gives ['a', '', 'b']; tabs and newlines stay inside
    tokens. Null text gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, " ", -1)


TOKENIZERS = {"space": space_tokens, "whitespace": whitespace_tokens}


def tokenizer(name: str):
    try:
        return TOKENIZERS[name]
    except KeyError:
        raise ValueError(f"unknown tokenizer {name!r}; use one of {sorted(TOKENIZERS)}") from None
