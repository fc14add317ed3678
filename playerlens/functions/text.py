"""Column expressions for untrusted text: ids, null-like values, literal masks."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, functions as F

# An optional sign followed by decimal digits, and nothing else. `\z` (not `$`)
# so that a trailing newline is not accepted.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# Plain decimal notation: digits with an optional fraction, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Decimal text with an optional exponent.
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Null-like words, compared case-insensitively after trimming.
NULL_WORDS = ["", "null", "undefined"]


def trim_blanks_tabs(c: Column) -> Column:
    """Trim spaces and tabs at both ends (Spark's trim() leaves tabs)."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def trim_white(c: Column) -> Column:
    """Trim all white space, newlines included, at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def integer_text(c: Column, type_name: str = "bigint") -> Column:
    """Text that is an optional sign and digits, as an integer of the given
    type; null when it is anything else or out of range."""
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast(type_name))


def json_object(c: Column) -> Column:
    """The text when it is exactly one JSON object, else null.

    The text is read as the first element of an array whose second is the text's
    own hash. The parser stops where the array ends, so a text that closes the
    array itself, or holds anything after its object, never leads to that hash."""
    text = trim_white(c)
    mark = F.md5(text)
    read = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", {"allowSingleQuotes": "false"})
    return F.when(text.startswith("{") & (F.size(read) == 2) & (read[1] == mark), text)


def member_player_id(member: Column) -> Column:
    """The player a raw list member names: trimmed of blanks and tabs, an
    optional + or - and decimal digits within BIGINT range; else null."""
    return integer_text(trim_blanks_tabs(member), "bigint")


def _escape_literal(word: str) -> str:
    # Backslash-escape every ASCII non-alphanumeric character; other
    # characters (letters of any script, emoji) are literal in Java regex.
    return "".join("\\" + ch if ord(ch) < 128 and not ch.isalnum() else ch for ch in word)


def _prefix_tree(words: list[str], start: int) -> str:
    """A pattern for the sorted ``words`` from position ``start`` on; they share what comes before."""
    options, rest = [], [w for w in words if len(w) > start]
    for _, same in groupby(rest, key=lambda w: w[start]):
        branch = list(same)
        # Sorted words share what the first and the last of them share.
        shared = len(commonprefix([branch[0], branch[-1]]))
        options.append(_escape_literal(branch[0][start:shared]) + _prefix_tree(branch, shared))
    if not options:
        return ""
    joined = options[0] if len(options) == 1 and len(rest) == len(words) else f"(?:{'|'.join(options)})"
    return joined if len(rest) == len(words) else joined + "?"


def literal_alternation(words: Iterable[str]) -> str | None:
    """A regex matching any of the words literally; at each position the
    longest word starting there wins. Words are merged into a prefix tree, so
    matching takes no longer with many words than with few. None when no word
    is left (an empty pattern would match everywhere)."""
    distinct = sorted({w for w in words if w})
    return _prefix_tree(distinct, 0) if distinct else None


def mask_literals(text: Column, pattern: str | None, mask: str) -> Column:
    """Replace leftmost-longest literal matches with ``mask``; null stays null."""
    if pattern is None:
        return text
    replacement = mask.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(text, pattern, replacement)


def contains_any(text: Column, pattern: str | None) -> Column:
    if pattern is None:
        return F.lit(False)
    return F.coalesce(text.rlike(pattern), F.lit(False))
