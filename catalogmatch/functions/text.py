"""Column expressions for cleaning and keying free-text product names.

Every helper returns a native Spark ``Column`` so matching stays inside
whole-stage code generation; nothing here runs Python per row.

Whitespace follows the Unicode definition used by ``str.isspace``: Spark's
``trim`` removes only spaces and Java's ``\\s`` misses several separators, so
the set is spelled out once and reused by strip, split and every pattern.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that ``str.isspace`` accepts: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression class body.
WS = r"\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Word characters as Python's Unicode ``\w`` sees them: letters, numbers, underscore.
WORD = r"\p{L}\p{N}_"

# Placeholder and junk names, matched case-insensitively against the whole
# stripped name: blank; only decimal digits, whitespace, '.', '-' and '/';
# one ASCII letter; or one of the placeholder words.
JUNK_PATTERN = (
    rf"(?iu)^(?:[{WS}]*|[\p{{Nd}}{WS}.\-/]+|[a-zA-Z]"
    r"|n/?a|none|null|test|unknown|unk|tbd|na|--|-)$"
)

# A fertilizer ratio: three groups of 1-3 digits joined by '-', an optional
# fourth group, then optionally whitespace and exactly one word.
NPK_PATTERN = (
    r"^(\p{Nd}{1,3})-(\p{Nd}{1,3})-(\p{Nd}{1,3})(?:-\p{Nd}{1,3})?"
    rf"(?:[{WS}]+[{WORD}]+)?$"
)

# Spellings of 2,4-D: '2', at most one comma, hyphen or whitespace, '4', at
# most one such character, 'd', with a word boundary on both sides.
TWO_FOUR_D_PATTERN = (
    rf"(?<![{WORD}])2[,\-{WS}]?4[,\-{WS}]?[dD](?![{WORD}])"
)
TWO_FOUR_D_CANONICAL = "2,4-D"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def lookup_key(col: Column) -> Column:
    """Exact-lookup key of a name: Unicode upper case of the stripped text."""
    return F.upper(strip_ws(col))


def tokens(col: Column) -> Column:
    """Whitespace-separated tokens, empty pieces dropped, order kept."""
    return F.filter(F.split(col, f"[{WS}]+"), lambda t: t != F.lit(""))


def token_set(col: Column) -> Column:
    """Distinct tokens sorted by code point (binary UTF-8 order)."""
    return F.array_sort(F.array_distinct(tokens(col)))


def collapse_ws(col: Column) -> Column:
    """Stripped text with inner whitespace runs replaced by one space."""
    return F.array_join(tokens(col), " ")


def is_junk(stripped: Column) -> Column:
    return stripped.rlike(JUNK_PATTERN)


def is_npk(stripped: Column) -> Column:
    return stripped.rlike(NPK_PATTERN)


def npk_ratio(stripped: Column) -> Column:
    """'N-P-K' from the first three groups as written; null when not a ratio."""
    return F.when(
        is_npk(stripped),
        F.concat_ws(
            "-",
            F.regexp_extract(stripped, NPK_PATTERN, 1),
            F.regexp_extract(stripped, NPK_PATTERN, 2),
            F.regexp_extract(stripped, NPK_PATTERN, 3),
        ),
    )


def has_two_four_d(col: Column) -> Column:
    return col.rlike(TWO_FOUR_D_PATTERN)


def two_four_d_rewrite(col: Column) -> Column:
    return F.regexp_replace(col, TWO_FOUR_D_PATTERN, TWO_FOUR_D_CANONICAL)


def python_regex_to_java(pattern: str) -> str:
    """Translate the Python-only constructs of a rule pattern to Java.

    Java group names hold letters and digits only, so named groups are
    numbered; a ``[`` inside a class and a brace that starts no quantifier are
    literal in Python and need a backslash in Java.  Classes ``\\d``, ``\\w``,
    ``\\s`` and ``\\b`` are made Unicode-aware by the flags added in
    :func:`rule_regex`.
    """
    names: dict[str, str] = {}
    out = []
    i = 0
    in_class = False
    while i < len(pattern):
        rest = pattern[i:]
        if rest[0] == "\\" and len(rest) > 1:
            piece, i = rest[:2], i + 2
        elif in_class:
            in_class = rest[0] != "]"
            piece, i = ("\\" + rest[0] if rest[0] in "[&" else rest[0]), i + 1
        elif opened := re.match(r"\[\^?\]?", rest):
            in_class = True
            piece, i = opened[0].replace("]", "\\]"), i + len(opened[0])
        elif named := re.match(r"\(\?P([<=])(\w+)[>)]", rest):
            group = names.setdefault(named[2], f"g{len(names)}")
            piece, i = (f"(?<{group}>" if named[1] == "<" else f"\\k<{group}>"), i + len(named[0])
        elif rest[0] == "{":
            quantifier = re.match(r"\{(\d*)(,?)(\d*)\}", rest)
            if quantifier and (quantifier[1] or quantifier[2]):
                piece, i = f"{{{quantifier[1] or 0}{quantifier[2]}{quantifier[3]}}}", i + len(quantifier[0])
            else:
                piece, i = "\\{", i + 1
        else:
            piece, i = rest[0], i + 1
        out.append(piece)
    return "".join(out)


def rule_regex(pattern: str) -> str:
    """Java pattern searching like Python ``re.search(p, s, re.IGNORECASE)``.

    ``i`` and ``U`` give case-insensitive, Unicode-aware classes; ``d`` makes
    ``$`` and ``.`` treat only ``\\n`` as a line end, as Python does.
    """
    return "(?iUd)" + python_regex_to_java(pattern)
