"""String, date and list expressions used by the review tables.

All helpers take and return Columns and use only Spark built-ins, so they run
vectorised in the JVM and work with ANSI mode on (no failing casts or index
lookups: ``try_cast`` and ``get`` return NULL instead of raising).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their numbers, plus the short form "Jan" that the
# review site also prints for January.
MONTH_NUMBERS = (
    ("January", 1),
    ("February", 2),
    ("March", 3),
    ("April", 4),
    ("May", 5),
    ("June", 6),
    ("July", 7),
    ("August", 8),
    ("September", 9),
    ("October", 10),
    ("November", 11),
    ("December", 12),
    ("Jan", 1),
)

# Anchors that match the whole string.  Java's ``$`` also matches before a
# final line break, so ``\z`` is used for the end.
_ONLY_DIGITS = r"\A[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs, NBSP and newlines stay."""
    return F.trim(col_of(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace of any kind."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col_of(c).rlike(_ONLY_DIGITS)


def digits_to_int(c: Column | str) -> Column:
    """ASCII digit text as int; NULL for anything else (or an overflow)."""
    c = col_of(c)
    return F.when(is_digits(c), c.try_cast("int"))


def leading_int(c: Column | str) -> Column:
    """The leading ASCII digits of a text as int ('21st' -> 21), else NULL."""
    digits = F.regexp_extract(col_of(c), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def month_number(c: Column | str) -> Column:
    """Month number for an exact, case-sensitive English month name."""
    c = col_of(c)
    expr = None
    for name, number in MONTH_NUMBERS:
        expr = (F.when(c == name, F.lit(number)) if expr is None
                else expr.when(c == name, F.lit(number)))
    return expr.cast("int")


def rating_is_valid(c: Column | str) -> Column:
    """Staged rating text is usable: NULL, empty, or only ASCII digits."""
    c = col_of(c)
    return c.isNull() | (c == "") | is_digits(c)


def rating_value(c: Column | str) -> Column:
    """Rating text as int; NULL and empty text become NULL."""
    return digits_to_int(c)


def _decode_long_escapes(text: Column) -> Column:
    """``text`` with each ``\\UNNNNNNNN`` as its character or a short escape."""
    begin = r"(?<!\\)((?:\\\\)*)\\U"
    text = F.regexp_replace(text, begin + "0000([0-9A-Fa-f]{4})", r"$1\\u$2")
    found = F.regexp_extract_all(text, F.lit(begin + "(00(?:0[1-9A-Fa-f]|10)[0-9A-Fa-f]{4})"), F.lit(2))
    return F.aggregate(F.array_distinct(found), text, lambda t, code: F.regexp_replace(
        t, F.concat(F.lit(begin), code), F.concat(F.lit("$1"), F.decode(F.unhex(code), "UTF-32"))))


def python_list_items(c: Column | str) -> Column:
    """Parse the text of a Python list of strings into ``array<string>``.

    Items may be single- or double-quoted and may contain commas and
    apostrophes.  Escapes that JSON lacks (``\\xNN``, ``\\UNNNNNNNN``, ``\\a``
    and ``\\v``) are rewritten first, only where the backslash itself is not
    escaped; then the text is read as lenient JSON.  Text that is not a list
    gives NULL.
    """
    text = F.regexp_replace(
        col_of(c), r"(?<!\\)((?:\\\\)*)\\x([0-9A-Fa-f]{2})", r"$1\\u00$2")
    for escape, code in (("a", "07"), ("v", "0b")):
        text = F.regexp_replace(text, rf"(?<!\\)((?:\\\\)*)\\{escape}",
                                rf"$1\\u00{code}")
    text = F.when(text.contains("\\U"), _decode_long_escapes(text)).otherwise(text)
    return F.from_json(
        text,
        "array<string>",
        {"allowSingleQuotes": "true",
         "allowBackslashEscapingAnyCharacter": "true",
         "mode": "PERMISSIVE"},
    )


def delete_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col_of(c), chars, "")


def comment_tokens(c: Column | str) -> Column:
    """Lower-case word tokens of a comment.

    Every character other than ASCII letters, digits and the space is deleted
    (so ``check-in`` becomes ``checkin``), then the text is split at every
    single space, which yields empty tokens where spaces repeat.
    """
    cleaned = F.lower(F.regexp_replace(col_of(c), r"[^a-zA-Z0-9 ]", ""))
    return F.split(cleaned, " ", -1)
