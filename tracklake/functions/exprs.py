"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text stored for a missing artist, album, genre or composer, and shown for a
# song that has neither artist nor title.
SENTINEL = "-???-"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# An integer written as text: optional blanks, an optional sign, digits.
_INT_TEXT = r"^[ \t]*[+-]?[0-9]+[ \t]*$"


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """ASCII-only lower-casing: A-Z become a-z, every other character stays.

    Grouping indexes fold this way, so 'ABBA' and 'abba' are one artist while
    'Émile' and 'émile' stay two.
    """
    return F.translate(col(c), _UPPER, _LOWER)


def int_value(c: str | Column) -> Column:
    """Integer value of a text field, or null when it is not an integer.

    Blanks around the digits are allowed; anything else ('up', '5.0', '') gives
    null, and so does a value that overflows a long.
    """
    c = col(c)
    digits = F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
    return F.when(c.rlike(_INT_TEXT), digits.try_cast("bigint"))


def is_int_text(c: str | Column) -> Column:
    """True for an integer written as text, of any length; null for null."""
    return col(c).rlike(_INT_TEXT)


def strip(c: str | Column) -> Column:
    """Remove white space, tabs and line breaks included, from both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def first_url(c: str | Column) -> Column:
    """url of the first element of an art list; null for a null or empty list."""
    return F.get(col(c), 0).getField("url")


def non_empty(c: str | Column) -> Column:
    """True for a non-null value longer than zero characters."""
    c = col(c)
    return c.isNotNull() & (F.length(c) > 0)


def display_name(artist: str | Column, title: str | Column) -> Column:
    """'artist - title' from a record's own fields.

    A non-empty artist gives the trimmed artist, followed by ' - ' and the
    trimmed title when the title is non-empty; otherwise a non-empty title
    alone; otherwise the sentinel.
    """
    artist, title = col(artist), col(title)
    return (
        F.when(
            non_empty(artist),
            F.when(non_empty(title), F.concat(strip(artist), F.lit(" - "), strip(title)))
            .otherwise(strip(artist)),
        )
        .when(non_empty(title), strip(title))
        .otherwise(F.lit(SENTINEL))
    )


def hash_order(*parts: str | Column) -> Column:
    """Seeded random order key: lowercase hex MD5 of the parts joined by ':'.

    Stable under task retries and repartitioning, unlike rand(). A null part
    gives a null key.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(col(p).cast("string"))
    return F.md5(F.concat(*pieces))


def like_pattern(q: str | Column, strip_percent: bool = True) -> Column:
    """Pattern that finds q anywhere in a folded value.

    '%' is removed from q when strip_percent is set; '_' stays a one-character
    wildcard; a backslash is an ordinary character, so it is doubled for Spark's
    default escape. The pattern is folded like the values it is matched with.
    """
    q = col(q)
    if strip_percent:
        q = F.replace(q, F.lit("%"), F.lit(""))
    q = F.replace(fold(q), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), q, F.lit("%"))


def contains_like(value: str | Column, q: str | Column, strip_percent: bool = True) -> Column:
    """True when value contains q, ASCII case ignored, '_' matching any character.

    A query without wildcards is matched with a plain substring search,
    which avoids compiling a pattern for every row when q is a column.
    """
    q = col(q)
    plain = F.replace(q, F.lit("%"), F.lit("")) if strip_percent else q
    wild = plain.contains("_") if strip_percent else (plain.contains("_") | plain.contains("%"))
    return F.when(wild, F.like(fold(value), like_pattern(q, strip_percent))).otherwise(
        F.instr(fold(value), fold(plain)) > 0)


def epoch_micros(ts: str | Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(col(ts))


def trigrams(c: str | Column) -> Column:
    """Distinct three-character substrings of a value (empty for values under three characters)."""
    c = col(c)
    n = F.length(c)
    starts = F.when(n >= 3, F.sequence(F.lit(1), n - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(c, i, F.lit(3))))
