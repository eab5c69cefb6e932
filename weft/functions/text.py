"""Column expressions for tokenising and measuring text.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters and digits; everything else separates.
ALNUM_WORD = r"[A-Za-z0-9]+"
# A token is a maximal run of characters other than space, tab, LF, CR and FF
# (the default delimiters of a Java StringTokenizer).  A no-break space is part
# of a token.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alnum_words(text: Column | str) -> Column:
    """Array of lower-cased ASCII alphanumeric words of ``text``.

    Extraction happens before lower-casing, so non-ASCII letters that fold to
    ASCII (the Kelvin sign, for one) still separate words.  A null text gives
    null, which ``explode`` turns into no rows.
    """
    words = F.regexp_extract_all(_col(text), F.lit(ALNUM_WORD), 0)
    return F.transform(words, lambda w: F.lower(w))


def whitespace_tokens(text: Column | str) -> Column:
    """Array of whitespace-separated tokens of ``text``, case and punctuation kept."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN), 0)


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def utf16_sort_key(s: Column | str) -> Column:
    """Binary key whose byte order is the UTF-16 code-unit order of ``s``."""
    return F.encode(_col(s), "UTF-16BE")


def tag(key: Column | str, value: Column | str) -> Column:
    """Append `` [ value ]`` to a key, as a chained job tags its keys."""
    return F.concat(_col(key), F.lit(" [ "), _col(value).cast("string"), F.lit(" ]"))
