"""Text cleaning helpers for cases where Spark's built-ins handle only the ASCII space."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation treated as a word boundary, in addition to whitespace.
WORD_DELIMITERS = '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'

# Characters that separate the entries of a genre list.
LIST_SEPARATORS = ";,&"

# Every character with Unicode's White_Space property.
_WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    # Fast path: most values start and end with a visible ASCII character and need no trimming.
    starts_visible, ends_visible = (
        F.ascii(F.substring(text, pos, 1)).between(33, 126) for pos in (1, -1)
    )
    text_col = F.col(text) if isinstance(text, str) else text
    return F.when(starts_visible & ends_visible, text_col).otherwise(
        F.trim(text, F.lit(_WHITESPACE))
    )


def title_case(text: Column | str) -> Column:
    """Convert text to title case: ``sci-fi`` becomes ``Sci-Fi``.

    ``initcap`` only splits on spaces, so a temporary space is inserted after all other delimiters.
    This is several times slower, so it is skipped for text with only ASCII letters and spaces.
    Single ASCII words bypass ``initcap`` and its slow Unicode handling entirely.
    """
    delimiter_pattern = rf"(?U)([{re.escape(WORD_DELIMITERS)}]|[^\S ])"
    padded = F.regexp_replace(text, delimiter_pattern, "$1 ")
    delimited_title = F.regexp_replace(F.initcap(padded), f"{delimiter_pattern} ", "$1")
    single_word_title = F.concat(
        F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2)))
    )
    return (
        F.when(~F.rlike(text, F.lit("[^A-Za-z]")), single_word_title)
        .when(F.rlike(text, F.lit("[^A-Za-z ]")), delimited_title)
        .otherwise(F.initcap(text))
    )


def first_entry(text: Column | str) -> Column:
    """Return the first non-empty entry of a delimited list, lower-cased and untrimmed, or null."""
    entry = F.ltrim(text, F.lit(LIST_SEPARATORS))
    for separator in LIST_SEPARATORS:
        entry = F.substring_index(entry, separator, 1)
    return F.lower(F.nullif(entry, F.lit("")))
