"""Text-cleaning column expressions, all evaluated JVM-side."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, functions as F

from civicflow.schema import PLACEHOLDERS

# Java's \s is exactly space, tab, line feed, carriage return, form feed and
# vertical tab; other Unicode spaces are left alone.
# A lone space is no match, so most texts pass without being copied.
_WHITESPACE_RUN = r"\s{2,}|[^\S ]"
# A text matches only if it holds one of these.
_RUN_MARKS = ("  ", "\t", "\n", "\v", "\f", "\r")
_DIGITS_ONLY = r"^[+-]?[0-9]+$"
# At most 18 digits, which always fit 64 bits.
_PLAIN_NUMBER = r"^[0-9]{1,18}$"


def collapse_ws(col: Column | str) -> Column:
    """Collapse each whitespace run to one space, then drop edge spaces.

    Collapsing first means an edge tab becomes a space that the trim removes.
    Null stays null and case is kept.  Most texts have nothing to collapse;
    a plain search finds that out faster than the regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    has_run = reduce(or_, [c.contains(mark) for mark in _RUN_MARKS])
    return F.trim(F.when(has_run, F.regexp_replace(c, _WHITESPACE_RUN, " ")).otherwise(c))


def nullify_placeholder(col: Column | str) -> Column:
    """Null a value equal, ignoring case, to one of the placeholder texts."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.lower(c).isin(*PLACEHOLDERS), c)


def clean_text(col: Column | str) -> Column:
    """Whitespace collapse followed by placeholder removal.

    Inside ``transform`` the steps add little to the code that Spark generates
    for a row.  Written out for a dozen columns they make one method of over
    8000 bytes, which the JVM leaves uncompiled and runs several times slower.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.transform(F.array(c), collapse_ws), nullify_placeholder)[0]


def title_words(col: Column | str) -> Column:
    """Upper-case the first letter of each space-delimited word, lower the rest."""
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(c)


def to_bigint_strict(col: Column | str) -> Column:
    """Read an optional sign and decimal digits as a 64-bit integer.

    Anything else - decimals, exponents, letters, empty text, overflow -
    gives null instead of an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_DIGITS_ONLY), c.try_cast("bigint"))


def request_id(col: Column | str) -> Column:
    """The cleaned text of a request id as a 64-bit integer, null if it is none.

    Plain digits, as nearly all ids are, need no cleaning.  Spark tests ids in
    the tasks that read the files, before rows are dealt to all tasks, so this
    test has to be short.  It is also free of ``transform``, which would keep
    Spark from compiling it together with the scan; placeholders are no
    numbers anyway.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("bigint")).otherwise(to_bigint_strict(collapse_ws(c)))
