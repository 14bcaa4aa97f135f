"""Column helpers for page text and file names.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ddtledger.functions import patterns as P

INT_MAX = 2147483647


def nfc(text: Column) -> Column:
    """Unicode NFC normalisation (composed accents), done by the ICU library Spark ships.

    Text of as many bytes as characters is pure ASCII and returned as it is, so the reflective
    call only runs on pages that hold other characters.
    """
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                               F.lit("compose"), text, F.lit(False))
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(composed)


def decode_utf8(content: Column) -> Column:
    """Bytes to text; an invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def base_name(path: Column) -> Column:
    """The text after the last '/' of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def first_match(text: Column, pattern: str) -> Column:
    """The whole first match of ``pattern`` in ``text``, or NULL when there is none."""
    return F.nullif(F.regexp_extract(text, pattern, 0), F.lit(""))


def groups(match: Column, pattern: str, *numbers: int) -> Column:
    """The groups ``numbers`` of ``pattern`` re-applied to an already found ``match``, as an array.

    Matching the short match text again yields the same groups as matching the page, and
    keeps the page scan to one pass per pattern; all groups come from one more match.  A group
    that did not take part gives ''.  No group may hold a semicolon, which parts them.
    """
    parted = F.regexp_replace(match, pattern, ";".join(f"${n}" for n in numbers))
    return F.split(parted, ";", -1)


def dotted_int(digits: Column) -> Column:
    """'1.234' -> 1234; NULL unless the value lies in 1..2147483647."""
    plain = F.ltrim(F.translate(digits, ".", ""), F.lit("0"))
    value = F.when((F.length(plain) > 0) & (F.length(plain) <= 10),
                   plain.try_cast("bigint"))
    return F.when((value >= 1) & (value <= INT_MAX), value.cast("int"))


def day_first_date(text: Column) -> Column:
    """'dd/MM/yyyy' -> date; NULL for a day that does not exist."""
    return F.try_to_date(text, "dd/MM/yyyy")


def strip_outer_space(text: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (line ends included)."""
    return F.btrim(text, F.lit(P.SPACES))


def normalise_name(text: Column) -> Column:
    """Upper-case and strip outer whitespace; an empty group stays as ''."""
    return strip_outer_space(F.upper(text))


def page_name(source: Column, page: Column) -> Column:
    """One-page file name: stem before the first '.', '_P', page padded to >= 3 digits,
    '.pdf'.  Pages above 999 keep all their digits."""
    stem = F.substring_index(source, ".", 1)
    return F.format_string("%s_P%03d.pdf", stem, page)


def lineage_key(source: Column) -> Column:
    """Collapse every run of two or more '_Pnnn' suffixes to the first of the run."""
    return F.regexp_replace(source, P.REPEATED_PAGE_SUFFIX, "$1")


def is_valid_file_name(name: Column) -> Column:
    return name.rlike(P.FILE_NAME)
