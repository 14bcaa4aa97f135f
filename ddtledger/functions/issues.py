"""Issue-log texts: rendering the three templates and reading values back out of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KIND_DISCARD = "DISCARD"
KIND_GAP = "GAP"
KIND_WARNING = "WARNING"

# Issue templates of the log, as stored text (missing values are written 'None'):
#   Page <page> of doc <source> discarded for error on <reason> [numero: <n>, genere: <t>, data: <yyyy-MM-dd>]
#   Found gap for doc number <n> of year <y>
#   Had similarity crash for <plate> on page <page> of doc <source>
DISCARD_TEMPLATE = ("Page %s of doc %s discarded for error on %s "
                    "[numero: %s, genere: %s, data: %s]")
GAP_TEMPLATE = "Found gap for doc number %s of year %s"

# Markers around each value of a DISCARD text, and of a GAP text.
DISCARD_MARKERS = {
    "page": ("Page ", " of doc "),
    "source": ("of doc ", " discarded"),
    "reason": ("for error on ", "[numero: "),
    "doc_number": ("[numero: ", ", genere: "),
    "doc_type": (", genere: ", ", data: "),
    "doc_date": (", data: ", "]"),
}
GAP_MARKERS = {"doc_number": ("doc number ", " of year ")}
GAP_YEAR_MARKER = " of year "

NONE = "None"


def or_none(value: Column) -> Column:
    """A value as text, 'None' when NULL."""
    return F.coalesce(value.cast("string"), F.lit(NONE))


def discard_text(page, source, reason, doc_number, doc_type, doc_date) -> Column:
    return F.format_string(
        DISCARD_TEMPLATE, or_none(page), or_none(source), or_none(reason),
        or_none(doc_number), or_none(doc_type),
        or_none(F.date_format(doc_date, "yyyy-MM-dd")))


def gap_text(doc_number, year) -> Column:
    return F.format_string(GAP_TEMPLATE, or_none(doc_number), or_none(year))


def between(text: Column, left: str, right: str = "") -> Column:
    """Text from the end of the first ``left`` to the next ``right``, or to the end without
    one; NULL when a marker is missing.  ``text`` stands in the expression only once, which
    keeps plans small where filters and joins repeat it."""
    end = rf"\Q{right}\E" if right else r"\z"
    return F.get(F.regexp_extract_all(text, F.lit(rf"(?s)\Q{left}\E(.*?){end}"), F.lit(1)), F.lit(0))


def parse_discard(text: Column) -> dict[str, Column]:
    """Typed values of a DISCARD text: page, source, reason, doc_number, doc_type,
    doc_date.  'None', a missing marker or an unreadable number or date gives NULL."""
    raw = {k: F.trim(between(text, *m)) for k, m in DISCARD_MARKERS.items()}
    return {
        "doc_number": raw["doc_number"].try_cast("int"),
        "doc_type": F.nullif(raw["doc_type"], F.lit(NONE)),
        "doc_date": F.try_to_date(raw["doc_date"], "yyyy-MM-dd"),
        "reason": F.nullif(raw["reason"], F.lit(NONE)),
        "source": F.nullif(raw["source"], F.lit(NONE)),
        "page": raw["page"].try_cast("int"),
    }


def parse_gap(text: Column) -> dict[str, Column]:
    """doc_number and year of a GAP text."""
    return {"doc_number": between(text, *GAP_MARKERS["doc_number"]).try_cast("int"),
            "year": between(text, GAP_YEAR_MARKER).try_cast("int")}
