"""Field extraction from page text: header, destination, quantity and plate.

Each extractor adds typed columns to a pages DataFrame (path, source, page, text, ...).
All work is regex and string functions inside the JVM; pages are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddtledger.functions import patterns as P
from ddtledger.functions import text as TX
from ddtledger.session import ntz

MAX_NAME_LENGTH = 255


def normalised(pages: DataFrame) -> DataFrame:
    """Add ``ntext``: the page text in NFC form, which every pattern is matched against."""
    return pages.withColumn("ntext", TX.nfc(F.col("text")))


# Each pattern scans the whole page once: the first match is kept as a column, and the
# groups are then read from that short match in a later projection.  Referencing the
# match through a column (not a repeated expression) keeps the optimizer from inlining
# the page scan into every place a group is used.
PAGE_PATTERNS = {
    "_m_header": P.HEADER,
    "_m_site_a": P.SITE_DELIVERY,
    "_m_site_b": P.SITE_DEPARTURE,
    "_m_quantity": P.QUANTITY,
    "_m_plate": P.PLATE,
}


def _matches(pages: DataFrame, names: list[str]) -> DataFrame:
    n = normalised(pages)
    return n.select("*", *[TX.first_match(F.col("ntext"), PAGE_PATTERNS[k]).alias(k)
                           for k in names]).drop("ntext")


def _groups(name: str, *numbers: int) -> Column:
    return TX.groups(F.col(name), PAGE_PATTERNS[name], *numbers)


def _read(name: str, idx: int) -> Column:
    """A group of an earlier projection; an empty one is missing."""
    return F.nullif(F.get(name, F.lit(idx)), F.lit(""))


def _header_groups() -> dict[str, Column]:
    return {"_header": _groups("_m_header", 1, 2, 3)}


def _header_values() -> dict[str, Column]:
    return {"doc_number": TX.dotted_int(_read("_header", 0)), "doc_type": F.upper(_read("_header", 1)),
            "doc_date": TX.day_first_date(_read("_header", 2))}


def _site_groups() -> dict[str, Column]:
    """Company and town from one layout: the delivery layout when it matches anywhere,
    else the departure layout.  Both fields always come from the same match."""
    a = F.col("_m_site_a").isNotNull()
    b = F.col("_m_site_b").isNotNull()
    return {
        "_place": F.when(a, _groups("_m_site_a", 1, 3)).when(b, _groups("_m_site_b", 1, 3)),
        "layout": F.when(a, F.lit("consegna")).when(b, F.lit("partenza")),
    }


def _site_values() -> dict[str, Column]:
    return {"company": TX.normalise_name(F.get("_place", F.lit(0))),
            "site": TX.normalise_name(F.get("_place", F.lit(1)))}


def _quantity_groups() -> dict[str, Column]:
    return {"_product": _groups("_m_quantity", 2, 3)}


def _quantity_values() -> dict[str, Column]:
    return {"unit": _read("_product", 0), "quantity": TX.dotted_int(_read("_product", 1))}


def _plate_groups() -> dict[str, Column]:
    return {"_plate": _groups("_m_plate", 1)}


def _plate_values() -> dict[str, Column]:
    return {"plate": F.upper(_read("_plate", 0))}


def _staged(pages: DataFrame, patterns: list[str], groups: dict[str, Column],
            values: dict[str, Column], keep: list[str]) -> DataFrame:
    matched = _matches(pages, patterns)
    grouped = matched.select(*keep, *[c.alias(k) for k, c in groups.items()])
    carried = [k for k in groups if not k.startswith("_")]
    return grouped.select(*keep, *carried, *[c.alias(k) for k, c in values.items()])


def extract_header(pages: DataFrame) -> DataFrame:
    """path, page, doc_number, doc_type, doc_date."""
    return _staged(pages, ["_m_header"], _header_groups(), _header_values(), ["path", "page"])


def extract_site(pages: DataFrame) -> DataFrame:
    """path, page, company, site, layout ('consegna', 'partenza' or NULL)."""
    out = _staged(pages, ["_m_site_a", "_m_site_b"], _site_groups(), _site_values(),
                  ["path", "page"])
    return out.select("path", "page", "company", "site", "layout")


def extract_quantity(pages: DataFrame) -> DataFrame:
    """path, page, quantity, unit ('L' or 'KG')."""
    out = _staged(pages, ["_m_quantity"], _quantity_groups(), _quantity_values(),
                  ["path", "page"])
    return out.select("path", "page", "quantity", "unit")


def extract_plate(pages: DataFrame) -> DataFrame:
    """path, page, plate as read (before correction)."""
    return _staged(pages, ["_m_plate"], _plate_groups(), _plate_values(), ["path", "page"])


def failure_checks() -> list[tuple[str, Column]]:
    """The four field checks, in the order a page's first failure is chosen."""
    return [
        (P.REASON_HEADER, F.col("doc_number").isNull() | F.col("doc_type").isNull()
         | F.col("doc_date").isNull()),
        (P.REASON_SITE, F.col("company").isNull()),
        (P.REASON_QUANTITY, F.col("quantity").isNull()),
        (P.REASON_PLATE, F.col("plate").isNull()),
    ]


def first_failure() -> Column:
    expr = None
    for reason, failed in failure_checks():
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def extract_fields(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every page as a typed record with its first failing field (``reason``).

    Output: path, source, page, doc_number, doc_type, doc_date, company, site, quantity,
    unit, plate (uncorrected), reason, plus any ``keep`` columns of ``pages``.  Every field
    is extracted even after an earlier one fails.  Company and site are both NULL when
    either is longer than 255 characters.
    """
    base = ["path", "source", "page", *keep]
    groups = {**_header_groups(), **_site_groups(), **_quantity_groups(), **_plate_groups()}
    values = {**_header_values(), **_site_values(), **_quantity_values(), **_plate_values()}
    raw = _staged(pages, list(PAGE_PATTERNS), groups, values, base)
    too_long = ((F.length("company") > MAX_NAME_LENGTH)
                | (F.length("site") > MAX_NAME_LENGTH))
    fields = (raw
              .withColumn("company", F.when(~too_long, F.col("company")))
              .withColumn("site", F.when(~too_long, F.col("site"))))
    return fields.select(
        "path", "source", "page", "doc_number", "doc_type", "doc_date", "company", "site",
        "quantity", "unit", "plate", first_failure().alias("reason"), *keep)


def classify_failure(fields: DataFrame) -> DataFrame:
    """Failing pages only: path, page, reason, failures (every failing check, in order)."""
    failures = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in failure_checks()]))
    return (fields.filter(F.col("reason").isNotNull())
            .select("path", "page", "reason", failures.alias("failures")))


def stamp_record(fields: DataFrame, run_start) -> DataFrame:
    """Clean pages with delivery_date = doc_date and the run's start time."""
    return (fields.filter(F.col("reason").isNull())
            .select("path", "page", "source", F.col("doc_date").alias("delivery_date"),
                    ntz(run_start).alias("recorded_at")))
