"""Moved middles against a plain version that cuts strings, and their exact way back."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ddtledger.llm import fill_middle

TEXTS = ["one\ntwo\nthree", "ends\n", "\n\n", "", None, "no break", "é\nπππ\n漢字 a\n🙂🙂\nlast é",
         "a marker <S> inside\nstays", "<\nP>\n<\nM>", "x" * 70_000 + "\n" + "ü" * 70_000, "\x00\r\n\v",
         *["".join("aé漢🙂\n"[(i * k) % 5] for k in range(i)) for i in range(1, 40)]]


def plain(key, text, unit):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+" if unit == "line" else r"(?s).", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    first, middle, last = ("".join(u) for u in (units[:one], units[one:two], units[two:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return key, len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return key, len(units), "spm", len(first), len(middle), f"<S>{last}<P>{first}<M>{middle}"
    return key, len(units), "psm", len(first), len(middle), f"<P>{first}<S>{last}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "character"])
def test_equals_plain_version_and_comes_back(spark, unit):
    rows = [(i, t, "clash") for i, t in enumerate([*TEXTS, TEXTS[0]])]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, form string").coalesce(2)
    moved = fill_middle.move_middles(docs, unit=unit)
    got = moved.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    want = [plain(i, t, unit) for i, t, _ in [*rows, rows[0]]]
    assert sorted(tuple(r[c] for c in names) for r in got) == sorted(want)
    assert all(r.back == (r.text or "") for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_rates_and_empty_table(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r["form"]: r["count"] for r in fill_middle.move_middles(
        docs, percent=50, suffix_first=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 100 < forms["psm"] < 200
    assert fill_middle.move_middles(docs.limit(0)).count() == 0
