"""Extraction checked against a plain-Python model of the field rules, page by page."""

from __future__ import annotations

import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ddtledger.operators import extract as EX
from ddtledger.sources import inbox as IB
from ddtledger.sources.tables import read_inbox
from tests.models import COLS, model


def compare(spark_rows: pd.DataFrame, texts: pd.DataFrame):
    expected = {(r.path, r.page): model(r.text) for r in texts.itertuples()}
    assert len(expected) == len(spark_rows)
    bad = []
    for r in spark_rows.itertuples():
        want = expected[(r.path, r.page)]
        got = {c: getattr(r, c) for c in COLS}
        got = {k: (None if pd.isna(v) else v) for k, v in got.items()}
        if got["doc_number"] is not None:
            got["doc_number"] = int(got["doc_number"])
        if got["quantity"] is not None:
            got["quantity"] = int(got["quantity"])
        if got != want:
            bad.append(((r.path, r.page), got, want))
    assert not bad, bad[:3]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fields_match_model_on_every_page(spark, data_dir, folder):
    pages = IB.page_explode(read_inbox(spark, f"{data_dir}/{folder}"))
    fields = EX.extract_fields(pages).toPandas()
    texts = pages.select("path", "page", "text").toPandas()
    compare(fields, texts)


def page(*lines, eol="\r\n"):
    return eol.join(lines) + eol


SAMPLE = [
    "Num. D.D.T. 1.234/ab Data D.D.T. 15/01/2024 Pag 1",
    "Luogo di consegna",
    "Rossi & Figli S.r.l.",
    "Via Roma, 1",
    "20100 Milano (MI)",
    "Quantità Prezzo",
    "Gasolio L 12.500,000 1,50",
    "Peso soggetto accisa",
    "GS745WH",
]


def variants():
    departure = SAMPLE[:1] + ["Luogo di partenza: Deposito 1", "Bianchi S.p.A.",
                              "47121 Forlì (FC)"] + SAMPLE[5:]
    yield page(*SAMPLE)
    yield page(*SAMPLE, eol="\n")
    yield page(*departure)
    yield unicodedata.normalize("NFD", page(*departure))
    yield page(*SAMPLE[1:])
    yield page(*([SAMPLE[0].replace("15/01", "31/02")] + SAMPLE[1:]))
    yield page(*([SAMPLE[0].replace("15/01", "15/13")] + SAMPLE[1:]))
    yield page(*(SAMPLE[:6] + ["Gasolio L 0,000 1,50"] + SAMPLE[7:]))
    yield page(*(SAMPLE[:6] + ["Gasolio L 12.500,500 1,50"] + SAMPLE[7:]))
    yield page(*(SAMPLE[:1] + SAMPLE[5:7]))
    yield page(*(SAMPLE[:8] + ["GS745W"]))
    yield page(*(SAMPLE[:8] + ["gs745wh"]))
    yield page(*(SAMPLE[:2] + ["X" * 300] + SAMPLE[3:]))
    yield page(*(SAMPLE[:6] + ["Gasolio KG 9.999.999.999,000 1,50"] + SAMPLE[7:]))
    yield ""
    yield "\r\n"


def test_hand_written_variants(spark):
    texts = pd.DataFrame({"text": list(variants())})
    texts["path"] = "/in/d/2024_01_DDT_0001_0001.pdf"
    texts["source"] = "2024_01_DDT_0001_0001.pdf"
    texts["page"] = range(1, len(texts) + 1)
    pages = spark.createDataFrame(texts[["path", "source", "page", "text"]],
                                  "path string, source string, page int, text string")
    fields = EX.extract_fields(pages).toPandas()
    compare(fields, texts)
    by_page = fields.set_index("page")
    assert by_page.loc[1, "company"] == "ROSSI & FIGLI S.R.L."
    assert by_page.loc[1, "quantity"] == 12500 and by_page.loc[1, "doc_number"] == 1234
    assert by_page.loc[3, "site"] == "FORLÌ" and by_page.loc[4, "site"] == "FORLÌ"
    assert list(by_page.loc[[5, 6, 7, 8, 9, 11], "reason"]) == [
        "PATTERN_NUMERO_DATA", "PATTERN_NUMERO_DATA", "PATTERN_NUMERO_DATA",
        "PATTERN_QUANTITA", "PATTERN_QUANTITA", "PATTERN_TARGA"]
    assert by_page.loc[10, "reason"] == "PATTERN_SEDE" and by_page.loc[10, "quantity"] == 12500
    assert by_page.loc[12, "plate"] == "GS745WH"
    assert by_page.loc[13, "reason"] == "PATTERN_SEDE"


def test_classify_lists_every_failure(spark):
    texts = pd.DataFrame({"text": [page("nothing here"), page(*SAMPLE)]})
    texts["path"], texts["source"], texts["page"] = "p", "s.pdf", [1, 2]
    pages = spark.createDataFrame(texts[["path", "source", "page", "text"]],
                                  "path string, source string, page int, text string")
    out = EX.classify_failure(EX.extract_fields(pages)).collect()
    assert len(out) == 1
    assert out[0].failures == ["PATTERN_NUMERO_DATA", "PATTERN_SEDE", "PATTERN_QUANTITA",
                               "PATTERN_TARGA"]
    assert out[0].reason == out[0].failures[0]


def test_page_explode_counts_form_feeds(spark, data_dir):
    inbox = read_inbox(spark, f"{data_dir}/odd")
    pages = IB.page_explode(inbox)
    files = IB.valid_files(inbox).filter(F.col("length") > 0)
    expected = files.select(F.sum(F.size(F.split(F.col("content").cast("string"), "\\x0C", -1)))
                            ).first()[0]
    assert pages.count() == expected


def test_page_explode_with_a_decoder_matches_text_split(spark, data_dir):
    inbox = read_inbox(spark, f"{data_dir}/sf0.001")
    by_decoder = IB.page_explode_with(
        inbox, lambda content: content.decode("utf-8", errors="replace").split("\f"))
    plain = IB.page_explode(inbox)
    cols = ["path", "source", "page", "text"]
    assert sorted(by_decoder.select(cols).collect()) == sorted(plain.select(cols).collect())


def test_normal_forms_and_line_ends_give_the_same_row(spark, data_dir):
    pages = IB.page_explode(read_inbox(spark, f"{data_dir}/sf0.001")).select(
        "path", "source", "page", "text")
    texts = pages.toPandas()
    variants = []
    for r in texts.itertuples():
        nfd = unicodedata.normalize("NFD", r.text)
        for label, text in [("same", r.text), ("nfd", nfd), ("lf", r.text.replace("\r\n", "\n")),
                            ("nfd-lf", nfd.replace("\r\n", "\n"))]:
            variants.append((label + r.path, r.source, r.page, text))
    df = spark.createDataFrame(variants, "path string, source string, page int, text string")
    rows = EX.extract_fields(df).toPandas()
    rows["form"] = rows.path.str.extract(r"^(same|nfd-lf|nfd|lf)")[0]
    rows["orig"] = rows.apply(lambda r: r.path[len(r.form):], axis=1)
    cols = [c for c in rows.columns if c not in ("path", "form")]
    by_form = {f: rows[rows.form == f][cols].sort_values(["orig", "page"]).reset_index(drop=True)
               for f in ("same", "nfd", "lf", "nfd-lf")}
    for form in ("nfd", "lf", "nfd-lf"):
        pd.testing.assert_frame_equal(by_form["same"], by_form[form])


def test_reclaimed_stranded_files_become_valid_inbox_files(spark, data_dir):
    inbox = read_inbox(spark, f"{data_dir}/sf0.01")
    reclaimed = IB.reclaim_stranded(inbox)
    stranded = IB.stranded_files(inbox, spark.read.parquet(f"{data_dir}/sf0.01/deliveries.parquet"))
    assert reclaimed.count() == stranded.count() > 0
    scanned = IB.inbox_scan(reclaimed)
    assert scanned.count() == reclaimed.count()
    assert {r.source for r in scanned.collect()} == {r.source for r in stranded.collect()}
