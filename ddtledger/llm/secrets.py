"""Find passwords, access keys and other random strings in texts.

Only DataFrame functions are used.  Three patterns find what is written in a known form.  The
rest is told by its letters: two character Markov models, one of random strings and one of
ordinary identifiers, give the log-likelihood ratio of every long token, and tokens that the
first model explains much better count as secrets too.

A null or empty text has no spans.  Positions count code points; the end is exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if their group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: The known forms.  Runs too short for the last two are left out by the pattern itself.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
IDENTIFIER = r"[A-Za-z_]{8,}|\b[0-9]{8,}\b"
#: Kind of the spans that the models add.
MODELLED = "random"
#: Nats per character by which a random string must be likelier.
MARGIN = 0.5
#: Characters of the models, by code.
CODES = 128
#: Matches located together.
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def spans(text: Column, rule: Rule, counts: Callable[[Column], Column] | None = None) -> Column:
    """Non-overlapping matches from the left, as array<struct<start, end, kind>>; ``counts`` tells
    which of the long enough ones are kept."""
    span = "array<struct<start:int,end:int,kind:string>>"
    between = F.split(text, rule.pattern)  # matches lie between the pieces

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["between"]
        end = start + F.length(x["match"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"),
                                 F.lit(rule.kind).alias("kind")))
        kept = F.length(x["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(
            kept if counts is None else F.when(kept, counts(x["value"])),
            F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

    def from_place(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(span).alias("found"))

    def in_blocks(matches: Column) -> Column:
        # each match copies the finds before it, so these are kept in short lists
        blocks = F.aggregate(
            F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK)), F.array(from_place(F.lit(0))),
            lambda done, first: F.concat(done, F.array(F.aggregate(
                F.slice(matches, first, BLOCK), from_place(F.element_at(done, -1)["at"]), add))))
        return F.flatten(F.transform(blocks, lambda b: b["found"]))

    def located(pieces: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
        values = matches if rule.group == 0 else F.regexp_extract_all(
            text, F.lit(rule.pattern), F.lit(rule.group))
        lengths = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), F.length)
        return _with(F.arrays_zip(lengths.alias("between"), matches.alias("match"),
                                  values.alias("value")), in_blocks)

    return _with(between, lambda pieces: F.when(F.size(pieces) > 1, located(pieces))
                 .otherwise(F.array().cast(span)))


def labelled_samples(docs: DataFrame, rows: int = 5000, seed: int = 5) -> DataFrame:
    """Samples (value, is_random) for the models, from about ``rows`` documents: what the known
    forms hold is random; plain words and numbers of eight characters or more are ordinary."""
    share = rows / max(1, docs.count())
    few = docs.where(F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 30))
                     < F.lit(int(min(1.0, share) * (1 << 30)))).select("text")
    found = F.concat(*[F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group))
                       for r in RULES])
    return (few.select(F.explode(found).alias("value"), F.lit(True).alias("is_random"))
            .where(F.length("value") >= min(r.least for r in RULES))
            .unionAll(few.select(F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER),
                                                                F.lit(0))), F.lit(False))))


def _pairs(value: Column) -> Column:
    """Each character and the next, by code, as one number; characters beyond ASCII share a code."""
    codes = F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(CODES - 1)))
    return _with(codes, lambda c: F.zip_with(F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c) - 1),
                                             lambda one, two: one * CODES + two))


def fit_ratio(samples: DataFrame, prior: float = 64.0) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each character given the one before.

    Pairs are counted in Spark.  ``prior`` observations spread evenly over letters, digits
    and the signs of Base64 stand beside those of the random samples after each character,
    half an observation in all beside the ordinary ones."""
    pairs = samples.select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {True: [0] * CODES ** 2, False: [0] * CODES ** 2}
    for row in pairs.groupBy("is_random", "pair").count().collect():  # 2 * CODES**2 at most
        counts[row["is_random"]][row["pair"]] = row["count"]
    ratio = []
    for before in range(CODES):
        at = slice(before * CODES, (before + 1) * CODES)
        of = {k: sum(v[at]) for k, v in counts.items()}
        ratio += [math.log((r + prior / 64) / (of[True] + prior))
                  - math.log((o + 0.5 / 64) / (of[False] + 0.5))
                  for r, o in zip(counts[True][at], counts[False][at])]
    return ratio


def random_tokens(text: Column, ratio: list[float]) -> Column:
    """Spans of the long tokens that look random."""
    table = F.lit(np.array(ratio).round(3))  # one constant, not an expression of each row

    def looks_random(value: Column) -> Column:
        total = F.aggregate(_pairs(value), F.lit(0.0), lambda s, p: s + F.element_at(table, p + 1))
        return total > (F.length(value) - 1) * MARGIN

    return spans(text, Rule(MODELLED, TOKEN, 0, 16), looks_random)


def find_secrets(docs: DataFrame, ratio: list[float]) -> DataFrame:
    """``docs`` with base_spans (known forms) and secret_spans (all), each sorted by start and
    then kind in the order of RULES; existing columns of these names are replaced."""
    text = F.coalesce("text", F.lit(""))
    found = (docs.drop("base_spans", "secret_spans")
             .withColumn("base_spans", F.concat(*[spans(text, r) for r in RULES]))
             .withColumn("_random", random_tokens(text, ratio)))
    fresh = F.filter("_random", lambda r: ~F.exists("base_spans", lambda b: (
        (b["start"] < r["end"]) & (r["start"] < b["end"]))))
    return (found.withColumn("secret_spans", _sorted(F.concat("base_spans", fresh)))
            .withColumn("base_spans", _sorted(F.col("base_spans"))).drop("_random"))


def _sorted(found: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in (*[r.kind for r in RULES], MODELLED)])
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["kind"]))


def of_kind(found: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def written(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame) -> DataFrame:
    """The text with every character of its secret_spans as an asterisk."""
    hidden = F.aggregate("secret_spans", F.col("text"), lambda t, s: F.overlay(
        t, F.repeat(F.lit("*"), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"]))
    return docs.withColumn("text", hidden)
