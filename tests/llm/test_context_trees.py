"""Scores by context trees against a plain recursion over dictionaries of counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ddtledger.llm import context_trees

DEPTH = 3


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def decisions(text):
    """(context, decision, bit) for every bit of a text; the latest byte of a context comes first."""
    stream = b"\v" * DEPTH + "".join(w + " " for w in words_of(text)).encode() + b"\n"
    for at in range(DEPTH, len(stream)):
        told = 1
        for shift in range(7, -1, -1):
            bit = stream[at] >> shift & 1
            yield stream[at - DEPTH:at][::-1], told, bit
            told = told * 2 + bit


class PlainTrees:
    def __init__(self, texts):
        self.counts, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, told, bit in decisions(text):
                for n in range(DEPTH + 1):
                    self.counts[context[:n], told][bit] += 1
                    if n:
                        self.longer[context[:n - 1], told].add(context[:n])
        self.known = {}

    def evidence(self, node):
        zeros, ones = self.counts.get(node, (0, 0))
        return (math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - 2 * math.lgamma(0.5)
                - math.lgamma(zeros + ones + 1))

    def mixed(self, context, told):
        """Log-probability of a node's counts, mixed with those of all longer contexts."""
        node = context, told
        if node not in self.known:
            own = self.evidence(node)
            if len(context) < DEPTH:
                below = sum(self.mixed(c, told) for c in self.longer.get(node, ()))
                own = np.logaddexp(own, below) - math.log(2)
            self.known[node] = own
        return self.known[node]

    def chance(self, context, told, bit, n=0):
        counts = self.counts.get((context[:n], told), (0, 0))
        estimate = (counts[bit] + 0.5) / (sum(counts) + 1)
        if n == DEPTH:
            return estimate
        weight = math.exp(self.evidence((context[:n], told)) - math.log(2)
                          - self.mixed(context[:n], told))
        return weight * estimate + (1 - weight) * self.chance(context, told, bit, n + 1)

    def score(self, text):
        return sum(math.log10(self.chance(*d)) for d in decisions(text))


@pytest.mark.parametrize("chunk_bytes", [1 << 26, 300])
def test_scores_equal_plain_recursion(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(context_trees, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(context_trees, "TASK_STRINGS", 100)
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["the", "cat", "Sat", "über", "漢字", "on"]) for _ in range(rng.randint(1, 30)))
             for _ in range(30)]
    texts += [None, "", " \n\t", "  two \r\n words ", "unseen zebra", "a" * 3000, texts[0]]
    rows = [(i, t, None if i == 4 else i % 4 != 1, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, learns boolean, score string")
    got = context_trees.score_texts(docs.coalesce(3), "learns", DEPTH).collect()
    training = [t for _, t, learns, _ in [*rows, rows[2]] if learns]
    trees = PlainTrees(training)
    times = Counter(w for t in training for w in [*words_of(t), None])
    total, distinct = sum(times.values()), len(times)
    assert sorted(r.doc_id for r in got) == sorted([*range(len(rows)), 2])
    for r in got:
        tokens = [*words_of(texts[r.doc_id]), None]
        base = sum(math.log10((times[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(tokens), sum(times[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(trees.score(texts[r.doc_id]))


def test_probabilities_of_all_next_bytes_add_up_to_one():
    keys = np.arange(256, dtype=np.uint64) | np.uint64(ord("t") << 16 | ord("h") << 8)
    times = np.random.default_rng(0).integers(0, 9, 256)
    chances, *_ = context_trees.weigh(keys, times, depth=2, root=0)
    assert chances.prod(axis=1).sum() == pytest.approx(1)


def test_empty_and_untrained_tables(spark):
    docs = spark.createDataFrame([(1, "some words", False)], "doc_id long, text string, learns boolean")
    row = context_trees.score_texts(docs, "learns").first()
    assert (row.n_known, row.train_tokens) == (0, 0)
    assert row.score == pytest.approx(12 * 8 * math.log10(0.5))
    assert context_trees.score_texts(docs.limit(0), "learns").count() == 0
