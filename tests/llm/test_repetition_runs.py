"""Runs of repeated words against a plain search."""

from __future__ import annotations

import random
import re

from impressa.llm.repetition_runs import collapse_runs
from tests.llm.corpora import ODD_TEXTS, documents, odd_documents


def _plain(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, 2 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def _texts():
    draw = random.Random(8)
    texts = []
    for i in range(250):
        words = []
        for _ in range(draw.randrange(5)):
            base = [draw.choice("abcd") for _ in range(draw.choice([1, 2, 3, 5, 7, 8, 15, 16, 40]))]
            words += (base * 12)[:draw.randrange(1, 90)]
        texts.append(" ".join(words))
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    return [*texts, " ".join(fibonacci[-1]), *(t for t in ODD_TEXTS if len(t or "") < 1000)]


def test_runs_equal_a_plain_search(spark):
    texts = _texts()
    rows = {r["doc_id"]: r for r in collapse_runs(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _plain(words)
        assert [tuple(r) for r in rows[i]["runs"]] == runs, text
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert rows[i]["n_words"] == len(words)
        assert rows[i]["collapsed"] == (
            None if text is None else " ".join(w for k, w in enumerate(words) if k not in gone))


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = collapse_runs(docs).collect()
    assert len(rows) == docs.count()
    assert [tuple(r["runs"][0]) for r in rows if r["n_words"] == 30_000] == [(0, 30_000, 1)]
    assert collapse_runs(docs.limit(0)).count() == 0
