"""Ranked search against a plain scoring of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from impressa.llm import lexical_ranking
from impressa.llm.lexical_ranking import rank_documents
from tests.llm.corpora import ODD_TEXTS, documents, odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(texts, items, top):
    bags = [Counter(_terms(t)) for t in texts]
    count, total = sum(map(bool, bags)), sum(b.total() for b in bags)
    held = Counter(t for b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in enumerate(bags):
            m = bag and 100 - 50 + 50 * bag.total() * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in set(_terms(text)) if t in bag)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_ranks_equal_a_plain_search(spark, monkeypatch):
    draw = random.Random(5)
    vocabulary = [f"t{i}" for i in range(30)] + ["Été", "ÀB", "É", "x9", "日本"]
    texts = [draw.choice([" ", "-", "\x01", "_"]).join(draw.choices(vocabulary, k=draw.randrange(12)))
             for _ in range(300)]
    texts += texts[:40] * 4 + ODD_TEXTS
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(1, 9)))) for i in range(12)]
    items += [(12, "T1 nowhere"), (13, "unknown"), (14, ""), (15, None)]
    table = spark.createDataFrame(items, "item_id int, text string")
    want = _plain(texts, items, 7)
    docs = documents(spark, texts).repartition(4)
    assert sorted(map(tuple, rank_documents(docs, table, 7).collect())) == want
    monkeypatch.setattr(lexical_ranking, "BLOCK_ITEMS", 5)
    monkeypatch.setattr(lexical_ranking, "SCORE_CELLS", 40)
    assert sorted(map(tuple, rank_documents(docs, table, 7).collect())) == want


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "same", "a"), (1, "text", "b"), (None, "same", "c"), (2, None, "d")],
                                  "item_id int, text string, rank string")
    rows = rank_documents(docs, items).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in sorted(rows, key=lambda r: r["rank"])] == [
        (1, 1, 9006), (1, 2, 9007), (1, 3, 9007)]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
