"""Removal of repeated word passages against a plain search."""

from __future__ import annotations

import random
import re

from impressa.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import ODD_TEXTS, documents, odd_documents


def _plain(texts, window=13):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for d, words in enumerate(split):
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), d)
    out = []
    for d, words in enumerate(split):
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < d:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone),
                    None if texts[d] is None else " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def _texts(seed):
    draw = random.Random(seed)
    passages = [[f"p{draw.randrange(40)}" for _ in range(draw.choice([5, 12, 13, 14, 40]))] for _ in range(15)]
    texts = []
    for i in range(120):
        words = []
        for _ in range(draw.randrange(6)):
            cut = draw.choice(passages)
            words += cut[draw.randrange(3):] if draw.random() < 0.6 else [f"o{draw.randrange(9)}"] * draw.randrange(9)
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    return texts + ["same " * 400, "same " * 30 + "other " + "same " * 14, *ODD_TEXTS]


def test_repeated_passages_equal_a_plain_search(spark, monkeypatch):
    for seed, size in ((1, 8 << 20), (2, 500)):
        monkeypatch.setattr("impressa.llm.repeated_passages.PART_BYTES", size)
        texts = _texts(seed)
        rows = remove_repeated_passages(documents(spark, texts).repartition(3)).collect()
        found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows}
        assert [found[i] for i in range(len(texts))] == _plain(texts)
        split = [(t or "").split() for t in texts]
        for r in rows:
            for p in r["passages"]:
                assert p["source"] < r["doc_id"] and p["words"] >= 13
                assert (split[r["doc_id"]][p["start"]:p["start"] + p["words"]]
                        == split[p["source"]][p["source_start"]:p["source_start"] + p["words"]])


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == docs.count()
    assert [r["n_removed"] for r in rows if r["doc_id"] is None] == [0]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
