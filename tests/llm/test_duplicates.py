"""Line, shingle and byte deduplication against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from impressa.llm import jaccard_join, line_dedup
from impressa.llm.components import connected_components
from tests.llm.corpora import ODD_TEXTS, documents


def _without_windows(texts):
    first, spans = {}, {}
    for d, text in enumerate(texts):
        lines = [(i, x.strip()) for i, x in enumerate((text or "").split("\n")) if x.strip()]
        for k in range(max(len(lines) - 2, min(len(lines), 1))):
            window = tuple(x for _, x in lines[k:k + 3])
            if first.setdefault(window, (d, lines[k][0])) != (d, lines[k][0]):
                spans.setdefault(d, set()).update(range(lines[k][0], lines[k:k + 3][-1][0] + 1))
    return [None if t is None else
            "\n".join(x for i, x in enumerate(t.split("\n")) if i not in spans.get(d, ()))
            for d, t in enumerate(texts)]


def test_repeated_lines_equal_a_plain_search(spark):
    draw = random.Random(4)
    texts = ["\n".join(draw.choice(["a", "b", "c", "", " d ", f"own {i}"]) for _ in range(draw.randrange(14)))
             for i in range(60)] + ODD_TEXTS
    rows = {r["doc_id"]: r["text"] for r in
            line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == _without_windows(texts)


def _components(texts, percent, n):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            both = len(x & sets[b])
            if x and 100 * both >= percent * (len(x) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("percent, words, block", [(90, 3, 1024), (90, 3, 3), (80, 5, 1024)])
def test_linked_groups_equal_all_pairs(spark, monkeypatch, percent, words, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block)
    draw = random.Random(percent + words)
    texts = []
    for _ in range(30):
        base = [f"v{draw.randrange(200)}" for _ in range(draw.choice([1, 2, 9, 11, 12, 13, 21, 45, 160]))]
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = f"v{draw.randrange(200)}"
            texts.append(" ".join(copy).upper() if draw.random() < 0.2 else " ".join(copy))
    texts += ODD_TEXTS
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
            jaccard_join.jaccard_components(documents(spark, texts), percent, words).collect()}
    assert [rows[i] for i in range(len(texts))] == _components(texts, percent, words)


def test_chains_of_overlapping_texts_do_not_meet_in_one_group(spark):
    draw = random.Random(8)
    text = [f"w{draw.randrange(10**6)}" for _ in range(3000)]
    # Each text starts ten words after the one before: it overlaps with seven on either side.
    texts = [" ".join(text[i:i + 80]) for i in range(0, len(text) - 80, 10)]
    groups: dict[int, set[int]] = {}
    for row in jaccard_join.meeting_groups(documents(spark, texts), 80, 5, 3).collect():
        groups.setdefault(row["lowest"], set()).add(row["doc_id"])
    assert len(groups) > 50
    assert all(max(g) - min(g) <= 7 for g in groups.values())


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_have_a_part_in_common(percent):
    draw = np.random.default_rng(percent)
    for size in [*range(1, 60), *draw.integers(60, 3000, 60).tolist()]:
        grams = draw.integers(0, 2**64, 2 * size, np.uint64)
        # The most n-grams that may be taken away or exchanged in linked sets.
        fewer = size - size * (100 - percent) // 100
        other = size * (100 - percent) // (100 + percent)
        for near in (grams[:fewer], grams[other:size + other]):
            shared = np.intersect1d(jaccard_join._part_values(np.unique(grams[:size]), percent),
                                    jaccard_join._part_values(np.unique(near), percent))
            assert len(shared) or len(near) == size and other == 0


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "x bigint, y bigint")).collect()
    assert {(r["a"], r["b"]) for r in found} == (
        {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 160)})


def _left(texts):
    raw = [(t or "").encode() for t in texts]
    first = {}
    for d, text in enumerate(raw):
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], d)
    out = []
    for d, text in enumerate(raw):
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < d:
                gone[i:i + 50] = b"\1" * 50
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone) if not g)))
    return out
