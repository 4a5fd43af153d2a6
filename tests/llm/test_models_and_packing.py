"""The classifier, leak search, license scan and packing."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from impressa.llm import decontamination, license_scan, packing, quality_classifier
from tests.conftest import data_root
from tests.llm.corpora import ODD_TEXTS, documents, odd_documents, prose


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_held_out_accuracy(spark):
    folder = f"{data_root()}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    model = quality_classifier.fit_quality_classifier(docs, labels.where(third != 1))
    rows = (quality_classifier.score_quality(docs, model)
            .join(labels.where(third == 1), "doc_id").collect())
    assert len(rows) > 50
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in rows]) > 0.95


def test_scores_of_odd_rows_and_without_labels(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    model = quality_classifier.fit_quality_classifier(docs, labels)
    rows = quality_classifier.score_quality(docs, model).collect()
    assert len(rows) == docs.count() and {r["score"] for r in rows} == {0.5}


def test_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(1).random((2000, 3))
    y = ((x[:, 0] > 0.4) ^ (x[:, 1] > 0.7)).astype(float)
    model = quality_classifier.fit_trees(x[:1500], y[:1500])
    assert np.mean((model.probability(x[1500:]) >= 0.5) == y[1500:]) > 0.97


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = [prose(1000 + i, 24 + 4 * i) for i in range(10)]
    texts = [prose(i, 150 + i) for i in range(60)]
    for i, item in enumerate(items):
        words = item.split()
        texts[3 * i] += "\n" + item
        texts[3 * i + 1] = " ".join(words).upper().replace(".", " -") + " " + texts[3 * i + 1]
        words[len(words) // 2] = "other"  # one word of the item replaced
        texts[3 * i + 2] += " " + " ".join(words)
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(99, None), (98, "")],
                                      "item_id bigint, text string")
    rows = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(d, d // 3) for d in range(30)}
    odd = odd_documents(spark)
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(odd.limit(0), benchmark.limit(0)).count() == 0


def test_the_latent_space_holds_the_words_of_every_document(spark):
    rare = [f"rare{i} word{i} here{i}" for i in range(20)]
    common = spark.range(25_000).selectExpr("id AS doc_id", "'the same few words' AS text")
    latent = decontamination.fit_latent_space(common.union(documents(spark, rare)))
    for text in rare:
        words = next(decontamination.hash_words(pa.array([text]), marks=False))
        vectors = latent[(words.hashes % np.uint64(decontamination.BUCKETS)).astype(int)]
        assert (np.abs(vectors).max(axis=1) > 0).all()


def test_rows_are_summed_by_group():
    draw = np.random.default_rng(4)
    matrix, rows = draw.integers(0, 9, (50, 3)).astype(float), draw.integers(0, 50, 400)
    begins = np.array([0, 1, 2, 34, 66, 99, 300])
    for width in (1, 16, 400):
        assert (decontamination.sum_groups(matrix, rows, begins, width)
                == np.add.reduceat(matrix[rows], begins)).all()


def test_common_subsequence_equals_the_table():
    draw = random.Random(2)
    for _ in range(50):
        a, b = ([draw.randrange(6) for _ in range(draw.randrange(1, 90))] for _ in range(2))
        masks = {}
        for i, x in enumerate(a):
            masks[x] = masks.get(x, 0) | 1 << i
        row = [0] * (len(a) + 1)
        for x in b:
            last = row
            row = [0]
            for i, y in enumerate(a):
                row.append(last[i] + 1 if x == y else max(last[i + 1], row[i]))
        assert decontamination.common_subsequence(masks, len(a), b) == row[-1]


def test_notices_are_found_with_their_places(spark):
    gpl = "This work is licensed\n under the GNU general public license version 3"
    texts = [f"Intro words here. {gpl}. More.", "Licensed under the Apache License, Version 2.0.",
             "Released under the MIT License. All rights reserved.", prose(3, 80),
             "A licensed plumber under the bridge.", *ODD_TEXTS]
    rows = {r["doc_id"]: r["licenses"] for r in
            license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [[x["license"] for x in rows[i]] for i in range(5)] == [
        ["GPL-3.0"], ["Apache-2.0"], ["MIT", "all-rights-reserved"], [], []]
    place = rows[0][0]
    assert texts[0][place["start"]:place["start"] + place["length"]] == gpl
    assert not any(rows[i] for i in range(5, len(texts)))
    assert license_scan.scan_licenses(odd_documents(spark)).count() == len(ODD_TEXTS) + 2


@pytest.mark.parametrize("text, licenses", [
    ("Released under the BSD License.", ["BSD"]),
    ("Licensed under the ISC License.", ["ISC"]),
    ("Licensed under the Zed License.", []),  # a made-up name
    ("Licensed under the MIT-style License.", []),
    ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU Lesser General Public License, version 2.", []),
    ("Intro. (c) A. All rights reserved. (c) B. All rights reserved. More.", ["all-rights-reserved"] * 2),
    ("All rightſ reſerved.", []),
])
def test_words_that_tell_licenses_apart_decide(text, licenses):
    finder = license_scan.NoticeFinder(license_scan.NOTICES, 0.8)
    assert [x[0] for x in finder.find(text)] == licenses


def test_every_listed_notice_is_found_wrapped_edited_and_repeated():
    finder = license_scan.NoticeFinder(license_scan.NOTICES, 0.8)
    for name, notices in license_scan.NOTICES.items():
        for notice in notices:
            plain = notice.replace("{", "").replace("}", "")
            words = plain.split()
            if len(words) > 12:
                words[1] = "changed"
            wrapped = "\n * ".join(" ".join(words[i:i + 7]) for i in range(0, len(words), 7))
            text = f"Words of the license before.\n{wrapped}\nAnd the others.\n{plain}\n{plain}"
            assert [x[0] for x in finder.find(text)] == [name] * 3, text


def test_alignment_of_distinct_words_is_the_longest_common_subsequence():
    draw = random.Random(8)
    for _ in range(200):
        text, template = (draw.sample(range(14), draw.randrange(12)) for _ in range(2))
        last = [0] * (len(template) + 1)
        for x in text:
            row = [0]
            for i, y in enumerate(template):
                row.append(last[i] + 1 if x == y else max(last[i + 1], row[i]))
            last = row
        aligned = license_scan.patience_align(text, template)
        assert all(text[i] == template[j] for i, j in aligned)
        assert all(i < k and j < m for (i, j), (k, m) in zip(aligned, aligned[1:]))
        assert len(aligned) == last[-1]


def test_alignment_anchors_on_unique_words():
    text, template = "x the a b the c d the".split(), "the a the c the".split()
    aligned = license_scan.patience_align(text, template)
    assert [text[i] for i, _ in aligned] == [template[j] for _, j in aligned]
    assert {template[j] for _, j in aligned} >= {"a", "c"}


def test_curve_visits_neighbours():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_remembered_words_give_the_tokenizers_ids(tokenizer_file):
    tokenizer = packing.DocumentTokenizer(tokenizer_file)
    texts = ["", " ", "  ", " a", "a ", "a  b", "a\n b", "a \nb", "\n", "don't it's 12,5 é x", "a\u3000b c",
             "\ta b", " \n\n x y", prose(1, 50), *[t for t in ODD_TEXTS if t]]
    for ids, text in zip(tokenizer.encode(texts), texts, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.tokenizer.encode(
            text, add_special_tokens=False).ids


def test_packing_round_trip(spark, tokenizer_file):
    texts = [prose(i, 20 + 37 * i) for i in range(40)] + [prose(5, 205)] * 30
    docs = documents(spark, texts).unionByName(odd_documents(spark).select("doc_id", "text"))
    pieces = packing.pack_along_curve(docs, tokenizer_file, 256).collect()
    tokenizer = packing.DocumentTokenizer(tokenizer_file)
    sequences, of_docs = {}, {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] > 0
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        of_docs.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"]), p["doc_tokens"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0  # full, or a power of two
    for doc_id, text in enumerate(texts):
        found = b"".join(ids for _, ids, _ in sorted(of_docs[doc_id]))
        assert found == tokenizer.encode([text])[0] + bytes(4)
        assert of_docs[doc_id][0][2] == len(found) // 4
    assert packing.pack_along_curve(docs.limit(0), tokenizer_file).count() == 0


def test_first_words_of_lines_are_remembered_apart(tokenizer_file):
    texts = ["One line.\nThe next\nThe last", "a\nb \nc\n d\n\ne\n", "\nf g\t\nh", "i\n'll j\r\nk\n\u4e2d \u00e9\n1"]
    tokenizer = packing.DocumentTokenizer(tokenizer_file)
    assert tokenizer.encode(texts) == tokenizer._whole(texts)
    assert tokenizer.words["\nThe"]
