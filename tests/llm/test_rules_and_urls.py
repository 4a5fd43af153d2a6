"""Quality rules, URL verdicts and sharding against plain versions."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest

from pyspark.sql import functions as F

from impressa.llm import quality_rules, sharding, url_filter
from impressa.llm.queries import URL_RULES
from tests.llm.corpora import ODD_TEXTS, documents, odd_documents, prose


def _figures(text):
    words = [w for w in re.split("[ \t-\r]+", text or "") if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered |= set(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if re.search("[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_figures_equal_a_plain_count(spark):
    texts = [prose(i, 40 + 11 * i) for i in range(12)]
    texts += [texts[0] + "\n" + texts[0], "a b c d e a b c d e x", "a a a a a a a", "# | $x\n# | $x\n",
              *ODD_TEXTS]
    rows = {r["doc_id"]: r for r in
            quality_rules.apply_quality_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        n, *rest = _figures(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                r["n_repeat_words"]) == (n, *rest)
        assert r["base_failed"] == (n < 10 or 100 * rest[-1] > 20 * n)
        assert not (r["base_failed"] and r["kept"])


def test_bad_lines_go_and_bad_documents_with_them(spark):
    good = prose(1, 120)
    menu = "Home | News | Sport | Contact | About us."
    texts = [good, good + "\n" + menu, "\n".join([menu] * 3 + [prose(2, 12)]),
             " ".join(w.upper() + "!!" for w in good.split())]
    out = quality_rules.apply_quality_rules(documents(spark, texts))
    rows = {r["doc_id"]: r for r in out.collect()}
    assert [rows[i]["kept"] for i in range(4)] == [True, True, False, False]
    assert rows[1]["clean_text"] == good
    assert {r["doc_id"] for r in out.where("kept").collect()} == {0, 1}


def test_url_parts_rules_and_classifier(spark):
    urls = ["http://www.Example.net/en/25?x", "https://example.net", "http://a.net/fr/1",
            "http://example.com/de/1#t", "http://x.org/fr/9", "http://notexample.com/de/",
            "no scheme", None, "http://blog.mega-casino.example.org/en/4", "http://ther.example.org/en/4",
            "x://y://z/a"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)],
                                  "page_id bigint, url string, host string")
    model = url_filter.fit_url_classifier(url_filter.labelled_urls(spark))
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
            for r in url_filter.judge_urls(pages, URL_RULES, model).collect()}
    assert rows == {
        0: ("www.example.net", "/en/25", "example.net/en/", "allow"),
        1: ("example.net", "", None, "allow"),
        2: ("a.net", "/fr/1", "net/", "block"),
        3: ("example.com", "/de/1", "example.com/de/", "block"),
        4: ("x.org", "/fr/9", "org/fr/", "allow"),
        5: ("notexample.com", "/de/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("blog.mega-casino.example.org", "/en/4", None, "block"),
        9: ("ther.example.org", "/en/4", None, "allow"),
        10: ("y:", "//z/a", None, "allow")}


def test_a_new_shard_only_takes_and_slots_have_no_gaps(spark):
    records = spark.range(5000).withColumnRenamed("id", "doc_id")
    rows = sharding.shard_records(records, "doc_id", [1, 1, 2], [1, 1, 2, 1]).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert all(abs(sizes[s] - 5000 * w / 4) < 200 for s, w in enumerate((1, 1, 2)))
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))


def test_odd_rows_are_sharded_too(spark):
    docs = odd_documents(spark)
    rows = sharding.shard_records(docs.drop("text"), "doc_id", [1.0, 1.0]).collect()
    assert len(rows) == docs.count()
    assert sharding.shard_records(docs.limit(0), "doc_id", [1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(docs["doc_id"], [])


def test_checksums_are_unsigned(spark):
    assert spark.sql("SELECT crc32('ab')").first()[0] == zlib.crc32(b"ab")


def test_classifier_judges_urls_it_has_not_seen(spark):
    labelled = url_filter.labelled_urls(spark).cache()
    held_out = F.pmod(F.xxhash64("url"), F.lit(4)) == 0
    model = url_filter.fit_url_classifier(labelled.where(~held_out))
    rest = labelled.where(held_out).withColumn("page_id", F.monotonically_increasing_id()).cache()
    verdicts = url_filter.judge_urls(rest, [], model).join(rest, "page_id")
    right = (F.col("verdict") == "block") == (F.col("blocked") == 1)
    assert verdicts.agg(F.avg(right.cast("int"))).first()[0] >= 0.9
    harmless = ["https://shop.example/essex-county", "https://www.alphabet-school.example/term"]
    pages = spark.createDataFrame(list(enumerate(harmless)), "page_id int, url string")
    assert {r["verdict"] for r in url_filter.judge_urls(pages, [], model).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), [], model).count() == 0
