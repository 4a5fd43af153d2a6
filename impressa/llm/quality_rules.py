"""Line-first cleaning of documents, and rejection of those that lose too much.

Every line is judged on its own: lines of symbols, shouting, navigation bars,
boilerplate and lines without closing punctuation go. A document is rejected
if its base figures fail or if too small a part of its words is left.

Everything is one projection of built-in functions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Phrases of page furniture, matched in lower-cased lines.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "lorem ipsum", "click here", "sign up for our",
    "subscribe to our newsletter", "skip to content",
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose. Lines without a word pass: they are only spacing."""
    blank = ~line.rlike(r"[^\x20\x09-\x0D]")
    letters = F.length(F.regexp_replace(line, r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(line, r"[^\p{Lu}]+", ""))
    symbols = F.length(F.regexp_replace(line, f"[^{SYMBOLS}]+", ""))
    # A paragraph cut off in the middle of a sentence still has whole ones before.
    closed = (line.rlike(r"""[.!?:;…。！？]["'”’»)\]]*[\x20\x09-\x0D]*$""")
              | (F.regexp_count(line, F.lit(r"\p{L}[.!?][\x20\x09]+\p{Lu}")) >= 2))
    shouting = (capitals * 2 > letters) & (letters >= 12)
    navigation = F.regexp_count(line, F.lit(r"[\x20\x09][|>»›•][\x20\x09]")) >= 3
    boilerplate = F.lower(line).rlike("|".join(BOILERPLATE))
    noisy = symbols * 20 > F.length(line)
    return blank | (closed & ~noisy & ~shouting & ~navigation & ~boilerplate)


def _without_empty(words: Column) -> Column:
    return F.filter(words, lambda w: w != "")


def _pairs(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def apply_quality_rules(docs: DataFrame, min_left_percent: int = 50) -> DataFrame:
    """One row per document: doc_id, figures, base_failed, kept, clean_text.

    `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (lines with a word that equal an earlier line), `n_repeat_words` (words in
    five-word windows that occur twice or more in the text). `base_failed`:
    under 10 words, or over 20 % of them in such windows. `kept`: neither
    base_failed nor fewer than `min_left_percent` of the words in passing
    lines. `clean_text` holds the passing lines. A NULL text has no words.
    Other columns are ignored and repeated rows stay.

    Each step is a projection of its own, so that Spark computes the arrays
    that several later columns read only once per row.
    """
    # An ordinary text has words of a few letters; equal five-word windows are
    # found by 64-bit hashes within one text, in time proportional to it.
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("_text")).select(
        "doc_id", "_text", _without_empty(F.split("_text", BLANKS)).alias("_words"),
        F.split("_text", "\n").alias("_lines"))
    cleaned = split.select(
        "doc_id", "_text", F.size("_words").alias("_n"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_h1"),
        F.filter("_lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_worded"),
        F.array_join(F.filter("_lines", line_passes), "\n").alias("clean_text"))

    def later(name: str, by: int) -> Column:
        return F.slice(name, by + 1, F.greatest("_n", F.lit(1)))

    pairs = cleaned.select("*", _pairs(F.col("_h1"), later("_h1", 1)).alias("_h2"))
    fours = pairs.select("*", _pairs(F.col("_h2"), later("_h2", 2)).alias("_h4"))
    windows = fours.select("*", F.slice(
        _pairs(F.col("_h4"), later("_h1", 4)), 1,
        F.greatest(F.col("_n") - (REPEAT_WINDOW - 1), F.lit(0))).alias("_windows"))
    # Sorting brings equal windows together; only texts that have some pay for it.
    order = windows.select("*", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .alias("_order"))
    starts = order.select("*", F.sort_array(F.transform(
        F.filter("_order", lambda x, k: (
            (x["h"] == F.get(F.col("_order"), k - 1)["h"])
            | F.coalesce(x["h"] == F.get(F.col("_order"), k + 1)["h"], F.lit(False)))),
        lambda x: x["i"])).alias("_starts"))
    # A window covers its five words, less what the next one covers as well.
    covered = F.aggregate(
        F.zip_with("_starts", F.slice("_starts", 2, F.greatest("_n", F.lit(1))),
                   lambda a, b: F.when(a.isNotNull(), F.least(F.lit(REPEAT_WINDOW), b - a))),
        F.lit(0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    figures = starts.select(
        "doc_id", "clean_text", F.col("_n").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", BLANKS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(_without_empty(F.split("clean_text", BLANKS))).alias("_left"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    enough = 100 * F.col("_left") >= min_left_percent * F.col("n_words")
    # Rows from a generator stop Spark from pushing a later filter on `kept` down
    # through the steps above, where it would repeat all of them.
    return figures.select(F.inline(F.array(F.struct(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & enough).alias("kept"), "clean_text"))))
