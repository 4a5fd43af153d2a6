"""Small corpora for the tests; all texts are made up here."""

from __future__ import annotations

import random

#: Rows that every operator must take: no text, blanks only, odd characters,
#: one very long text, a text given twice, and a row without a key.
ODD_TEXTS = [None, "", "  \n\t ", "x", "É\u00a0ç\u3000\U0001f600 \x00 ok.", "word " * 30_000,
             "Twice the same text.", "Twice the same text."]


def odd_documents(spark, first: int = 9000):
    """ODD_TEXTS as documents, with columns whose names operators use for their results."""
    rows = [(first + i, t, "clash", i, True) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[-1], (None, "A row without a key.", "clash", 0, None)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, shard string, n_words int, kept boolean")


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Sentences of made-up words, a few to a line."""
    draw = random.Random(seed)
    out = []
    for i in range(words):
        word = f"w{draw.randrange(vocabulary)}a"
        out.append((word.capitalize() if i % 9 == 0 else word)
                   + ((".\n" if i % 27 == 26 else ". ") if i % 9 == 8 else " "))
    return "".join(out).strip(" \n").rstrip(".") + "."
