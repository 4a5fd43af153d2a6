"""The whole pipeline on a small corpus the test writes."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpora import prose


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    clean = {i: prose(i, 120 + i) for i in range(12)}
    item = prose(500, 40)
    passage = "\n".join(prose(600 + i, 14) for i in range(4))
    texts = dict(clean)
    texts[20] = " ".join(w.upper() + "!!" for w in clean[0].split())  # shouting
    texts[21] = clean[1].replace("\n", " ") + " Tail."  # a near copy with other lines
    texts[22] = prose(22, 90) + "\n" + item  # a leaked benchmark item
    texts[3] += "\n" + passage
    texts[23] = prose(23, 200) + "\n" + passage  # a passage of document 3
    texts[24] = None
    spark.createDataFrame(
        [(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
        "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        columns, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{name}")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        kept.append({r["doc_id"]: r for r in docs.collect()})
    assert set(kept[0]) == set(texts) - {20, 24}
    assert set(kept[1]) == set(kept[0]) and passage in kept[1][3]["text"]
    assert passage.split("\n")[1] not in kept[1][23]["text"]
    assert set(kept[2]) == set(kept[1]) - {21}
    assert set(kept[3]) == set(kept[2]) - {22} and set(kept[4]) == set(kept[3])
