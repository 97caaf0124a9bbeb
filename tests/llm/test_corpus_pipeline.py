import os
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, n):
    """Made-up prose."""
    parts = ["the", "ri", "ver", "sto", "né", "gar", "den", "wal", "ked", "light", "ing", "and", "of"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def test_stages_drop_junk_copies_and_repeats(spark, scratch):
    rng = random.Random(2)
    rows = [(i, _prose(rng, rng.randint(80, 300)), "en") for i in range(200)]
    passage = _prose(rng, 60)
    rows[5] = (5, rows[5][1] + " " + passage, "en")
    rows[9] = (9, passage + " " + rows[9][1], "en")
    rows += [(300, rows[3][1], "en"), (301, None, None), (302, "12 34 " * 30, "en"), (303, "too short", "en"), (None, rows[4][1], "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], COLUMNS)
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in (*range(100), 302, 303)], "doc_id long, quality int, toxic int")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")], name
        docs = docs.checkpoint()
    kept = {r.doc_id: r for r in docs.collect()}
    assert len(kept) >= 195 and not {300, 301, 302, 303, None} & set(kept)
    assert passage in kept[5].text and passage not in kept[9].text
    assert all(r.n_chars == len(r.text) for r in kept.values())
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(kept)
