"""The corpus pipeline from raw documents to packed sequences, on small invented texts."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    good = [" ".join(rng.choice(words) for _ in range(rng.randint(80, 200))) for _ in range(60)]
    texts = good + good[:20] + [f"{t} more" for t in good[20:30]] + ["too short", "", None] * 5
    texts[0] += " someone@mail.example"         # a made-up address
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    assert set(kept["quality rules"]) == {i for i, t in enumerate(texts) if t and len(t.split()) >= 50}
    assert set(kept["near duplicates"]) == set(range(60))
    assert set(kept["personal data"]) == set(kept["near duplicates"])
    assert not any("@" in text for text in kept["personal data"].values())
    assert set(kept["source mix"]) <= set(kept["personal data"])

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == set(kept["source mix"])


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
