"""The whole preparation of a small corpus, stopped once and resumed. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline


def test_stages_take_effect_and_a_stopped_run_resumes(spark, scratch, monkeypatch):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + "."
    base, item = text(80), text(20)
    docs = {1: base, 2: base, 3: base + " end", 4: "too short", 5: text(50) + " " + item, 6: text(60) + " password = hunter2secret", 7: text(300), 8: None}
    spark.createDataFrame([(i, t, "en", f"host{i}", len(t or "")) for i, t in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    runs = []

    def watched(name, stage, broken=()):
        def work(*given):
            runs.append(name)
            if name in broken:
                raise KeyboardInterrupt
            return stage(*given)
        return name, work

    stages = corpus_pipeline.STAGES
    names = [name for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage, broken=names[3:4]) for stage in stages])
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, scratch, f"{scratch}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in stages])
    result = corpus_pipeline.run(spark, scratch, f"{scratch}/run")
    assert runs == names[:4] + names[3:]  # finished stages aren't repeated
    assert sorted(r.doc_id for r in result.collect()) == [1, 6, 7]
    masked = spark.read.parquet(f"{scratch}/run/{names[3].replace(' ', '-')}")
    assert masked.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id: r.text for r in masked.collect()} == {1: docs[1], 6: docs[6].replace("password = hunter2secret", "[SECRET]"), 7: docs[7]}
