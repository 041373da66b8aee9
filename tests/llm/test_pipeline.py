"""The corpus pipeline on a small corpus made up for this test."""

from __future__ import annotations

import corpus_pipeline
from wardstar.llm.tables import stored


def test_stages_take_effect_and_keep_clean_documents(spark, corpus, tmp_path):
    clean = {i: "\n".join(f"own line {i} {k} about topic {i * 7 + k}" for k in range(6)) for i in range(1, 13)}
    shared = "\n".join(f"a line of the shared passage number {k}" for k in range(4))
    leak = "these ten words stand in the benchmark and nowhere else"
    rows = [*clean.items(), (20, clean[1]), (21, f"start of one\n{shared}"), (22, f"start of two\n{shared}")]
    rows += [(23, clean[5].replace("own", "other") + " " + leak), (24, "you are an idiot and a moron"), (25, None)]
    docs = corpus(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    toxic, lines, near, bench, _ = seen
    assert 24 not in toxic and len(toxic) == len(rows) - 1
    assert lines[22] == "start of two" and lines[21] == dict(rows)[21] and not lines[20]
    assert len({20, 25} & set(near)) == 1  # both are empty by now
    assert leak in near[23] and leak not in bench[23]
    assert all(bench[i] == text for i, text in clean.items())
    assert set(corpus_pipeline.run(spark, str(tmp_path)).columns) == set(docs.columns)
