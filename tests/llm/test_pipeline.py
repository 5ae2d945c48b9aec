"""The whole corpus pipeline on a small made-up corpus."""

import corpus_pipeline
from tests.llm.corpus import documents, text


def test_every_stage_takes_effect(spark, tmp_path):
    clean = [text(i, 120) for i in range(30)]
    passage = text(77, 25)
    # Made-up address; near and exact copies, a benchmark passage, an empty and a letterless text.
    texts = [*clean, clean[0], clean[1] + " more", None, "12 34", f"{text(50, 30)} {passage} {text(51, 30)}", text(60, 40) + " write to a.b@x.org"]
    documents(spark, texts, clash=False).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = after
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == set(range(len(texts))) - {32, 33}
    assert 30 not in kept[1] and set(range(30)) <= kept[1]
    assert kept[1] - kept[2] == {34} and kept[3] == kept[2]
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == kept[3] and rows[35].decoded.endswith("write to [EMAIL]") and rows[5].decoded == clean[5]
