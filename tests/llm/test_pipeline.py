"""The whole pipeline on a made-up corpus with toxic, repeated and leaked documents and odd columns."""

import random

import corpus_pipeline


def test_stages_follow_each_other(spark, tmp_path):
    rng = random.Random(11)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))

    item = prose(30)
    texts = [prose(80) for _ in range(300)]
    toxic = {k for k in range(300) if k % 6 == 0}
    texts = [f"{t} zonk blarg" if k in toxic else t for k, t in enumerate(texts)]      # the last words stand for insults
    extra = [texts[1], texts[1], f"{prose(20)} {item} {prose(20)}", None, ""]
    rows = [(k, t, f"s{k % 2}", "x", 1, 2) for k, t in enumerate([*texts, *extra])]
    spark.createDataFrame(rows, "doc_id long, text string, source string, _id string, _copy int, text_hash int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k in toxic)) for k in range(0, 300, 5)] + [(k, 1) for k in toxic], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(toxic & kept["toxicity"]) <= 2 and len(kept["toxicity"]) >= 250
    assert kept["near_duplicates"] == kept["toxicity"] - {300, 301, 304}
    assert kept["decontamination"] == kept["near_duplicates"] - {302}
    assert kept["mixing"] <= kept["decontamination"] - {303}

    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.collect()} <= kept["mixing"] and spark.conf.get(corpus_pipeline.BATCH_ROWS) == before
