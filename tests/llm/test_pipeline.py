"""The corpus pipeline, stage by stage, on made-up documents."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("abcdefghinorstu") for _ in range(draw.randrange(2, 8))) for _ in range(3000)]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    license_line, item = "This line stands in many documents, word for word.", text(30)
    texts = {i: text(150) for i in range(20)}
    texts |= {20: texts[3], 21: texts[4] + " end", 22: "12 34 ... 56", 23: None, 24: item + " " + text(20)}
    texts |= {25 + i: f"{text(120)}\n{license_line}" for i in range(3)}
    tables = scratch("corpus")
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        stage(spark, docs, tables).write.parquet(path := scratch(name))
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "token_ids" or docs.columns == columns
        if name == "line_dedup":
            assert [r.doc_id for r in docs.filter(docs.text.contains(license_line)).collect()] == [25]
    every = set(texts)
    every = set(texts)
    assert kept["language"] == every - {22, 23}
    assert kept["line_dedup"] == every - {20, 22, 23}  # all of 20 stands in 3
    assert kept["near_dedup"] == every - {20, 21, 22, 23}
    assert kept["decontamination"] == kept["near_dedup"] - {24} == kept["token_ids"]
