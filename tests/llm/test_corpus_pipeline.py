import random
from collections import Counter

import corpus_pipeline


def test_stages_take_effect_and_leave_clean_documents(spark, workdir):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    passage, base = text(30), text(80)
    rows = [(k, text(60), "s1") for k in range(50)]
    rows += [(100, base, "s2"), (101, base, "s2"), (102, base + " more", None), (103, text(20) + " " + passage, "s1"), (104, "too short", "s1")]
    rows += [(105, None, "s1"), (106, "", None), (0, rows[0][1], "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'en' AS lang", "1L AS n_chars")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, workdir)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        ids.append(Counter(r.doc_id for r in docs.collect()))
    good = {*range(50), 100}
    assert set(ids[0]) == good | {101, 102, 103} and ids[0][0] == 2
    assert ids[1] == Counter(good | {103})
    assert ids[2] == Counter(good)
    assert set(ids[3]) <= good and max(ids[3].values()) <= 3 and ids[3] == ids[4]
    result = corpus_pipeline.run(spark, workdir)
    assert result.columns == ["doc_id", "text", "source", "lang", "n_chars", "shard", "slot"]
    assert Counter(r.doc_id for r in result.collect()) == ids[4]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{workdir}/documents.parquet").limit(0), workdir).count() == 0


def test_columns_and_other_texts_under_an_id_stay(spark, workdir):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    copied, other = text(60), text(60)
    rows = [(1, copied, 7), (2, copied, 8), (2, other, 9), (3, text(60), 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int").selectExpr(
        "*", "'en' lang", "'a' source", "size + 1 n_words", "size + 2 n_hit", "size + 3 target", "size + 4 kept"
    )
    spark.createDataFrame([(1, text(30))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    want = {tuple(r) for r in docs.collect() if r.size != 8}
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert {tuple(r) for r in docs.collect()} == want
