"""The pipeline on a small made-up corpus with one planted case per stage."""

import random

import corpus_pipeline


def test_each_stage_removes_its_own_cases(spark, tmp_path):
    pick = random.Random(5)
    def prose(size):
        return " ".join(f"{pick.choice('abcdefgh')}{pick.randrange(500)}" for _ in range(size))
    texts = [prose(6000 if i == 2 else 120) for i in range(300)]
    toxic = {i for i in range(300) if i % 5 == 0}
    texts = [t + " Badword nastyword" * (i in toxic) for i, t in enumerate(texts)]
    item = prose(20)
    texts += [texts[1].upper(), texts[2] + ".", prose(50) + " " + item, None]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, counts = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        counts.append(left.count())
    assert counts == [244, 243, 242, 241]
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {*range(304)} - toxic - {1, 301, 302}


def test_odd_tables(spark, tmp_path):
    """Repeated rows, null texts and columns with the operators' own names; then no rows at all."""
    schema = "doc_id long, text string, score string, shard int, `key` string"
    docs = spark.createDataFrame([(1, "a b c", "x", 1, "k"), (1, "a b c", "x", 1, "k"), (2, None, None, None, None),
                                  (None, "d e f", "y", 2, "k")], schema)
    for name, rows in (("odd", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        for table, columns in (("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
            spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, len(r.ids) > 0) for r in found) == [
        (False, 1, True), (False, 2, False), (True, 0, True)]
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
