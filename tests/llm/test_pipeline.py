from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert 0.6 * before < docs.count() <= before
        before = docs.count()
        assert i == 4 or docs.columns == columns
    assert corpus_pipeline.run(spark, folder).count() == before


def test_near_copies_without_ids_or_with_shared_ids(spark):
    texts = [" ".join(f"{topic}{i}" for i in range(60)) for topic in ("tea", "sea", "pea", "key")]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("doc_id is null or doc_id != 2").distinct().collect()))


def test_copies_are_told_by_id_and_text(spark):
    tea, sea, pea = (" ".join(f"{topic}{i}" for i in range(60)) for topic in ("tea", "sea", "pea"))
    docs = spark.createDataFrame([(1, tea), (2, tea), (2, sea), (None, sea), (None, pea), (None, pea)], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("doc_id is not null and text not like 'tea%' or doc_id = 1 or text like 'pea%'").distinct().collect()))


def test_contaminated_documents_are_told_by_id_and_text(spark, scratch):
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, item), (1, "clean words"), (None, item), (None, "other words")], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert sorted(r.text for r in kept.collect()) == ["clean words", "other words"]


CLASHING = ["file", "row", "_metadata", "dropped_doc", "kept_doc", "slot", "place", "hash", "group", "doc", "fingerprint"]


def test_stages_keep_columns_of_any_name_and_accept_empty_tables(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    docs = docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in CLASHING})
    for kind, some in (("rows", docs), ("none", docs.where("false"))):
        some.write.parquet(f"{scratch}/{kind}")
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            given = spark.read.parquet(f"{scratch}/{kind}{i - 1}" if i else f"{scratch}/{kind}")
            stage(spark, given, folder).write.parquet(f"{scratch}/{kind}{i}")
            kept = spark.read.parquet(f"{scratch}/{kind}{i}")
            assert (kept.count() > 0) == (kind == "rows")
            if i < 4:
                assert kept.columns == docs.columns
                assert kept.where(" or ".join(f"`{name}` != concat('{name} ', doc_id)" for name in CLASHING)).count() == 0
