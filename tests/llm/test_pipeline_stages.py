"""Single stages of the corpus pipeline on made-up rows with clashing column names."""

import corpus_pipeline


def test_near_duplicates_keep_every_column(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(2, text, "b"), (1, text, "a"), (3, "other words in here", "c"), (4, None, "d"), (5, "", "e")],
                                 "doc_id bigint, text string, _key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, text, "a"), (3, "other words in here", "c"), (4, None, "d")]


def test_repeated_passages_leave_the_rest_as_it_was(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"a\n{passage}", 9, "x"), (2, f" b\n\nc\t{passage}\n\nd  e\n", 9, "x"), (3, passage, 9, "x"), (4, None, 9, "x")],
                                 "doc_id bigint, text string, n_chars int, removed string")
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, f"a\n{passage}", 9, "x"), (2, " b\n\nc\td  e\n", 11, "x"), (4, None, 9, "x")]


def test_benchmark_passages_go_with_their_documents(spark, scratch):
    item = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([("x", 1, f"so {item} it is"), ("y", 2, "clean text"), ("z", 3, None)], "n_hit string, doc_id bigint, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [("y", 2, "clean text"), ("z", 3, None)]


def test_toxic_documents_go(spark, small_dir):
    docs = corpus_pipeline.queries.read(spark, small_dir, "documents")
    kept = corpus_pipeline.drop_toxic(spark, docs, small_dir)
    assert kept.schema.names == docs.schema.names and kept.exceptAll(docs).isEmpty()
    assert 0.8 * docs.count() < kept.count() <= docs.count()
