import corpus_pipeline
from samples import prose


def test_stages_keep_columns_and_end_in_sequences(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    first = corpus_pipeline.drop_copies(spark, docs, f"{data_dir}/sf0.001")
    assert first.columns == docs.columns and 0 < first.count() <= docs.count()
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count()


def test_rows_are_dropped_one_by_one_whatever_their_ids(spark, make_docs, data_dir):
    folder = f"{data_dir}/sf0.001"
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    docs = make_docs([(1, item), (1, prose(1, 50)), (None, item), (None, prose(2, 50))])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, prose(1, 50)), (None, prose(2, 50))}
    assert kept.columns == docs.columns
    near = make_docs([(5, prose(3, 50)), (5, prose(3, 50).upper()), (None, prose(3, 50).title()), (5, prose(4, 50)),
                      (None, prose(5, 50)), (None, prose(5, 50).upper()), (2, prose(6, 50)), (1, prose(6, 50).upper())])
    kept = corpus_pipeline.drop_near_copies(spark, near, folder)
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == sorted(
        [(5, prose(3, 50)), (5, prose(4, 50)), (0, prose(5, 50)), (1, prose(6, 50))])
    assert kept.columns == near.columns


def test_whole_documents_reach_workers_in_batches_limited_by_size(spark, make_docs, data_dir):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.pack):
        spark.conf.unset(limit)
        stage(spark, make_docs([(1, prose(1, 50))]), f"{data_dir}/sf0.001")
        assert int(spark.conf.get(limit)) == 4 << 20
