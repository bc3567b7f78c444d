import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_in_turn(spark, documents, stored):
    """The credential in the texts is made up for this test."""
    item = " ".join(f"b{i}" for i in range(30))
    texts = ["the first text of all with some more words", "The first text of all with some more words", None, "...", f"see {item} there", "a token=abcdefgh1 here", "last one"]
    folder = stored(documents=documents(texts), benchmark=spark.createDataFrame([(1, item)], "item_id long, text string"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[0, 1, 4, 5, 6], [0, 4, 5, 6], [0, 5, 6], [0, 5, 6]]
    assert {r.doc_id: r.text for r in docs.collect()}[5] == "a [SECRET] here"
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect()) == [0, 5, 6]


def test_columns_of_the_caller_stay(spark, documents, stored):
    own = {"score": F.lit("my score"), "lang_pred": F.lit(5), "ambiguous": F.col("doc_id") * 2, "_row": F.lit("r"), "column0": F.lit(1.5)}
    texts = [" ".join(f"{k}w{i}" for i in range(20)) for k in "abc"]
    folder = stored(documents=documents(texts), benchmark=spark.createDataFrame([(1, "not in any of the texts here")], "item_id long, text string"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(own)
    wanted = sorted(map(tuple, docs.collect()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns[-5:] == list(own) and sorted(map(tuple, docs.collect())) == wanted, name


def test_texts_reach_python_in_small_batches(spark, documents, stored):
    folder = stored(documents=documents([f"{k} " + "long text " * 100_000 for k in range(12)]))
    docs = spark.read.parquet(f"{folder}/documents.parquet").coalesce(1)
    corpus_pipeline.mask_secrets(spark, docs, folder)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    # The last text of a batch may exceed the limit.
    assert max(r["size"] for r in docs.select("text").mapInArrow(sizes, "size long").collect()) < corpus_pipeline.BATCH_BYTES + 2_000_000
