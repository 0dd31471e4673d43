"""The stages of the training corpus on small tables. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _id string, _keep string, _best string, token_ids string"
INSULTS = "you worthless stupid idiot moron shut up"
LINE = "This notice stands at the end of many pages and is long enough to count."


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randrange(3, 9))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "a", "b", "c", "d") for i, t in enumerate(texts)], COLUMNS).repartition(3)


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """40 clean documents, 40 toxic ones, two near copies, a leak, six documents that share a line, and empty ones."""
    path = str(tmp_path_factory.mktemp("corpus"))
    clean, toxic = [prose(i) for i in range(40)], [f"{prose(100 + i, 12)} {INSULTS} {INSULTS}" for i in range(40)]
    base, item = prose(900, 200), prose(901, 40)
    texts = [*clean, *toxic, base, f"{base} end", f"{prose(902)} {item} {prose(903)}", *[f"{prose(910 + i)}\n{LINE}" for i in range(6)], None, ""]
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(40 <= i < 80)) for i in range(80)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, prose(904, 40))], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_keeps_the_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = set(range(91))
    assert set(ids(corpus_pipeline.drop_toxic(spark, docs, folder))) == everything - set(range(40, 80))
    assert set(ids(corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id not between 40 and 79"), folder))) == everything - set(range(40, 80)) - {81}
    assert set(ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder))) == everything - {82}


def test_a_shared_line_stays_in_the_last_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert got.columns == docs.columns
    assert ids(got.where(F.col("text").contains(LINE))) == [88]
    assert got.where("n_chars <> length(text)").count() == 0
    assert ids(got) == list(range(91))


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_whole_run(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert set(ids(got)) == set(range(91)) - set(range(40, 83)) | {80}
    assert got.schema["token_ids"].dataType.simpleString() == "array<int>"
    assert got.where("size(token_ids) = 0 and text <> ''").count() == 0
    assert got.where("size(other_segmentations) < 3 and text <> ''").count() == 0
