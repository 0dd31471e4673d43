"""Odd inputs: broken HTML, tables stored as folders, partial search results. All made up for the tests."""

from datetime import datetime

import pytest

from fedtox.functions.html import plain_text
from fedtox.operators import evaluation
from fedtox.sources.search_index import SearchRequestError, call_with_retries
from fedtox.streaming import jobs as streaming


@pytest.mark.parametrize(
    "html, text",
    [
        ("<a href=" + "x" * 2000 + ">kept</a>", "kept"),
        ("it&apos;s", "it's"),
        ("a &amp;lt; b", "a &lt; b"),
        ('<h2 class="ad">buy</h2><em class="big AD">buy</em>kept', "kept"),
        ('<div class="ad"><div>buy</div>now</div>kept', "kept"),
        ("<nav><nav>menu</nav>more</nav>kept", "kept"),
        ('<script>var a="<!--";</script><p>kept</p>', "kept"),
        ("<p>kept</p><script>var x=1", "kept"),
        ('<p data-class="ad">kept</p>', "kept"),
        ("@<span>sam</span><br>hi", "@sam hi"),
        (None, None),
    ],
)
def test_plain_text(html, text):
    assert plain_text(html) == text


def test_plain_text_of_broken_input_ends():
    assert "&" not in (plain_text("&#99999999;") or "")
    assert plain_text("kept <b " + "word " * 20_000).startswith("kept")


def test_streams_read_folders_of_part_files(spark, sf001, tmp_path):
    for name in ("statuses", "crawl_list"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    whole = {r["_id"] for r in streaming.stream_ingest_posts(spark, sf001).collect()}
    assert {r["_id"] for r in streaming.stream_ingest_posts(spark, str(tmp_path)).collect()} == whole != set()


@pytest.mark.parametrize("sign", [{"timed_out": True}, {"_shards": {"failed": 1}}])
def test_partial_search_results_are_retried_and_then_an_error(sign):
    answers = [(200, sign), (200, {"hits": {}})]
    assert call_with_retries(lambda *_: answers.pop(0), "u", None, {}, 3, lambda _: None) == {"hits": {}}
    with pytest.raises(SearchRequestError):
        call_with_retries(lambda *_: (200, sign), "u", None, {}, 3, lambda _: None)


def test_annotation_sample_is_exact_for_large_pools(spark):
    rows = [(f"p{i}", "m", c, 0.9 if i % 2 else 0.4) for i in range(3000) for c in ("insult", "threat")]
    got = evaluation.annotation_sample(spark.createDataFrame(rows, "_id string, model string, category string, score double"), n=25).collect()
    assert len(got) == 50 and {int(r["_id"][1:]) % 2 for r in got} == {1} and {r["pool_size"] for r in got} == {25}


def test_scores_on_a_bound_fall_in_the_bin_above(spark):
    long = spark.createDataFrame([(str(k), "m", "c", k / 100) for k in range(101)], "_id string, model string, category string, score double")
    assert [r["posts"] for r in evaluation.score_distribution(long, 100).orderBy("bin").collect()] == [1] * 99 + [2]


def test_categories_are_stripped_of_any_white_space(spark):
    rows = [("a", who, category, True, datetime(2024, 6, 12)) for who, category in (("r1", "\tInsult "), ("r2", "insult"))]
    labels = evaluation.consensus_labels(spark.createDataFrame(rows, "_id string, annotator string, category string, label boolean, annotated_at timestamp"))
    assert [(r["category"], r["source"]) for r in labels.collect()] == [("insult", "agreed")]
