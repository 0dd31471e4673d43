"""Streaming ingest across a stop and restart, and held-out accuracy of language detection."""

import os

from pyspark.sql import functions as F

from fedtox.operators import filters, language
from fedtox.plans import common, jobs
from fedtox.schemas import STATUSES
from fedtox.sources import tables
from fedtox.streaming import jobs as streaming


def _split_statuses(spark, data_dir, folder, parts):
    """Write the statuses as ``parts`` files, one per slice of row order."""
    s = tables.read_statuses(spark, data_dir).withColumn("_n", F.monotonically_increasing_id())
    s = s.withColumn("_p", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("_n")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        s.where(F.col("_p") == p).drop("_n", "_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_ingest_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    staged = _split_statuses(spark, sf001, str(tmp_path / "staged"), 4)
    hosts = tables.read_crawl_list(spark, sf001)
    sink, ck = str(tmp_path / "posts"), str(tmp_path / "ck")
    daily, ck2 = str(tmp_path / "daily"), str(tmp_path / "ck2")

    def arrive(i):
        f = next(p for p in os.listdir(staged[i]) if p.endswith(".parquet"))
        os.link(os.path.join(staged[i], f), str(src / f"{i}.parquet"))

    for i in range(2):
        arrive(i)
    streaming.run_ingest(spark, str(src), hosts, sink, ck)
    streaming.run_daily_volume(spark, str(src), hosts, daily, ck2)
    first = spark.read.parquet(sink).count()
    for i in range(2, 4):
        arrive(i)
    streaming.run_ingest(spark, str(src), hosts, sink, ck)
    streaming.run_ingest(spark, str(src), hosts, sink, ck)
    streaming.run_daily_volume(spark, str(src), hosts, daily, ck2)
    got = spark.read.parquet(sink)
    want = common.ingested(spark, sf001)
    assert 0 < first <= got.count()
    assert got.count() == got.select("_id").distinct().count()
    assert sorted(got.collect()) == sorted(want.collect())
    from fedtox.operators.trends import daily_volume

    assert sorted(spark.read.parquet(daily).collect()) == sorted(daily_volume(want).collect())


def test_language_detection_held_out_accuracy(spark, sf01):
    s = tables.read_statuses(spark, sf01).select("_id", "content", "language")
    texts = filters.drop_blank_text(jobs.extract_plaintext(jobs.distinct_statuses(s)))
    texts = texts.withColumn("lang", language.declared_label(F.col("language"))).where(F.col("language").isNotNull())
    held = F.pmod(F.xxhash64("_id"), F.lit(5)) == 0
    model = language.fit_language_model(texts.where(~held))
    test = texts.where(held)
    got = language.detect_language(test, model)
    acc = got.select(F.avg((F.col("detected_language") == F.col("lang")).cast("double"))).first()[0]
    # Declared languages are wrong for a few percent of posts, which bounds the accuracy.
    assert acc > 0.9
    assert STATUSES is not None


def _split_table(spark, path, folder, parts):
    from pyspark.sql import Window

    s = spark.read.parquet(path).withColumn("_n", F.monotonically_increasing_id())
    s = s.withColumn("_p", F.ntile(parts).over(Window.orderBy("_n")))
    out = []
    for p in range(1, parts + 1):
        d = os.path.join(folder, f"part{p}")
        s.where(F.col("_p") == p).drop("_n", "_p").coalesce(1).write.parquet(d)
        out.append(os.path.join(d, next(f for f in os.listdir(d) if f.endswith(".parquet"))))
    return out


def _rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_two_stream_jobs_resume_and_equal_bounded_results(spark, sf001, tmp_path):
    from fedtox.plans import analysis, dedup as dedup_plans
    from fedtox.streaming import scores

    src = tmp_path / "incoming"
    src.mkdir()
    posts = _split_table(spark, os.path.join(sf001, "statuses.parquet"), str(tmp_path / "sp"), 3)
    resps = _split_table(spark, os.path.join(sf001, "model_outputs.parquet"), str(tmp_path / "mp"), 3)
    hosts = tables.read_crawl_list(spark, sf001)

    def arrive(kind, files, i):
        os.link(files[i], str(src / f"{kind}-{i}.parquet"))

    daily, dck = str(tmp_path / "daily"), str(tmp_path / "dck")
    prop, pck = str(tmp_path / "prop"), str(tmp_path / "pck")

    def run():
        scores.run_daily_toxicity(spark, str(src), hosts, daily, dck, "statuses-*.parquet", "model_outputs-*.parquet")
        scores.run_propagate_scores(spark, str(src), hosts, prop, pck, "statuses-*.parquet", "model_outputs-*.parquet")

    # Responses of the last slice arrive before any post; then the job stops and resumes twice.
    arrive("model_outputs", resps, 2)
    arrive("statuses", posts, 0)
    run()
    for i in (1, 2):
        arrive("statuses", posts, i)
    arrive("model_outputs", resps, 0)
    run()
    arrive("model_outputs", resps, 1)
    run()
    run()
    got = scores.read_daily_toxicity(spark, daily)
    want = analysis.daily_mean_scores(spark, sf001)
    assert _rounded(got.collect()) == _rounded(want.select(*got.columns).collect())
    got_p = scores.read_propagated(spark, prop)
    want_p = dedup_plans.propagate_scores_exact(spark, sf001)
    assert got_p.count() == got_p.select("_id").distinct().count()
    assert _rounded(got_p.collect()) == _rounded(want_p.select(*got_p.columns).collect())


def test_category_stream_moves_earlier_days_when_a_category_changes(spark, sf001, tmp_path):
    from fedtox.plans import analysis
    from fedtox.streaming import scores

    src = tmp_path / "incoming"
    src.mkdir()
    blocklist, covenant = common.host_lists(spark, sf001)
    home, host = (F.lower(F.trim(F.col(c))) for c in ("instance", "crawled_from_instance"))
    contact = home.isin([r.host for r in blocklist.collect()]) & (home != host)
    statuses = tables.read_statuses(spark, sf001).withColumn("late", F.coalesce(contact, F.lit(False)))
    # Posts of blocklisted instances come last, so instances that they reach change their category then.
    for name, rows in (("statuses-0", statuses.where("not late")), ("statuses-1", statuses.where("late"))):
        rows.drop("late").coalesce(1).write.parquet(str(tmp_path / name))
    responses = _split_table(spark, os.path.join(sf001, "model_outputs.parquet"), str(tmp_path / "mp"), 2)
    hosts, base = tables.read_crawl_list(spark, sf001), str(tmp_path / "tables")

    def arrive(name, file):
        os.link(file, str(src / f"{name}.parquet"))
        scores.run_category_daily_toxicity(spark, str(src), hosts, (blocklist, covenant), base, str(tmp_path / "ck"))

    def part(name):
        return next(str(f) for f in (tmp_path / name).iterdir() if f.suffix == ".parquet")

    arrive("model_outputs-0", responses[0])
    arrive("statuses-0", part("statuses-0"))
    arrive("model_outputs-1", responses[1])
    before = scores.read_category_daily_toxicity(spark, base)
    assert before.where("category = 'communicating'").count() == 0 < before.count()
    arrive("statuses-1", part("statuses-1"))
    got, want = scores.read_category_daily_toxicity(spark, base), analysis.category_daily_toxicity(spark, sf001)
    assert want.where("category = 'communicating'").count() > 0
    assert _rounded(got.collect()) == _rounded(want.select(*got.columns).collect())
