"""Score mapping, statistics, evaluation metrics and time-series rules on hand-built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fedtox.operators import evaluation, moderation, scoring, trends
from fedtox.schemas import MODEL_OUTPUTS, SCORE_COLUMNS


def test_scores_to_columns_rules(spark):
    t = dt.datetime(2024, 6, 1)
    rows = [
        ("1", "original", [Row(label="toxic", score=0.9), Row(label="other", score=0.4)], t),
        ("2", "unbiased", [Row(label="toxicity", score=float("nan"))], t),
        ("3", "unbiased", None, t),
        ("4", "unbiased", [Row(label="toxicity", score=0.1)], t),
        ("4", "unbiased", [Row(label="toxicity", score=0.7)], t + dt.timedelta(days=1)),
        ("5", "mystery", [Row(label="toxicity", score=0.7)], t),
        ("6", "remote", [Row(label="PROFANITY", score=0.3)], t),
    ]
    out = {(r._id, r.model): r for r in scoring.scores_to_columns(spark.createDataFrame(rows, MODEL_OUTPUTS)).collect()}
    o = out[("1", "original")]
    assert [o[c] for c in SCORE_COLUMNS] == [0.9, 0.0, 0.0, 0.0, 0.0, 0.0, None]
    assert out[("2", "unbiased")].toxicity is None and out[("2", "unbiased")].threat == 0.0
    assert all(out[("3", "unbiased")][c] is None for c in SCORE_COLUMNS)
    assert out[("4", "unbiased")].toxicity == 0.7
    assert ("5", "mystery") not in out
    assert out[("6", "remote")].obscenity == 0.3


def test_binarize(spark):
    df = spark.createDataFrame([("a", "m", "c", s) for s in (0.5, 0.5001, float("nan"), None)], "_id string, model string, category string, score double")
    assert [r.predicted for r in evaluation.binarize_scores(df).collect()] == [False, True, None, None]


def test_box_statistics(spark):
    vals = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 5, 100)], "category string, value double")
    r = moderation.category_summary(vals).first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker) == (2.25, 3.5, 4.75, 1.0, 5.0)


def test_welch_and_cohens_d(spark):
    vals = spark.createDataFrame(
        [("a", float(v)) for v in (1, 2, 3, 4, 5)] + [("b", float(v)) for v in (2, 4, 6, 8, 10, 12)] + [("c", 1.0)],
        "category string, value double",
    )
    t = {(r.group_a, r.group_b): r for r in moderation.welch_t_test(vals, [("a", "b"), ("a", "c"), ("a", "empty")]).collect()}
    assert t[("a", "b")].t == pytest.approx(-2.3764, abs=1e-4)
    assert t[("a", "b")].df == pytest.approx(6.9723, abs=1e-4)
    assert t[("a", "c")].t is None and t[("a", "empty")].n_b == 0
    d = {(r.group_a, r.group_b): r for r in moderation.cohens_d(vals, [("a", "b"), ("a", "c")]).collect()}
    assert d[("a", "b")].d == pytest.approx(-1.3416, abs=1e-4) and d[("a", "b")].size == "very large"
    assert d[("a", "c")].d is None


@pytest.mark.parametrize("t,df,p", [(2.264, 14.26, 0.0397), (2.653, 593.07, 0.0082), (4.939, 660.15, 1.0e-6), (1.784, 14.30, 0.0957)])
def test_published_p_values(spark, t, df, p):
    from fedtox.functions.stats import student_t_two_sided_p

    got = spark.range(1).select(student_t_two_sided_p(F.lit(t), F.lit(df)).alias("p")).first().p
    assert got == pytest.approx(p, rel=0.05)


def test_kappa_and_consensus(spark):
    rows = []
    combos = [(True, True)] * 20 + [(True, False)] * 5 + [(False, True)] * 10 + [(False, False)] * 15
    for i, (a, b) in enumerate(combos):
        rows += [(str(i), "r1", "Toxicity ", a), (str(i), "r2", "toxicity", b)]
    rows += [("20", "review", "toxicity", False), ("20", "r1", "insult", True), ("20", "r2", "insult", None)]
    t = dt.datetime(2024, 6, 1)
    df = spark.createDataFrame([(*r, t) for r in rows], "_id string, annotator string, category string, label boolean, annotated_at timestamp")
    k = {r.category: r for r in evaluation.cohens_kappa(df).collect()}
    assert k["toxicity"].kappa == pytest.approx(0.4)
    c = {(r._id, r.category): r for r in evaluation.consensus_labels(df).collect()}
    assert c[("0", "toxicity")].source == "agreed"
    assert (c[("20", "toxicity")].label, c[("20", "toxicity")].source) == (False, "review")
    assert sum(1 for v in c.values() if v.source == "open") == 14 + 1
    assert c[("20", "insult")].source == "open"


# Confusion counts worked back from published precision, recall and support (TP, FP, FN).
PUBLISHED_COUNTS = {
    "toxicity": (90, (79, 85, 11), (87, 97, 3), (81, 73, 9)),
    "severe_toxicity": (10, (2, 15, 8), (0, 0, 10), (3, 14, 7)),
    "obscenity": (78, (73, 46, 5), (68, 38, 10), (72, 45, 6)),
    "threat": (18, (9, 12, 9), (13, 19, 5), (14, 15, 4)),
    "insult": (42, (20, 44, 22), (31, 51, 11), (28, 45, 14)),
    "identity_attack": (15, (11, 24, 4), (12, 17, 3), (13, 29, 2)),
    "sexually_explicit": (21, (0, 0, 21), (10, 20, 11), (17, 21, 4)),
}


def test_published_weighted_f1(spark):
    rows = []
    for cat, (_, *models) in PUBLISHED_COUNTS.items():
        for model, (tp, fp, fn) in zip(("original", "unbiased", "remote"), models):
            if model == "original" and cat == "sexually_explicit":
                continue
            rows.append((model, cat, tp, fp, fn, 253 - tp - fp - fn))
    m = evaluation.metrics_from_counts(spark.createDataFrame(rows, "model string, category string, tp long, fp long, fn long, tn long"))
    w = {r.model: r.weighted_f1 for r in evaluation.weighted_f1(m).collect()}
    assert w["original"] == pytest.approx(0.575, abs=0.003)
    assert w["unbiased"] == pytest.approx(0.589, abs=0.003)
    assert w["remote"] == pytest.approx(0.621, abs=0.003)
    w2 = {r.model: r.weighted_f1 for r in evaluation.weighted_f1(m, ("severe_toxicity",)).collect()}
    assert w2["unbiased"] == pytest.approx(0.611, abs=0.003) and w2["remote"] == pytest.approx(0.636, abs=0.003)
    hand = spark.createDataFrame([("m", "a", 0.5, 30), ("m", "b", 1.0, 10)], "model string, category string, f1 double, support long")
    assert evaluation.weighted_f1(hand).first().weighted_f1 == pytest.approx(0.625)


def test_rolling_mean_by_calendar_day(spark):
    daily = spark.createDataFrame([(dt.date(2024, 1, 1), 0.1), (dt.date(2024, 1, 2), 0.3), (dt.date(2024, 1, 9), 0.8)], "day date, toxicity double")
    got = [(r.rolling, r.window_days) for r in trends.rolling_mean(daily).orderBy("day").collect()]
    assert [round(g, 9) for g, _ in got] == [0.1, 0.2, 0.8] and [n for _, n in got] == [1, 2, 1]


def test_toxicity_peaks(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    tox = [0.1, 0.1, 0.5, 0.1, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1]
    rows = [(d, t, *[0.1] * 5, 0.9 if i == 2 else 0.1) for i, (d, t) in enumerate(zip(days, tox))]
    daily = spark.createDataFrame(rows, "day date, " + ", ".join(f"{c} double" for c in SCORE_COLUMNS))
    events = spark.createDataFrame([(days[2], "b"), (days[2], "a"), (days[2], None)], "day date, event string")
    peaks = trends.toxicity_peaks(daily, trends.events_by_day(events), k=1).collect()
    high = next(p for p in peaks if p.kind == "high")
    assert (high.day, high.category, high.event, high.rank) == (days[2], "sexually_explicit", "a; b", 1)
    low = next(p for p in peaks if p.kind == "low")
    assert low.day == days[5]


def test_remote_retries():
    waits = []

    class Script:
        # Responses made up for the test: two throttles, then success.
        def __init__(self, codes):
            self.codes = list(codes)

        def analyze(self, body):
            code = self.codes.pop(0)
            scores = {a: {"summaryScore": {"value": 0.25}} for a in body["requestedAttributes"]}
            return code, {"attributeScores": scores}

    got = scoring.request_scores(Script([429, 429, 200]), "hi", sleep=waits.append, rand=lambda: 0.5)
    assert got["TOXICITY"] == 0.25 and waits == [1.5, 2.5]
    with pytest.raises(scoring.ThrottledError):
        scoring.request_scores(Script([429] * 10), "hi", sleep=lambda s: None)
    with pytest.raises(RuntimeError):
        scoring.request_scores(Script([400]), "hi", sleep=lambda s: None)


def test_lexicon_model_through_udf(spark):
    model = scoring.LexiconModel(("bad",), scoring.lexicon_labels("unbiased"))
    df = spark.createDataFrame([("1", "a bad BAD day"), ("2", "fine"), ("3", None)], "_id string, plaintext string")
    out = {r._id: r for r in scoring.score_unbiased(df, model).collect()}
    assert out["1"].toxicity == pytest.approx(2 / 3) and out["2"].toxicity == 0.0
    assert math.isclose(out["1"].severe_toxicity, 2 / 10)


def _score_rows(df):
    return sorted(tuple(r) for r in df.select("_id", "model", "scored_at", *SCORE_COLUMNS).collect())


def test_upsert_batches_sequential_union_and_idempotent(spark, tmp_path):
    from fedtox.plans.scoring import merge_score_batch, merge_score_batches

    t = dt.datetime(2024, 6, 1)
    day = dt.timedelta(days=1)
    rows = [
        ("a", "unbiased", [Row(label="toxicity", score=0.1)], t),
        ("a", "unbiased", [Row(label="toxicity", score=0.8)], t + 2 * day),
        ("a", "unbiased", [Row(label="toxicity", score=0.3)], t + day),
        ("b", "remote", None, t),
        ("b", "remote", [Row(label="TOXICITY", score=0.4)], t),
        ("c", "original", [Row(label="toxic", score=0.2)], t + day),
        ("c", "original", [Row(label="toxic", score=0.2)], t + day),
        ("d", "mystery", [Row(label="toxicity", score=0.9)], t),
    ]
    batches = [spark.createDataFrame(rows[i : i + 3], MODEL_OUTPUTS) for i in (0, 3, 6)]
    seq = None
    for i, b in enumerate(batches):
        seq = merge_score_batch(spark, seq, b, str(tmp_path / f"seq{i}"))
    once = merge_score_batches(spark, None, batches, str(tmp_path / "once"))
    again = merge_score_batches(spark, once, batches, str(tmp_path / "again"))
    want = _score_rows(scoring.scores_to_columns(spark.createDataFrame(rows, MODEL_OUTPUTS)))
    got = [_score_rows(spark.read.parquet(p)) for p in (seq, once, again)]
    assert got[0] == want and got[1] == want and got[2] == want
    by_key = {(r[0], r[1]): r for r in want}
    assert by_key[("a", "unbiased")][3] == 0.8 and by_key[("b", "remote")][3] == 0.4
