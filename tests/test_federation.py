"""Spread over the federation, on rows made up for the tests."""

import datetime as dt

import pytest

from fedtox.operators import federation


def test_trend_break_is_the_week_that_departs_from_history(spark):
    monday = dt.datetime(2024, 1, 1, 12)
    rows = [("steps", monday + dt.timedelta(weeks=k), x) for k, x in enumerate([0.1, 0.1, 0.4, 0.4])]
    rows += [("flat", monday + dt.timedelta(weeks=k), 0.2) for k in range(3)]
    rows += [("short", monday, 0.9), ("short", monday + dt.timedelta(days=1), 0.1), ("steps", monday, None)]
    scored = spark.createDataFrame(rows, "crawled_from_instance string, created_at timestamp, toxicity double")
    got = {r.instance: r for r in federation.instance_trend_breaks(scored).collect()}
    assert set(got) == {"steps", "flat"}
    assert got["steps"].week == dt.date(2024, 1, 15) and got["steps"].rank == 1
    assert got["steps"]["shift"] == 0.3 and got["steps"].strength == 0.09
    assert got["flat"].week == dt.date(2024, 1, 8) and got["flat"].rank == 2  # a tie goes to the earliest week


def test_repetition_counts_new_posts_not_copies(spark):
    groups = spark.createDataFrame([("1", "1"), ("2", "1"), ("3", "1"), ("4", "4"), ("5", "1"), ("6", "6")], "_id string, rep_id string")
    # Account 7 sends one text twice (the first with a federation copy) and another once; account 8 has the same words.
    authors = [("1", 7, 10), ("2", 7, 10), ("3", 7, 11), ("4", 7, 12), ("5", 8, 13), ("6", None, 14)]
    got = federation.account_repetition(groups, spark.createDataFrame(authors, "_id string, account_id long, origin_id long"))
    assert sorted(tuple(r) for r in got.collect()) == [(7, 3, 1, 2, 1, 2, "1"), (8, 1, 0, 1, 0, 1, "1")]


def test_reach_counts_unscored_copies_and_bands_hold_their_lower_bound(spark):
    posts = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "a"), ("4", "a"), ("5", "c")], "_id string, crawled_from_instance string")
    scores = spark.createDataFrame([("1", 0.3), ("3", 1.0), ("4", 0.29999)], "_id string, toxicity double")
    authors = spark.createDataFrame([("1", 10), ("2", 10), ("3", 11), ("4", 12), ("5", 13)], "_id string, origin_id long")
    got = {r.band: (r.originals, r.mean_reach, r.spread_share) for r in federation.toxic_spread(posts, scores, authors).collect()}
    assert got == {3: (1, 2.0, 1.0), 9: (1, 1.0, 0.0), 2: (1, 1.0, 0.0)}


def test_flag_and_blocklist_effects(spark):
    rows = [
        ("a", "a", True, 0.9), ("a", "bad", None, 0.7), ("a", None, False, 0.2), ("bad", "bad", True, 0.1), ("a", "a", False, None),
    ]
    scored = spark.createDataFrame(rows, "crawled_from_instance string, instance string, sensitive boolean, toxicity double")
    categories = spark.createDataFrame([("a", "communicating"), ("bad", "blocklisted")], "instance string, category string")
    flags = {r.category: r for r in federation.sensitive_flag_effect(scored, categories).collect()}
    assert set(flags) == {"communicating", "blocklisted", "all"}
    assert (flags["all"].posts, flags["all"].flagged, flags["all"].toxic, flags["all"].toxic_flagged) == (4, 2, 2, 1)
    assert flags["blocklisted"].caught_share is None and flags["blocklisted"].visible_toxicity is None
    blocks = {r.instance: r for r in federation.blocklist_effect(scored, categories, spark.createDataFrame([("bad",)], "host string")).collect()}
    assert (blocks["a"].posts, blocks["a"].blocked) == (3, 1) and blocks["a"].change == pytest.approx(-0.05)
    assert (blocks["bad"].blocked, blocks["bad"].change) == (0, 0.0)
