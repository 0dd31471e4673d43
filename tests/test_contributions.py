"""Changes of daily sums from one micro-batch to the next."""

from fedtox.schemas import SCORE_COLUMNS
from fedtox.streaming.scores import contribution_changes


def test_a_later_response_replaces_what_its_post_added(spark, tmp_path):
    scores = "struct<" + ", ".join(f"{c}: double" for c in SCORE_COLUMNS) + ">"
    schema = f"_id string, post struct<day: int, host: string, contact: boolean>, scores {scores}"
    log = str(tmp_path / "log")

    def changes(batch_id, *rows):
        found = contribution_changes(spark.createDataFrame(list(rows), schema), log, batch_id)
        return tuple(found.selectExpr("sum(d_posts)", "sum(d_sum0)", "sum(d_cnt0)", "sum(d_cnt1)", "bool_or(contact)").first())

    one, two = (5, "a.example", False), (5, "b.example", True)
    high, low = (0.75, 0.5, *[None] * 5), (0.25, *[None] * 6)
    assert changes(0, ("1", one, high), ("2", two, None), ("3", None, high)) == (1, 0.75, 1, 1, True)
    for _ in range(2):  # a batch that is repeated after a stop changes the same
        assert changes(1, ("1", one, low)) == (0, -0.5, 0, -1, False)
    assert changes(2, ("2", two, low), ("3", one, high)) == (2, 1.0, 2, 1, True)
