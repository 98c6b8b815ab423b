"""Performance of arrival files whose labels land late, with hand-worked values."""

import datetime

from riskloom.operators.scoring import scored_rows
from riskloom.plans.arrival_jobs import file_performance

DAY = datetime.datetime(2024, 3, 6)


def at(hour):
    return DAY + datetime.timedelta(hours=hour)


def test_a_pending_file_stays_null_beside_labeled_ones(spark):
    cols = "row_id long, batch string, arrived_at timestamp, Time double, " + ", ".join(
        f"V{i} double" for i in range(1, 29)) + ", Amount double"
    good, bad = (1.0,) + (0.0,) * 28 + (5.0,), (None,) + (0.0,) * 28 + (5.0,)
    # Row 1 is redelivered in the pending file, row 5 is invalid, row 9 is the only one of a file with one class.
    arrivals = [(i, "full", at(1), *good) for i in (1, 2, 3, 4)] + [
        (5, "full", at(1), *bad), (1, "open", at(2), *good), (6, "open", at(2), *good), (7, "open", at(2), *good),
        (8, "invalid", at(3), *bad), (9, "genuine", at(4), *good)]
    scores = [(1, 0.99, 0.93, "card_risk:v7", at(5)), (2, 0.95, 0.93, "card_risk:v7", at(5)),
              (3, 0.10, 0.93, "card_risk:v7", at(5)), (3, 0.20, 0.93, "card_risk:v7", at(6)),
              (3, 0.99, 0.93, "card_risk:v6", at(7)), (4, float("nan"), 0.93, "card_risk:v7", at(5)),
              (6, 0.99, 0.93, "card_risk:v7", at(5)), (9, 0.10, 0.93, "card_risk:v7", at(5))]
    labels = [(1, 1, at(30)), (2, 0, at(30)), (3, 0, at(30)), (3, 1, at(40)), (3, None, at(50)), (4, 1, at(30)),
              (6, 1, at(30)), (7, None, at(30)), (9, 0, at(30)), (9, 0, at(30))]
    got = file_performance(
        spark.createDataFrame(arrivals, cols),
        spark.createDataFrame(scores, "row_id long, proba double, operating_threshold double, promoted_model_id string, scored_at timestamp")
        .selectExpr("*", "int(proba >= 0.93) as pred"),
        spark.createDataFrame(labels, "row_id long, Class int, labeled_at timestamp"))
    # full: frauds at 0.99 and 0.20, one genuine row at 0.95: average precision 1/2 * 1 + 1/2 * 2/3.
    rows = {r.batch: tuple(r)[1:] for r in got.collect()}
    assert abs(rows["full"][1] - 5 / 6) < 1e-12
    assert rows["full"][:1] + rows["full"][2:] == ("available", 0.5, 0.5, 101.0)
    assert rows["open"] == rows["invalid"] == ("pending", None, None, None, None)
    assert rows["genuine"] == ("available", None, 0.0, 0.0, 0.0)
    assert len(rows) == 4


def test_scores_are_not_broadcast(spark):
    sliced = spark.createDataFrame([(1, "prod_1", 0)], "row_id long, batch string, Class int")
    log = spark.createDataFrame([(1, 0.5, at(1), 0, 1.0, 5.0)],
                                "row_id long, proba double, scored_at timestamp, Class int, Time double, Amount double")
    scored = scored_rows(sliced, log)
    assert "Broadcast" not in scored._jdf.queryExecution().executedPlan().toString()
    assert [(r.row_id, r.proba) for r in scored.collect()] == [(1, 0.5)]
