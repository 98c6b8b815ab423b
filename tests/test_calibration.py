"""The isotonic map equals a plain fit, however its scores are dealt to buckets and pieces."""

import os
import random

import pytest

from conftest import sf_dir
from riskloom.operators.calibration import apply_map, isotonic_map
from riskloom.plans.performance_jobs import recalibrate_scores
from riskloom.sources.tables import read_table

ROWS = "row_id long, proba double, Class int"


def plain_fit(rows):
    """Value at each score: the lowest, over all later ends, of the highest mean from any earlier start."""
    scores = sorted({p for _, p, _ in rows})
    held = [[y for _, p, y in rows if p == s] for s in scores]
    mean = lambda a, b: sum(map(sum, held[a:b + 1])) / sum(map(len, held[a:b + 1]))
    return scores, [min(max(mean(a, b) for a in range(i + 1)) for b in range(i, len(scores))) for i in range(len(scores))]


def plain_value(scores, values, p):
    if p <= scores[0] or p >= scores[-1]:
        return values[0] if p <= scores[0] else values[-1]
    i = max(i for i, s in enumerate(scores) if s <= p)
    return values[i] + (values[i + 1] - values[i]) * (p - scores[i]) / (scores[i + 1] - scores[i])


@pytest.mark.parametrize(("rows_per_bucket", "piece_blocks"), [(2_000_000, 1000), (3, 2)])
def test_map_equals_a_plain_fit(spark, scratch, rows_per_bucket, piece_blocks):
    rnd = random.Random(8)
    rows = [(i, p := round(rnd.random(), 2), int(rnd.random() < p**2)) for i in range(150)]
    scores, values = plain_fit(rows)
    fitted = isotonic_map(spark.createDataFrame(rows, ROWS), rows_per_bucket=rows_per_bucket, piece_blocks=piece_blocks)
    fitted.write.parquet(path := os.path.join(scratch, "map"))
    stored = spark.read.parquet(path)
    assert stored.agg({"piece": "max"}).first()[0] == (stored.count() - 1) // piece_blocks
    asked = [(i, p, 0) for i, p in enumerate([-1.0, 2.0, *[k / 997 for k in range(998)], *scores])]
    got = {r.row_id: r.calibrated_proba for r in apply_map(spark.createDataFrame(asked, ROWS), stored).collect()}
    assert all(abs(got[i] - plain_value(scores, values, p)) < 1e-12 for i, p, _ in asked)
    again = apply_map(spark.createDataFrame(rows, ROWS), stored).agg({"calibrated_proba": "avg", "Class": "avg"}).first()
    assert abs(again[0] - again[1]) < 1e-12


def test_one_class_and_no_rows(spark, scratch):
    one = isotonic_map(spark.createDataFrame([(1, 0.2, 0), (2, 0.9, 0)], ROWS))
    assert {r.calibrated_proba for r in apply_map(spark.createDataFrame([(1, 0.0, 1), (2, 0.5, 1)], ROWS), one).collect()} == {0.0}
    with pytest.raises(ValueError, match="empty"):
        apply_map(spark.createDataFrame([], ROWS), isotonic_map(spark.createDataFrame([], ROWS)))


def test_production_scores(spark, scratch):
    rows = recalibrate_scores(spark, sf_dir("sf0.01"), out_dir=scratch).orderBy("proba").collect()
    assert {r.batch for r in rows} == {"prod_1", "prod_2", "prod_3"}
    calibrated = [r.calibrated_proba for r in rows]
    assert calibrated == sorted(calibrated) and 0 <= calibrated[0] and calibrated[-1] <= 1
    label = {r.row_id: r.Class for r in read_table(spark, sf_dir("sf0.01"), "card_txn").select("row_id", "Class").collect()}
    errors = spark.read.parquet(os.path.join(scratch, "errors")).collect()
    assert len(errors) == 3
    for e in errors:
        own = [(r.proba - label[r.row_id], r.calibrated_proba - label[r.row_id]) for r in rows if r.batch == e.batch]
        assert abs(e.error_before - sum(a * a for a, _ in own) / len(own)) < 1e-12
        assert abs(e.error_after - sum(b * b for _, b in own) / len(own)) < 1e-12
