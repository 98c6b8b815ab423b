"""Champion and shadow model on the same rows."""

import pytest

from conftest import duck, rows_close, sf_dir
from riskloom.plans import shadow_jobs


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_comparison_equals_sql(spark, scratch, size):
    got = sorted(map(tuple, shadow_jobs.shadow_model_comparison(spark, sf_dir(size), out_dir=scratch).collect()))
    rows_close(got, sorted(duck(size).execute(shadow_jobs.SHADOW_MODEL_COMPARISON_SQL).fetchall()))
    assert got


def test_costs_differ_by_what_only_one_model_flags(spark):
    """Made-up scores: each model alone catches a fraud, the challenger alone raises a false alarm; p2 has one class."""
    rows = spark.createDataFrame(
        [("p1", 1, 0.9, 0.2), ("p1", 1, 0.1, 0.8), ("p1", 1, 0.1, 0.7), ("p1", 0, 0.1, 0.9), ("p1", 0, 0.1, 0.1), ("p2", 0, 0.6, 0.1)],
        "batch string, Class int, champion double, challenger double")
    first, second = sorted(shadow_jobs.compare_models(rows, {"champion": 0.5, "challenger": 0.5}).collect())
    assert (first.champion_cost, first.challenger_cost) == (200.0, 101.0)
    assert (first.frauds_only_champion, first.frauds_only_challenger, first.alarms_only_champion, first.alarms_only_challenger) == (1, 2, 0, 1)
    assert second.champion_pr_auc is None and second.alarms_only_champion == 1


def test_no_common_scores_is_an_error(spark):
    none = spark.createDataFrame([], "batch string, Class int, champion double, challenger double")
    with pytest.raises(ValueError, match="no calibration row"):
        shadow_jobs.best_thresholds(none)
