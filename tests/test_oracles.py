"""Every query with reference SQL gives the rows of that SQL on the test tables."""

import pytest

from conftest import duck, rows_close, sf_dir
from oracle_cases import CASES
from riskloom.plans import slicing_jobs
from riskloom.operators import ordering

JOB_CASES = {name: case for name, case in CASES.items() if case[0] is not None}
JOB_CASES["chronological_split"] = (slicing_jobs.chronological_split, ordering.CHRONOLOGICAL_SPLIT_SQL, 1)
JOB_CASES["slice_summary"] = (slicing_jobs.slice_summary, ordering.SLICE_SUMMARY_SQL, 1)
JOB_CASES["scaler_fit"] = (slicing_jobs.scaler_fit, slicing_jobs.SCALER_FIT_SQL, 1)
JOB_CASES["scaler_apply"] = (slicing_jobs.scaler_apply, slicing_jobs.SCALER_APPLY_SQL, 1)
JOB_CASES["class_weights"] = (slicing_jobs.class_weights, slicing_jobs.CLASS_WEIGHTS_SQL, 1)
JOB_CASES["stress_shift"] = (slicing_jobs.stress_shift, slicing_jobs.STRESS_SHIFT_SQL, 1)


def _sorted(rows, keys):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r[:keys]))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_matches_reference_sql(spark, name, sf):
    job, sql, keys = JOB_CASES[name]
    got = [tuple(r) for r in job(spark, sf_dir(sf)).collect()]
    want = [tuple(r) for r in duck(sf).execute(sql).fetchall()]
    rows_close(_sorted(got, keys), _sorted(want, keys))
