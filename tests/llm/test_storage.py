"""Intermediate tables, and what the Python steps that fill them hold in memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from riskloom.llm.lm_scoring import _from_planes, _planes
from riskloom.llm.storage import BATCH_BYTES, discard, written


def test_python_steps_get_long_texts_in_small_batches(spark):
    docs = spark.range(0, 200, 1, 1).select("id", F.repeat(F.lit("text "), 20_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)], "size": [batch.nbytes]})

    limits = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = written(docs.mapInArrow(sizes, "n long, size long"), "batch_sizes")
    rows = found.collect()
    discard(found)
    assert sum(r["n"] for r in rows) == 200
    assert max(r["size"] for r in rows) < 2 * BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == limits


def test_counts_take_the_bytes_of_the_largest_one():
    for kind, top, width in (("<i8", 0, 1), ("<i8", 255, 1), ("<i8", 256, 2), ("<u4", 2**32 - 1, 4), ("<u8", 2**64 - 1, 8)):
        values = np.array([0, top, top // 3, 1 if top else 0], dtype=kind)
        stored = _planes(values)
        assert len(stored) == 1 + 4 * width
        assert _from_planes(stored, kind).tolist() == values.tolist()
