"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from riskloom.plans.context import run_folder

# Frees an action's shuffle files as soon as it ends. Without it they stay until the driver's next full garbage collection.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Bytes of the rows that a Python step gets at once. Spark's own limit suits a few tasks with much memory each.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

# The folder of every table that this process has written and not discarded.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    The result has no lineage: a lost executor costs a re-read, not a rerun.
    Python steps of ``df`` get their rows in batches of about ``BATCH_BYTES``, so their memory doesn't follow the
    length of the texts.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    settings = {_FREE_SHUFFLES: "true", _BATCH_LIMIT: str(BATCH_BYTES)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`written` returned and that nothing will read again."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
