"""Intermediate tables of the corpus operators, in the cluster's shared folder.

An operator that reads a derived table several times writes it once and reads
it back: later steps survive lost executors, and joins against the stored rows
are free to split skewed keys.  The files belong to the run; they stay until
the retention job of the shared folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import shared_dir

# Rows go to Python workers in batches of this many bytes, however long their texts are.
BATCH_BYTES = 4 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared location, read back from there."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/platewise-corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_rows(docs: DataFrame, name: str) -> DataFrame:
    """Every row of ``docs`` as struct ``document`` beside a unique ``row_id``.

    The id is fixed by being written, so it tells repeated rows apart in all
    later steps, and the struct keeps the columns' names out of the way.
    """
    return store(docs.select(F.monotonically_increasing_id().alias("row_id"),
                             F.struct("*").alias("document")), name)


def bound_batches(spark: SparkSession) -> None:
    """Bound what executors and their Python workers hold of whole texts at a time.

    Spark counts the rows of a batch only, and ten thousand texts may be any
    size.  The session keeps the setting; a limit that it already has stays.
    """
    if spark.conf.get(BATCH_CONF, None) in (None, str(2**31 - 1)):
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
