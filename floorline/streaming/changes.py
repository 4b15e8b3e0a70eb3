"""What each micro-batch changed, as a Parquet table partitioned by batch.

A batch writes only the rows it changed. A batch that runs again after a failure replaces its own
partition, so the table is right however often it runs. The newest row of a key is
found when the table is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Make ``rows`` the changes of a batch, replacing those that an earlier try at it wrote."""
    marked = rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def read_changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All changes with their batch_id; none before the first batch."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(with_batch).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], with_batch)


def newest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key that the latest batch wrote, without its batch_id."""
    others = [c for c in changes.columns if c not in (*keys, BATCH)]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("row"))
    return newest.select(*keys, "row.*").select(*[c for c in changes.columns if c != BATCH])
