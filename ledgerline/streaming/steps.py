"""Tables that a stream builds up batch by batch.

Each micro-batch reads what the batch before it left and writes a folder of its own in
every table. A batch repeated after a stop reads the same tables and overwrites its own
folders, so nothing is lost and nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Table whose folder is written last: a batch counts for readers once it is there.
PROGRESS = "progress"

#: Gives a table as the previous batch left it; None in the first batch.
Previous = Callable[[str], DataFrame] | None


def run_steps(stream: DataFrame, folder: str, checkpoint: str,
              step: Callable[[DataFrame, Previous], dict[str, DataFrame]], available_now: bool = True) -> None:
    """Call ``step`` with each micro-batch and store the tables it returns under ``folder``.

    The step returns its tables by name, among them :data:`PROGRESS`.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def previous(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder}/{name}/batch_id={batch_id - 1}")

        batch.persist()
        try:
            tables = step(batch, previous if batch_id else None)
            for name in sorted(tables, key=lambda n: n == PROGRESS):
                tables[name].write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query
    query.start().awaitTermination()


def last_batch(spark: SparkSession, folder: str) -> int:
    """Number of the latest batch whose tables are all complete."""
    return spark.read.parquet(f"{folder}/{PROGRESS}").agg(F.max("batch_id")).first()[0]


def read_steps(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows that all complete batches wrote to a table, with their ``batch_id``."""
    return spark.read.parquet(f"{folder}/{name}").where(F.col("batch_id") <= last_batch(spark, folder))
