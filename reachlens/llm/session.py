"""Session helpers of the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.session import checkpoint_root as shared_folder

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of what runs within go as soon as it ends: its result is stored, so they
    would only fill the executors' disks."""
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once, store it as a table in the shared folder and read that,
    so that a lost executor costs no recomputation."""
    return Steps(frame.sparkSession).store(frame, "table")


class Steps:
    """Intermediate tables of one job in the shared folder. Those that later steps no longer
    need can be dropped before the job ends."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.made = spark, f"{shared_folder(spark)}/step-{uuid.uuid4().hex}", set()

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        with without_leftovers(self.spark):
            frame.write.parquet(f"{self.folder}/{name}")
        self.made.add(name)
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that ``store`` made."""
        for name in self.made.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.made.remove(name)


def sampled(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """The rows of the ``rows`` keys with the smallest hashes: the same ones each time.

    The keys are chosen first, so only they and the chosen rows travel."""
    keys = frame.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(rows)
    return frame.join(F.broadcast(keys), key, "left_semi")
