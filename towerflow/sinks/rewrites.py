"""Rewritten parts of the event archive: what replaces which of its files.

The archive's own files are never touched, as a stream may still add to them and
readers may be using them.  A maintenance run writes new files, in the same hour folders, next to the archive
and then publishes them with one small commit file that lists the files they replace.
Readers leave out replaced files and runs without a commit, so they see old or
new files, never both or neither, and a run that stops midway changes nothing.
Replaced files stay until whoever owns the archive removes them (see ``replaced_files``).
One maintenance run may work on an archive at a time; streams may go on writing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerflow.schemas import ARCHIVE_SCHEMA, CALENDAR_COLUMNS

RUN = T.StructField("run", T.StringType())
COMMIT_SCHEMA = T.StructType([RUN, T.StructField("file", T.StringType())])


class ArchiveRewrites:
    """What maintenance runs made of the archive at ``archive_path``, kept in a folder beside it."""

    def __init__(self, archive_path: str):
        self.archive_path = archive_path.rstrip("/")
        self.path = f"{self.archive_path}_rewrites"

    def replaced_files(self, spark: SparkSession) -> DataFrame | None:
        """``run, file`` of all replaced files, or None before the first run."""
        try:
            return spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def live(self, spark: SparkSession, with_files: bool = False) -> DataFrame:
        """The archive's rows as of now; ``with_files`` adds each row's ``file`` and ``file_size``."""
        own = spark.read.schema(ARCHIVE_SCHEMA).parquet(self.archive_path)
        replaced = self.replaced_files(spark)
        if replaced is None and not with_files:
            return own
        about = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size")]
        rows = own.select(*ARCHIVE_SCHEMA.names, *about)
        if replaced is not None:
            runs = [r["run"] for r in replaced.select("run").distinct().collect()]  # one per maintenance run
            rewritten = spark.read.schema(T.StructType([*ARCHIVE_SCHEMA.fields, RUN])).parquet(f"{self.path}/files")
            rows = rows.union(rewritten.where(F.col("run").isin(runs)).select(*ARCHIVE_SCHEMA.names, *about))
            rows = rows.join(replaced.where(F.col("run").isin(runs)).select("file"), "file", "left_anti")
        return rows.select(*ARCHIVE_SCHEMA.names, *(("file", "file_size") if with_files else ()))

    def publish(self, rows: DataFrame, files: DataFrame) -> None:
        """Put ``rows`` in the place of the live ``files``, in the hour folders that their calendar columns name."""
        spark, run = rows.sparkSession, uuid.uuid4().hex
        folder = f"{self.path}/files/run={run}"
        rows.select(*ARCHIVE_SCHEMA.names).write.partitionBy(*CALENDAR_COLUMNS).parquet(folder)
        # A single file appears all at once.
        listed = files.select(F.lit(run).alias("run"), "file").distinct()
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
