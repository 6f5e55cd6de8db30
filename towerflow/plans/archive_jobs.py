"""Jobs that keep the event archive fast and lawful: merging small files and erasing devices.

Both work on single files.  They find the ones concerned, write their rows
anew in the same hour folders and switch readers over in one step (see
``towerflow.sinks.rewrites``).  All other files stay as they are, and so do events that arrive meanwhile.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerflow.schemas import ARCHIVE_SCHEMA, CALENDAR_COLUMNS
from towerflow.session import new_work_dir
from towerflow.sinks.rewrites import ArchiveRewrites

# Size that merged files should have.
FILE_BYTES = 128 * 1024 * 1024


def _fixed(files: DataFrame) -> DataFrame:
    """The list of files as it is now, written down so that all later steps mean the same ones."""
    path = new_work_dir(files.sparkSession, "archive-files")
    files.write.parquet(path)
    return files.sparkSession.read.parquet(path)


def mergeable_files(live: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """``file, merged`` for files to merge, ``merged`` being how many files their hour's small ones should become.

    ``live`` has ``file`` and ``file_size``.  Only hours whose small files would become fewer are listed.
    """
    hour = Window.partitionBy(*CALENDAR_COLUMNS)
    files = live.groupBy(*CALENDAR_COLUMNS, "file").agg(F.max("file_size").alias("size")).where(F.col("size") < file_bytes)
    merged = F.ceil(F.sum("size").over(hour) / F.lit(file_bytes)).cast("int")
    counted = files.select("file", merged.alias("merged"), F.count("*").over(hour).alias("files"))
    return counted.where(F.col("files") > F.col("merged")).select("file", "merged")


def compact_archive(spark: SparkSession, archive_path: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the small files of every hour into files of about ``file_bytes``; returns how many were merged.

    No row changes, and each stays in the folder that its calendar columns name.
    """
    archive = ArchiveRewrites(archive_path)
    live = archive.live(spark, with_files=True)
    files = _fixed(mergeable_files(live, file_bytes))
    if count := files.count():
        rows = live.join(files, "file")
        share = F.pmod(F.xxhash64(*ARCHIVE_SCHEMA.names, "file"), F.col("merged"))
        archive.publish(rows.repartition(*CALENDAR_COLUMNS, share), files)
    return count


def device_key(device: Column) -> Column:
    """Device ids are UUIDs: the case of the letters A to Z doesn't matter, everything else does."""
    return F.translate(device, string.ascii_uppercase, string.ascii_lowercase)


def deleted_devices(changes: DataFrame) -> DataFrame:
    """``device`` (as ``device_key``) of all devices whose last change is a deletion."""
    last = F.max(F.struct("changed_at", "change_id", "op")).alias("last")
    return changes.groupBy(device_key(F.col("id")).alias("device")).agg(last).where("last.op = 'delete'").select("device")


def erase_devices(spark: SparkSession, archive_path: str, devices: DataFrame) -> int:
    """Erase all events of ``devices`` (``device``, as ``device_key``) from the archive; returns how many files held any.

    Each of these files is replaced by one without them.  What is left of the replaced
    files is listed by ``ArchiveRewrites.replaced_files``, for the archive's owner to delete.
    """
    archive = ArchiveRewrites(archive_path)
    live, device = archive.live(spark, with_files=True), device_key(F.col("id"))
    files = _fixed(live.select("file", device.alias("device")).join(devices, "device", "left_semi").select("file").distinct())
    if count := files.count():
        rows = live.join(files, "file", "left_semi").withColumn("device", device).join(devices, "device", "left_anti")
        archive.publish(rows.repartition("file"), files)
    return count
