"""Helpers that write small topic exports, one Parquet file per micro-batch."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from towerflow.schemas import TOPIC_SCHEMA


def record(offset, event_time, device, nbytes, arrived=None, antenna="A", app="chat"):
    """A made-up topic record; ``event_time`` None leaves the time field out of the payload."""
    payload = {"id": device, "antenna_id": antenna, "app": app, "bytes": nbytes}
    if event_time is not None:
        payload["timestamp"] = int(event_time.timestamp())
    arrived = arrived or event_time or datetime(2024, 1, 1, tzinfo=timezone.utc)
    value = json.dumps(payload).encode()
    return (device.encode(), value, "devices", 0, offset, arrived, 0)


def write_batches(spark, folder, batches, first_mtime=1_700_000_000):
    """Write each batch of records as its own file with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    offset_files = []
    for i, rows in enumerate(batches):
        target = f"{folder}/batch-{i:03d}"
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(target)
        part = next(f for f in os.listdir(target) if f.endswith(".parquet"))
        final = f"{folder}/batch-{i:03d}.parquet"
        os.rename(f"{target}/{part}", final)
        os.utime(final, (first_mtime + 10 * i, first_mtime + 10 * i))
        offset_files.append(final)
    return offset_files
