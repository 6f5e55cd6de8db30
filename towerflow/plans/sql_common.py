"""Shared pieces of the SQL statements that state what each job returns.

The statements are plain DuckDB SQL over the input tables registered as views
under their own names (``device_messages``, ``event_archive``,
``user_metadata``, ``user_updates``).  They are written independently of the
Spark code, from the rules in the docstrings, and the test suite compares each
job with its statement.  Times are epoch-aligned: a window start is computed
from whole microseconds since the epoch.
"""

from __future__ import annotations


def bucket(ts: str, seconds: int) -> str:
    """SQL for the start of the ``seconds``-long epoch-aligned window holding ``ts``."""
    return f"to_timestamp(epoch_us({ts}) // {seconds * 1_000_000} * {seconds})"


# Topic records decoded field by field, following the decoding rules.
DECODED_TOPIC = r"""
raw AS (
  SELECT "partition", "offset", "timestamp" AS arrived_at, "key", "value",
         decode("value") AS txt
  FROM device_messages
), parsed AS (
  SELECT *,
         CASE WHEN txt IS NULL OR txt = '' THEN false
              WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT'
              ELSE false END AS is_obj
  FROM raw
), decoded AS (
  SELECT "partition", "offset", arrived_at, "key", "value", is_obj,
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN
             CASE WHEN abs(CAST(json_extract_string(txt, '$.timestamp') AS HUGEINT)) <= 9223372036854
                  THEN to_timestamp(CAST(json_extract_string(txt, '$.timestamp') AS BIGINT)) END
           WHEN json_type(txt, '$.timestamp') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(txt, '$.timestamp'),
                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
             THEN TRY_CAST(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ)
      END
    END AS "timestamp",
    CASE WHEN is_obj AND json_type(txt, '$.id') NOT IN ('NULL') THEN json_extract_string(txt, '$.id') END AS id,
    CASE WHEN is_obj AND json_type(txt, '$.antenna_id') NOT IN ('NULL') THEN json_extract_string(txt, '$.antenna_id') END AS antenna_id,
    CASE WHEN is_obj AND json_type(txt, '$.app') NOT IN ('NULL') THEN json_extract_string(txt, '$.app') END AS app,
    CASE WHEN is_obj AND json_type(txt, '$.bytes') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(txt, '$.bytes') AS BIGINT) END AS bytes
  FROM parsed
)"""

# Decoded topic events joined to user rows.
ENRICHED_TOPIC = DECODED_TOPIC + """,
enriched AS (
  SELECT d."timestamp", d.id, d.antenna_id, d.app, d.bytes, u.name, u.email, u.quota
  FROM decoded d JOIN user_metadata u ON d.id = u.id
)"""

# Five-minute totals per family over enriched topic events.
FIVE_MINUTE = ENRICHED_TOPIC + f""",
keyed5 AS (
  SELECT "timestamp" AS t, antenna_id AS id, bytes, 'antenna_bytes_total' AS type FROM enriched WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT "timestamp", id, bytes, 'user_bytes_total' FROM enriched WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT "timestamp", app, bytes, 'app_bytes_total' FROM enriched WHERE "timestamp" IS NOT NULL
), m5 AS (
  SELECT {bucket('t', 300)} AS "timestamp", id, CAST(sum(bytes) AS BIGINT) AS value, type
  FROM keyed5 GROUP BY 1, 2, 4
), rolled AS (
  SELECT {bucket('"timestamp"', 3600)} AS "timestamp", id, CAST(sum(value) AS BIGINT) AS value, type
  FROM m5 GROUP BY 1, 2, 4
), closed5 AS (
  SELECT * FROM m5
  WHERE epoch_us("timestamp") + 300000000
        <= (SELECT epoch_us(max("timestamp")) - 60000000 FROM enriched)
)"""


def hourly_over(events: str) -> str:
    """CTEs ``ev`` (events with time) and ``mh`` (hourly metrics) over relation ``events``."""
    return f"""
ev AS (SELECT "timestamp", id, antenna_id, app, bytes FROM {events} WHERE "timestamp" IS NOT NULL),
keyedh AS (
  SELECT "timestamp" AS t, antenna_id AS id, bytes, 'antenna_bytes_total' AS type FROM ev
  UNION ALL SELECT "timestamp", app, bytes, 'app_bytes_total' FROM ev
  UNION ALL SELECT "timestamp", id, bytes, 'user_bytes_total' FROM ev
  UNION ALL SELECT e."timestamp", u.email, e.bytes, 'email_bytes_total'
            FROM ev e JOIN user_metadata u ON e.id = u.id
), mh AS (
  SELECT {bucket('t', 3600)} AS "timestamp", id, CAST(sum(bytes) AS BIGINT) AS value, type
  FROM keyedh GROUP BY 1, 2, 4
), usage AS (
  SELECT {bucket('e."timestamp"', 3600)} AS "timestamp", e.id, u.email, u.quota,
         CAST(sum(e.bytes) AS BIGINT) AS usage
  FROM ev e JOIN user_metadata u ON e.id = u.id
  GROUP BY 1, 2, 3, 4
)"""


ARCHIVE_HOURLY = "WITH " + hourly_over("event_archive")
