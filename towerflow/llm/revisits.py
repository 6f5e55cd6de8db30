"""Resolves not-modified records of web archives to the full response that they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Its content is that of the latest earlier full response for the same page,
provided that their validators agree; headers that a 304 response may update
replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or one connection: a revisit doesn't change them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade",
)
BLOCK = "hour"


def canonical_url(url: Column) -> Column:
    """The page a URL names: without scheme, ``www.``, default port, fragment and last slash, host in lower case, parameters in order."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    piece = lambda n: F.regexp_extract(F.trim(url), pattern, n)
    host = F.regexp_replace(F.lower(piece(1)), r"^www\.|:(80|443)$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(piece(3), "&"), lambda p: p != "")), "&")
    return F.concat(host, F.regexp_replace(piece(2), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def header_fields(block: Column) -> Column:
    """Headers of an HTTP block by lower-case name; repeated ones are joined by commas, lines without a colon left out."""
    lines = F.filter(F.split(block, r"\r?\n"), lambda line: line.rlike(r"^[^\s:]+:"))
    pairs = F.transform(
        lines,
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"), F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value")
        ),
    )
    names = F.array_distinct(F.transform(pairs, lambda p: p["name"]))
    value = lambda name: F.array_join(F.transform(F.filter(pairs, lambda p: p["name"] == name), lambda p: p["value"]), ", ")
    return F.map_from_arrays(names, F.transform(names, value))


def merged_headers(stored: Column, revisit: Column) -> Column:
    """The stored response's headers, updated by those that a not-modified answer may change."""
    updates = F.map_filter(revisit, lambda name, _: ~name.isin(*KEPT_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(updates, name)), updates)


def latest_response(records: DataFrame) -> DataFrame:
    """For each revisit, its page's latest strictly earlier response: ``record_id`` and ``response`` (a struct).

    ``records`` has ``page, captured_at, record_id, full, etag, last_modified``.
    Each page's history is cut into hours: rows are compared within an hour, and hours
    pass on only their last response.  A page with much of the archive so spreads over
    many tasks.
    """
    response = F.when(F.col("full"), F.struct("captured_at", "record_id", "etag", "last_modified"))
    blocks = records.withColumn("block", F.date_trunc(BLOCK, "captured_at")).withColumn("response", response)
    # Revisits come first among records of the same moment: a response of that moment isn't earlier.
    within = Window.partitionBy("page", "block").orderBy("captured_at", "full", "record_id")
    before = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    passed = (
        blocks.groupBy("page", "block")
        .agg(F.max("response").alias("last"))
        .select("page", "block", F.last("last", ignorenulls=True).over(before).alias("carried"))
    )
    return (
        blocks.withColumn("own", F.last("response", ignorenulls=True).over(within))
        .where(~F.col("full"))
        .join(passed, ["page", "block"])
        .select("record_id", F.coalesce("own", "carried").alias("response"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit in ``records`` with the body and headers it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``type`` (``response``
    or ``revisit``), ``http_headers`` (the block as stored) and ``payload``.  Of records stored
    several times, one counts.  A record without headers has none that differ.

    Returns ``record_id, url, captured_at, status, response_id, headers, payload``.
    ``status`` is ``resolved``, ``changed`` if both records have an entity tag (or, failing
    that, a modification date) and these differ, or ``missing`` if no earlier response
    exists or the revisit has no URL or time; ``response_id``, ``headers`` and ``payload`` are null unless resolved.
    """
    fields = records.select(
        "record_id", "url", "captured_at", (F.col("type") == "response").alias("full"), header_fields(F.coalesce("http_headers", F.lit(""))).alias("fields")
    ).where("type in ('response', 'revisit')").dropDuplicates(["record_id"])
    slim = fields.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "full",
        F.regexp_replace(F.col("fields")["etag"], "^W/", "").alias("etag"), F.col("fields")["last-modified"].alias("last_modified"),
    )
    found = latest_response(slim.where("page is not null and captured_at is not null"))
    revisits = fields.where(~F.col("full")).join(found, "record_id", "left")
    own_tag, own_date = F.regexp_replace(F.col("fields")["etag"], "^W/", ""), F.col("fields")["last-modified"]
    differs = F.coalesce(own_tag != F.col("response.etag"), own_date != F.col("response.last_modified"), F.lit(False))
    status = F.when(F.col("response").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    judged = revisits.withColumn("status", status).withColumn("response_id", F.when(status == "resolved", F.col("response.record_id")))
    stored = records.where("type = 'response'").select(
        F.col("record_id").alias("response_id"), header_fields(F.coalesce("http_headers", F.lit(""))).alias("stored"), "payload"
    ).dropDuplicates(["response_id"])
    return judged.join(stored, "response_id", "left").select(
        "record_id", "url", "captured_at", "status", "response_id", merged_headers(F.col("stored"), F.col("fields")).alias("headers"), "payload"
    )
