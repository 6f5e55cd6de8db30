"""Finds personal data in texts by rules, and more of it by what usually stands before it.

Rules find e-mail addresses, IP addresses, card and phone numbers.  They seed a
bootstrap: the words before a seed form a lexical pattern, and number groups and
addresses that break the rules (a card number with a typing error, a phone
number without its country) are linked to the patterns they occur with.  Patterns are scored by the
share of their instances that are known to be of one kind, instances by the
patterns they occur with, in turns.  What high-confidence patterns
precede is personal data too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.llm.batches import text_slices
from towerflow.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be personal data although no rule says so.
NUMBER_GROUP = re.compile(r"(?<![\w.-])\(?[0-9](?:[0-9().-]| (?=[0-9().-]))*+")
ADDRESS = re.compile(r"(?<![^\s(<\"'])[\w.%+-]{1,64}@[\w.-]{1,64}")
WORDS_BEFORE = re.compile(r"(?:(\w+)\W{1,3})?(\w+)\W{0,3}\Z")

# Scores at which a pattern's finds are reported, and the seeds a pattern needs.
CONFIDENCE = 0.9
SUPPORT = 5
ROUNDS = 3


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(n - 9 * (n > 9) for n in doubled)) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of what the rules find, by kind, then start."""
    spans = []
    last = 0
    at = text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            spans.append((0, start, last))
        at = text.find("@", last)
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            spans.append((3, *match.span()))
    return spans


def possible_kind(value: str) -> int | None:
    """The kind that a find outside the rules would be, by its form."""
    if "@" in value:
        return 0
    digits = sum(c.isdigit() for c in value)
    if value.count(".") == 3 and digits + 3 == len(value):
        return 1
    return 2 if 13 <= digits <= 19 else 3 if 7 <= digits <= 12 else None


def possible_finds(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of number groups and addresses that may be personal data."""
    for match in NUMBER_GROUP.finditer(text):
        end = match.start() + len(match[0].rstrip("().- "))
        after = text[end : end + 1]
        if after != "-" and after != "_" and not after.isalnum():
            yield match.start(), end
    if "@" in text:
        yield from (match.span() for match in ADDRESS.finditer(text))


def pattern_before(text: str, start: int) -> str | None:
    """The one or two words before a place, in lower case, digits left out of account."""
    words = WORDS_BEFORE.search(text, max(0, start - 60), start)
    return " ".join(re.sub(r"\d+", "0", w.lower()) for w in words.groups() if w) if words else None


def scan(documents: DataFrame) -> DataFrame:
    """Per row, the spans by rule and all finds with the pattern before them.

    ``doc_id, text_hash, spans: array<struct<kind, start, end>>, finds:
    array<struct<kind, start, end, pattern, value, seed>>``.  Values are hashed,
    so that no personal data is stored.  A null text is empty.
    """
    spans_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    finds_type = pa.list_(
        pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("value", pa.string()), ("seed", pa.bool_())])
    )

    def find(text: str) -> tuple[list[tuple], list[tuple]]:
        spans = rule_spans(text)
        finds = [(*span, pattern_before(text, span[1]), text[span[1] : span[2]], True) for span in spans]
        taken: list[list[int]] = []  # what the rules cover, in order and without overlaps
        for start, end in sorted((start, end) for _, start, end in spans):
            if taken and start < taken[-1][1]:
                taken[-1][1] = max(taken[-1][1], end)
            else:
                taken.append([start, end])
        for start, end in possible_finds(text):
            value = text[start:end]
            before = bisect_left(taken, [end]) - 1
            if (before < 0 or taken[before][1] <= start) and (kind := possible_kind(value)) is not None:
                finds.append((kind, start, end, pattern_before(text, start), value, False))
        return spans, [f for f in finds if f[3]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                spans, finds = zip(*(find(text or "") for text in part.column("text").to_pylist()))
                as_rows = [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans]
                as_finds = [[dict(zip(("kind", "start", "end", "pattern", "value", "seed"), f)) for f in row] for row in finds]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(as_rows, spans_type), pa.array(as_finds, finds_type)],
                    ["doc_id", "text_hash", "spans", "finds"],
                )

    text = F.col("text").cast("string")
    schema = (
        "doc_id long, text_hash long, spans array<struct<kind:int,start:int,end:int>>,"
        "finds array<struct<kind:int,start:int,end:int,pattern:string,value:string,seed:boolean>>"
    )
    found = documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(run, schema)
    hashed = F.transform("finds", lambda f: f.withField("value", F.sha2(f["value"], 256)))
    return found.withColumn("finds", hashed)


def score_patterns(finds: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT) -> DataFrame:
    """Confidence of each pattern that precedes enough different seeds: ``pattern, kind, confidence``.

    ``finds`` has ``kind, pattern, value, seed``.  Pattern and instance scores
    are derived from each other for a fixed number of rounds, as aggregates over
    the distinct edges between them.  An instance that is no seed counts for a pattern as much
    as the best pattern with another last word says, so that no pattern confirms itself.
    """
    last_word = F.substring_index("pattern", " ", -1).alias("word")
    edges = finds.groupBy("pattern", last_word, "kind", "value").agg(F.max("seed").alias("seed"))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    score = F.when(F.col("seed"), 1.0).otherwise(0.0)
    patterns, known = None, edges.withColumn("score", score)
    for turn in range(rounds):
        patterns = (
            known.groupBy("pattern", "kind")
            .agg(F.sum("score").alias("known"), F.count_if("seed").alias("seeds"))
            .where(F.col("seeds") >= support)
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("known") / F.col("instances")).alias("confidence"))
        )
        if turn < rounds - 1:
            said = edges.join(patterns, ["pattern", "kind"]).groupBy("value", "word").agg(F.max("confidence").alias("confidence"))
            first = said.groupBy("value").agg(F.max(F.struct("confidence", "word")).alias("first"))
            others = said.join(first, "value").where(F.col("word") != F.col("first.word"))
            second = others.groupBy("value").agg(F.max("confidence").alias("second"))
            other = F.when(F.col("word") == F.col("first.word"), F.col("second")).otherwise(F.col("first.confidence"))
            known = edges.join(first, "value", "left").join(second, "value", "left").withColumn("score", F.greatest(score, F.coalesce(other, F.lit(0.0))))
    return patterns


def find_personal_data(documents: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Personal data of every text: ``doc_id, text_hash, spans, learnt``.

    Both are arrays of ``(kind, start, end)`` in that order, by rule and by
    pattern, in code points.  One row per input row, repeated or not.  The texts
    are read once: what was found is written to the shared work folder, and scores are worked out from that.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "personal-data")
    scan(documents).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path)
    two_words = found.select("row", F.inline("finds"))
    both = F.array_distinct(F.array("pattern", F.substring_index("pattern", " ", -1)))
    finds = two_words.withColumn("pattern", F.explode(both))  # the last word alone is a pattern as well
    accepted = score_patterns(finds).where(F.col("confidence") >= confidence)
    learnt = (
        finds.where(~F.col("seed"))
        .join(accepted.select("pattern", "kind"), ["pattern", "kind"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("learnt"))
    )
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return found.join(learnt, "row", "left").select("doc_id", "text_hash", "spans", F.coalesce("learnt", none).alias("learnt"))


def without_spans(text: str, spans: list[dict]) -> str:
    """A text with each span replaced by its kind in brackets, overlapping ones by the first's."""
    parts, last = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= last:
            parts += [text[last : span["start"]], f"[{KINDS[span['kind']]}]"]
        last = max(last, span["end"])
    return "".join([*parts, text[last:]])


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with all personal data in ``text`` replaced, as ``without_spans`` does; other columns stay."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if found is None else without_spans(text, found) for text, found in zip(texts, spans)], dtype=object)

    text = F.col("text").cast("string")
    found = (
        find_personal_data(documents)
        .select("text_hash", F.concat("spans", "learnt").alias("found_spans"))
        .where(F.size("found_spans") > 0)
        .dropDuplicates(["text_hash"])  # copies have the same spans
    )
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_hash")).join(found, "text_hash", "left")
    clean = replace(F.col("row.text").cast("string"), F.col("found_spans"))
    return rows.select([clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, in order of kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(F.array_sort(spans), one))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the ``documents`` table under ``root``: counts by rule, and all spans.

    ``base_sha256`` is the digest of the spans that the rules find.
    """
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)),
        F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
        _written(F.concat("spans", "learnt")).alias("spans"),
    )
