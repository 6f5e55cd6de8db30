"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three characters
by rank.  A document is compared to each profile by the out-of-place distance:
for each of its own most frequent n-grams, how many ranks apart the two lists
put it, or the most possible if the profile lacks it.  The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from towerflow.llm.batches import extended, text_slices

PROFILE_SIZE = 400
UNKNOWN = "und"
# Labelled documents per language from which profiles are made, about.
SAMPLE = 4_000
# Stands for everything between words; not a letter itself.
BORDER = 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else the border."""
    return np.array([i if chr(i).isalpha() else BORDER for i in range(0x110000)], np.int64)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text's lower-cased words as numbers, and their counts.

    Words are runs of letters; n-grams of two or three characters may begin or
    end with a word's border.  Without a letter there are none.
    """
    data = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.concatenate([[BORDER], _letters()[data], [BORDER]])
    points = points[np.concatenate([[True], (points[1:] != BORDER) | (points[:-1] != BORDER)])]
    a, b, c = points[:-2], points[1:-1], points[2:]
    pairs = points[:-1] << 21 | points[1:]
    inner = b != BORDER
    return np.unique(np.concatenate([b[inner], pairs, (a << 42 | b << 21 | c)[inner]]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams by rank; ties go by the n-gram's number."""
    if len(grams) > size:
        keep = counts >= np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[keep], counts[keep]
    return grams[np.lexsort((grams, -counts))][:size]


def train_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, sample: int = SAMPLE) -> dict[str, list[int]]:
    """The profile of every ``lang`` in ``labelled`` (``doc_id, text, lang``), most frequent n-gram first.

    Of each language about ``sample`` documents are used, chosen by a hash of
    their id and text.  Rows without text or language are left out.  The result
    holds ``size`` numbers per language.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("string"), "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().select("lang", (F.lit(sample) / F.col("count")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.join(F.broadcast(sizes), "lang").where(chance < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = part.to_pandas()
                for lang, texts in rows.groupby("lang")["text"]:
                    found = [ngrams(text) for text in texts]
                    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                    counts = np.bincount(place, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    top = counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Language profiles ready for comparison."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=0)
        ranks = [(gram, number, rank) for number, name in enumerate(self.names) for rank, gram in enumerate(profiles[name])]
        self.grams = np.unique([gram for gram, _, _ in ranks]).astype(np.int64)
        # A row of ranks per known n-gram; one more row, for n-grams that no profile has.
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for gram, number, rank in ranks:
            self.ranks[np.searchsorted(self.grams, gram), number] = rank

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0 (nothing in common) to 1 (its very profile)."""
        own = ranked(*ngrams(text), self.size) if text and self.names else ()
        if len(own) < 2:  # the border pair alone: no letter
            return UNKNOWN, 0.0
        place = np.searchsorted(self.grams, own)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != own] = len(self.grams)
        known = self.ranks[place]
        apart = np.where(known < 0, self.size, np.abs(known - np.arange(len(own))[:, None]))
        distances = apart.sum(axis=0)
        nearest = int(distances.argmin())
        return self.names[nearest], float(1 - distances[nearest] / (self.size * len(own)))


def identify(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``documents``, from whole texts.

    A text that is null or has no letter gets ``und`` and 0, as does every text if
    there are no profiles.  Ties go to the first language by name.  Columns of those names are replaced.
    """
    documents = documents.drop("lang_pred", "score")

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for batch in batches:
            for part in text_slices(batch):
                found = [known.classify(text) for text in part.column("text").to_pylist()]
                names, scores = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*part.schema.names, "lang_pred", "score"]
                )

    schema = extended(documents.schema, lang_pred=StringType(), score=DoubleType())
    return documents.mapInArrow(classify, schema)


def keep_known_language(documents: DataFrame) -> DataFrame:
    """Learn the languages of ``documents`` from its labels and drop the texts without any language.

    ``lang`` keeps its label and is filled with the prediction where it is null.  All other columns stay as they are.
    """
    # Under neutral names, no column can clash with the classifier's.
    names = {c: "text" if c == "text" else f"column_{i}" for i, c in enumerate(documents.columns)}
    found = identify(documents.toDF(*names.values()), train_profiles(documents)).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*(F.coalesce(own, "lang_pred").alias(c) if c == "lang" else F.col(own).alias(c) for c, own in names.items()))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text in the ``documents`` table under ``root``.

    Profiles are learnt from four fifths of the ids, chosen by checksum; the
    rest is ``held_out``, to measure accuracy on.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = train_profiles(documents.where(~held_out))
    found = identify(documents.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
