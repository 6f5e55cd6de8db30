"""Turns documents into fill-in-the-middle examples, cut at token boundaries.

A text's middle is moved to its end, so that a model learns to write what fits
between a prefix and a suffix.  Cuts are drawn as token ranks.  A learned index
turns ranks into places in the text: straight lines, each within a bounded error of all boundaries
that it covers, predict a boundary's offset from its rank, and one stored byte per boundary corrects the prediction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.llm.batches import ragged, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, how many are rearranged, and how many of those have the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = 1
# Ranks that one line covers at first; lines that miss the error bound are halved.
LONGEST_LINE = 2_048
ERROR_BOUND = 127


@dataclass
class RankIndex:
    """Offsets of boundaries by rank: lines between known boundaries, and what they miss at each rank."""

    starts: np.ndarray  # first rank of each line, and the last rank of all
    offsets: np.ndarray  # the boundaries' offsets at these ranks
    residuals: np.ndarray  # int8 per rank

    @staticmethod
    def predict(ranks: np.ndarray, line: np.ndarray, starts: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Offsets at ``ranks`` on lines from ``(starts, low)`` to ``(ends, high)``, in integer arithmetic."""
        return low[line] + (ranks - starts[line]) * (high - low)[line] // np.maximum(ends - starts, 1)[line]

    @classmethod
    def fit(cls, boundaries: np.ndarray, bound: int = ERROR_BOUND, longest: int = LONGEST_LINE) -> RankIndex:
        """Index ascending ``boundaries``.  Lines are halved until each is within ``bound``; two neighbours always are."""
        last = max(len(boundaries) - 1, 0)
        residuals = np.zeros(len(boundaries), np.int8)
        starts = np.arange(0, last, longest)
        ends = np.minimum(starts + longest, last)
        done = [np.array([last])]
        while len(starts):
            sizes = ends - starts
            ranks, line = ragged(starts, sizes), np.repeat(np.arange(len(starts)), sizes)
            missed = boundaries[ranks] - cls.predict(ranks, line, starts, ends, boundaries[starts], boundaries[ends])
            good = np.maximum.reduceat(np.abs(missed), np.cumsum(sizes) - sizes) <= bound
            residuals[ranks[good[line]]] = missed[good[line]]
            done.append(starts[good])
            starts, ends = starts[~good], ends[~good]
            middles = (starts + ends) // 2
            starts, ends = np.concatenate([starts, middles]), np.concatenate([middles, ends])
        knots = np.sort(np.concatenate(done))
        return cls(knots, boundaries[knots] if len(boundaries) else boundaries, residuals)

    def offset(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of the boundaries with these ranks."""
        line = np.maximum(np.minimum(np.searchsorted(self.starts, ranks, side="right") - 1, len(self.starts) - 2), 0)
        ends, high = np.append(self.starts[1:], self.starts[-1]), np.append(self.offsets[1:], self.offsets[-1])
        return self.predict(ranks, line, self.starts, ends, self.offsets, high) + self.residuals[ranks]


def token_boundaries(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Boundary offsets in the joined texts, and the place of each text's first one there (and of one more).

    A token is a run of A-Z and a-z or any other single character.  A text of n tokens has n + 1 boundaries.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = (points | 32) - ord("a") < 26  # unsigned: what lies below "a" becomes large
    inner = np.ones(len(points) + 1, bool)
    inner[1:-1] = ~(letters[1:] & letters[:-1])
    inner[ends], inner[0] = True, True
    boundaries = np.flatnonzero(inner)
    # A text's first boundary is the one before's last: each text gets its own.
    first = np.searchsorted(boundaries, ends - lengths)
    counts = np.searchsorted(boundaries, ends) - first + 1
    return boundaries[ragged(first, counts)], np.concatenate([[0], np.cumsum(counts)])


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four numbers that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(documents: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One example per document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts tokens.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``, the text as it
    is, with null lengths.  Plain are about 10 of 100 texts, all that are null or
    empty, and all that hold one of the three marks.  Repeated ids are cut alike.  Other columns are not kept.
    """

    def example(text: str, n: int, cuts: tuple[int, int], draw: list[int]) -> tuple:
        if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draw[2] % 100 >= rearranged:
            return n, "plain", None, None, text
        a, b = cuts
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if draw[3] % 100 < suffix_first:
            return n, "spm", a, b - a, "".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
        return n, "psm", a, b - a, "".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                boundaries, first = token_boundaries(texts)
                index, counts = RankIndex.fit(boundaries), np.diff(first) - 1
                drawn = [draws(doc_id, seed) for doc_id in part.column("doc_id").to_pylist()]
                ranks = np.sort(np.array([d[:2] for d in drawn]) % (counts[:, None] + 1), axis=1)
                begins = index.offset(first[:-1])
                cuts = index.offset(first[:-1, None] + ranks) - begins[:, None]
                rows = [example(*row) for row in zip(texts, counts.tolist(), cuts.tolist(), drawn)]
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Examples from the ``documents`` table under ``root``, with digests of each example and of the text restored from it."""
    examples = rearrange(spark.read.parquet(f"{root}/documents.parquet"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
