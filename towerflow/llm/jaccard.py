"""Documents whose word-shingle sets are alike, found exactly by an index of rare shingles.

Two sets can reach a Jaccard similarity only if they share one of their rarest
shingles, so only those are indexed, with their position in the set's order and
the set's size.  Two relations between sets save most of the work:

* In an index list, entries whose position or size rules a match out are skipped in blocks.
* A set that is very similar to another, its leader, takes over the leader's answers.
  The Jaccard distance is a metric: if two leaders are farther apart than their
  followers' distances allow, no follower of one can match a follower of the other, and if they
  match, the followers are connected already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerflow.llm.batches import text_slices
from towerflow.llm.components import component_ids
from towerflow.llm.shingles import mixed, shingle_sets
from towerflow.session import new_work_dir

# Words in a shingle, and the least similarity of alike sets in per cent.
WIDTH, PERCENT = 5, 80
# Cells of the table of shingle frequencies.  More cells order frequent shingles
# better; the result doesn't depend on them.
CELLS = 1 << 20
# Shingles counted together before what is repeated among them is passed on.
WINDOW = 500_000
# Bits of the filter that lets tasks skip documents before they read their words.
FILTER_BITS = 1 << 24


def digest(shingles: np.ndarray) -> int:
    """A number that stands for the whole set."""
    size = np.array([len(shingles)], np.uint64)
    return int(mixed(mixed(shingles).sum(dtype=np.uint64) + size).view(np.int64)[0])


def outline(shingles: np.ndarray) -> bytes:
    """For each of about as many cells as the set has shingles, whether it holds an odd number of them."""
    cells = max(8, 1 << len(shingles).bit_length())
    held = np.bincount((shingles % np.uint64(cells)).astype(np.int64), minlength=cells)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def differing_cells(left: bytes, right: bytes) -> int:
    """In how many cells two outlines differ: never more than the shingles that only one set has."""
    a, b = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    while len(b) > len(a):  # halving the cells adds those that are half of them apart
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def prefix_length(size: int, percent: int) -> int:
    """How many of a set's rarest shingles must be indexed."""
    return size - -(-size * percent // 100) + 1


class Corpus:
    """The shingle sets of ``documents`` (``doc_id, text``) and the work folder of one join."""

    def __init__(self, documents: DataFrame, width: int, percent: int):
        self.spark, self.width, self.percent = documents.sparkSession, width, percent
        self.folder = new_work_dir(self.spark, "set-join")
        self.documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def stored(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def describe(self) -> tuple[DataFrame, np.ndarray]:
        """``doc_id, set_id, size, outline`` of every document, and how frequent the shingles of each cell are (a power of two)."""
        width = self.width

        names = ["doc_id", "set_id", "size", "outline", "cell"]

        def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            cells, place = np.unique(shingles[counts > 1] % CELLS, return_inverse=True)
            most = np.zeros(len(cells), np.int64)
            np.maximum.at(most, place, counts[counts > 1])
            none = pa.nulls(len(cells), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, pa.array(most), pa.nulls(len(cells), pa.binary()), pa.array(cells.astype(np.int64))], names)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: dict[int, np.ndarray] = {}  # copies count once
            held = 0
            for batch in batches:
                for part in text_slices(batch):
                    sets = shingle_sets(part.column("text"), width)
                    numbers = [digest(s) for s in sets]
                    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                    outlines = pa.array([outline(s) for s in sets], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(numbers, pa.int64()), pa.array(sizes), outlines, pa.nulls(len(sets), pa.int64())], names
                    )
                    seen.update(zip(numbers, sets))
                    held += int(sizes.sum())
                    if held > WINDOW:
                        yield repeated(list(seen.values()))
                        seen, held = {}, 0
            if seen:
                yield repeated(list(seen.values()))

        found = self.stored(self.documents.mapInArrow(run, "doc_id long, set_id long, size long, outline binary, cell long"), "documents")
        cells = found.where("cell is not null").groupBy("cell").agg(F.floor(F.log2(F.sum("size"))).cast("int").alias("level")).toPandas()
        levels = np.zeros(CELLS, np.uint8)
        levels[cells["cell"].to_numpy()] = cells["level"].to_numpy()
        return found.where("cell is null").drop("cell"), levels

    def index(self, levels: np.ndarray) -> DataFrame:
        """``shingle, set_id, size, place, entries`` of every set's rarest shingles that another set's also have.

        Rarest means: of the least frequent cells first, then by hash.  ``entries`` counts the sets in the shingle's list.
        """
        width, percent = self.width, self.percent
        shared = self.spark.sparkContext.broadcast(levels)  # CELLS bytes, whatever the input

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            levels, seen = shared.value, set()
            for batch in batches:
                for part in text_slices(batch):
                    columns = [], [], [], []
                    for shingles in shingle_sets(part.column("text"), width):
                        name = digest(shingles)
                        if not len(shingles) or name in seen:
                            continue
                        seen.add(name)
                        order = np.argsort(levels[shingles % CELLS], kind="stable")[: prefix_length(len(shingles), percent)]
                        for column, values in zip(columns, (shingles[order], np.full(len(order), name), np.full(len(order), len(shingles), np.int32), np.arange(len(order), dtype=np.int32))):
                            column.append(values)
                    if len(seen) > 1_000_000:
                        seen.clear()
                    if columns[0]:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.concatenate(columns[0]).view(np.int64)), *(pa.array(np.concatenate(c)) for c in columns[1:])], ["shingle", "set_id", "size", "place"]
                        )

        rows = self.documents.mapInArrow(run, "shingle long, set_id long, size int, place int").repartition("shingle").distinct()
        in_list = F.count("*").over(Window.partitionBy("shingle"))
        return rows.withColumn("entries", in_list).where("entries > 1")

    def possible(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """``pairs`` (``a, b, slack``) without those whose outlines differ too much for the asked similarity less the slack."""
        percent = self.percent

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(*(batch.column(c).to_pylist() for c in ("a_outline", "b_outline", "sizes", "slack")))
                keep = []
                for left, right, sizes, slack in rows:
                    least = percent / 100 - slack - 1e-9
                    keep.append(differing_cells(left, right) <= (1 - least) / (1 + least) * sizes)
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        side = lambda name: sets.select(F.col("set_id").alias(name), F.col("outline").alias(f"{name}_outline"), F.col("size").alias(f"{name}_size"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        slim = both.select("a", "b", "a_outline", "b_outline", (F.col("a_size") + F.col("b_size")).alias("sizes"), F.col("slack").cast("double"))
        return slim.mapInArrow(run, "a long, b long")

    def whole_sets(self, pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        """``set_id, shingles`` of all sets in ``pairs`` (``a, b``).

        Only documents that stand for a set in such a pair are read into words: a
        filter of fixed size drops nearly all others first.
        """
        width = self.width
        needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        spot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
        readers = sets.join(needed, "set_id").select(spot.alias("spot"))
        words = readers.groupBy(F.shiftright("spot", 6).alias("word"))
        bits = words.agg(F.expr("bit_or(shiftleft(1L, int(spot % 64)))").alias("bits")).toPandas()  # at most FILTER_BITS / 64 rows
        filled = np.zeros(FILTER_BITS // 64, np.int64)
        filled[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
        wanted = self.spark.sparkContext.broadcast(filled)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = wanted.value
            for batch in batches:
                spots = batch.column("spot").to_numpy()
                for part in text_slices(batch.filter(pa.array(words[spots >> 6] >> (spots & 63) & 1 == 1))):
                    found = shingle_sets(part.column("text"), width)
                    bounds = np.cumsum([0, *map(len, found)])
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array([digest(s) for s in found], pa.int64()), lists], ["set_id", "shingles"])

        texts = self.documents.where("doc_id is not null").select(spot.alias("spot"), "text").mapInArrow(read, "set_id long, shingles array<long>")
        return self.stored(texts, f"{name}-sets")

    def compared(self, pairs: DataFrame, whole: DataFrame, name: str) -> DataFrame:
        """``a, b, common, all``: sizes of the intersection and union of each pair of ``whole`` sets."""

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for left, right in zip(batch.column("left"), batch.column("right")):
                    a, b = left.values.to_numpy().view(np.uint64), right.values.to_numpy().view(np.uint64)
                    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                    found.append((common, len(a) + len(b) - common))
                common, union = np.array(found, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common), pa.array(union)], ["a", "b", "common", "all"])

        both = pairs.join(whole.toDF("a", "left"), "a").join(whole.toDF("b", "right"), "b")
        return self.stored(both.mapInArrow(compare, "a long, b long, common long, all long").distinct(), name)

    def alike(self, asked: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        """``a, b, common, all`` of the ``asked`` pairs (``a, b, slack``) that may be alike, from the whole sets."""
        pairs = self.stored(self.possible(asked, sets), f"{name}-possible")
        return self.compared(pairs, self.whole_sets(pairs, sets, name), name)

    def differences(self, pairs: DataFrame, whole: DataFrame, name: str) -> DataFrame:
        """A row for each ``shingle`` that only one set of a pair has: ``a, b, inside`` as in ``pairs``, their number ``apart``, and whether the two are ``alike``."""
        percent = self.percent
        names = ["a", "b", "inside", "apart", "alike", "shingle"]

        def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    left, right = (batch.column(side)[row].values.to_numpy() for side in ("left", "right"))
                    only = np.setxor1d(left, right)
                    union = (len(left) + len(right) + len(only)) // 2
                    alike = (union - len(only)) * 100 >= union * percent
                    same = [batch.column(c)[row] for c in names[:3]] + [pa.scalar(len(only), pa.int64()), pa.scalar(alike)]
                    yield pa.RecordBatch.from_arrays([*(pa.repeat(value, len(only)) for value in same), pa.array(only)], names)

        both = pairs.join(whole.dropDuplicates(["set_id"]).toDF("a", "left"), "a").join(whole.dropDuplicates(["set_id"]).toDF("b", "right"), "b")
        return self.stored(both.mapInArrow(differ, "a long, b long, inside boolean, apart long, alike boolean, shingle long"), name)

    def links_around(self, near: DataFrame, followers: DataFrame, sets: DataFrame) -> DataFrame:
        """Links ``a, b`` between the groups of leaders that are ``near`` each other (``a, b, gap``) but not alike.

        The leader with more followers is the centre.  Each set of the other group is compared with it.  One that is not
        alike to the centre can be alike to a follower only if both differ from the centre in the same
        shingles: in more than ``(1 - c) / 2`` of the follower's, with ``c = (1 - t) / (1 + t)`` for a least similarity ``t``.
        So followers look partners up by their differences, starting with those that fewest sets of other groups have.
        """
        held = followers.groupBy("leader").agg(F.count("*").alias("n"), F.max("apart").alias("reach"))
        side = lambda c: held.toDF(c, f"{c}_n", f"{c}_reach")
        sided = near.join(side("a"), "a", "left").join(side("b"), "b", "left").fillna(0)
        first = F.col("a_n") >= F.col("b_n")
        around = sided.select(
            F.when(first, F.col("a")).otherwise(F.col("b")).alias("a"),
            F.when(first, F.col("b")).otherwise(F.col("a")).alias("leader"),
            F.when(first, F.col("a_reach")).otherwise(F.col("b_reach")).alias("reach"),
            "gap",
        )
        group = followers.select("leader", F.col("set_id").alias("b"), "apart")
        itself = around.select("leader", F.col("leader").alias("b"), F.lit(0.0).alias("apart")).distinct()
        outside = around.join(group.union(itself), "leader").where(F.col("apart") + F.col("reach") >= F.col("gap"))
        inside = group.withColumnRenamed("leader", "a").join(around, "a", "left_semi")
        pairs = self.stored(
            outside.select("a", "b", F.lit(False).alias("inside")).distinct().union(inside.select("a", "b", F.lit(True).alias("inside"))), "around"
        )
        whole = self.whole_sets(pairs, sets, "around")
        differing = self.differences(pairs, whole, "differences")

        others = differing.where("not inside and not alike")
        holders = others.groupBy("a", "shingle").agg(F.count("*").alias("holders"))
        rarest = Window.partitionBy("a", "b").orderBy(F.coalesce("holders", F.lit(0)), "shingle")
        share = self.percent / (100 + self.percent)  # (1 - c) / 2
        looked_up = (
            differing.where("inside")
            .join(holders, ["a", "shingle"], "left")
            .withColumn("place", F.row_number().over(rarest))
            .where((F.col("place") <= F.col("apart") - F.floor(F.col("apart") * share - 1e-9)) & F.col("holders").isNotNull())
        )
        met = looked_up.select("a", "shingle", F.col("b").alias("one")).join(others.select("a", "shingle", F.col("b").alias("other")), ["a", "shingle"])
        partners = met.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), F.lit(0.0).alias("slack")).distinct()
        possible = self.stored(self.possible(partners, sets), "around-possible")
        found = self.compared(possible, whole, "around-compared").where(F.col("common") * 100 >= F.col("all") * self.percent)
        return differing.where("not inside and alike").select("a", "b").distinct().union(found.select("a", "b"))

    def leaders(self, index: DataFrame) -> DataFrame:
        """For each set, the other set that most often is the most central in its index lists: ``a`` (the set), ``b``.

        The longer the lists in which a set's rarest shingles stand, the more central it is: of a text and
        its edited copies, the text, which is nearest to all.  Lists are looked at by size, so that a leader is
        of about the set's size.  Sets that share less than a tenth of their indexed shingles with any leader have none.
        """
        indexed = F.col("size") - F.ceil(F.col("size") * self.percent / 100) + 1
        central = index.groupBy("set_id").agg((F.sum(F.col("entries") - 1) / F.first(indexed)).alias("central"))
        same_size = Window.partitionBy("shingle", self._block("size"))
        leader = F.max(F.struct("central", "set_id")).over(same_size)["set_id"]
        votes = index.join(central, "set_id").select("set_id", "size", leader.alias("leader")).where("leader != set_id")
        counted = votes.groupBy("set_id", "size", "leader").agg(F.count("*").alias("votes"))
        best = counted.groupBy("set_id", "size").agg(F.max(F.struct("votes", "leader")).alias("best"))
        enough = F.col("best.votes") * 1000 >= F.col("size") * (100 - self.percent)
        return best.where(enough).select(F.col("set_id").alias("a"), F.col("best.leader").alias("b"))

    def _block(self, size: str | Column) -> Column:
        """Sizes in one block, or in neighbouring ones, may be alike."""
        return F.floor(F.ln(size) / math.log(100 / self.percent)).cast("int")

    def meetings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Pairs of entries of one index list whose sets may be alike: columns of both, ``right``'s with ``other_``.

        Entries have ``shingle``, ``size`` and ``rest``, how much of the set is left from the shingle on.
        Partners of at least an entry's size lie in the list's blocks from its own size up to what its rest
        can still match; all other blocks are skipped.
        """
        most = F.floor(F.col("rest") * 100 / self.percent)
        probing = left.where(most >= F.col("size")).withColumn("block", F.explode(F.sequence(self._block("size"), self._block(most))))
        stored = right.select(F.col("shingle"), self._block("size").alias("block"), *(F.col(c).alias(f"other_{c}") for c in right.columns if c != "shingle"))
        fits = F.least("rest", "other_rest") * (100 + self.percent) >= (F.col("size") + F.col("other_size")) * self.percent
        return probing.join(stored, ["shingle", "block"]).where(fits)


def alike_sets(documents: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sets of ``documents`` (``doc_id, set_id, size``), and links ``a, b`` that connect all alike sets.

    Not every alike pair is among the links, but every such pair is connected by them.
    """
    corpus = Corpus(documents, width, percent)
    described, levels = corpus.describe()
    sets = corpus.stored(
        described.where("doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("outline").alias("outline")), "sets"
    )
    index = corpus.stored(corpus.index(levels), "index").withColumn("rest", F.col("size") - F.col("place"))
    is_alike = F.col("common") * 100 >= F.col("all") * percent

    led = corpus.alike(corpus.leaders(index).withColumn("slack", F.lit(0.0)), sets, "led").where(is_alike)
    apart = 1 - F.col("common") / F.col("all")
    followers = led.select(F.col("a").alias("set_id"), F.col("b").alias("leader"), apart.alias("apart"))
    entries = corpus.stored(
        index.join(followers, "set_id", "left").withColumn("leader", F.coalesce("leader", "set_id")).withColumn("apart", F.coalesce("apart", F.lit(0.0))), "entries"
    )

    # Each list keeps one entry per leader and size, with the best that its followers allow.
    groups = entries.groupBy("shingle", "leader", "size").agg(F.max("rest").alias("rest"), F.max("apart").alias("apart"))
    met = corpus.meetings(groups, groups).where("leader != other_leader")
    pairs = (
        met.groupBy(F.least("leader", "other_leader").alias("a"), F.greatest("leader", "other_leader").alias("b"))
        .agg(F.max(F.col("apart") + F.col("other_apart")).alias("slack"))
        .join(led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    pairs = corpus.stored(pairs, "leader-pairs")
    between = corpus.alike(pairs, sets, "between")
    links = led.select("a", "b").union(between.where(is_alike).select("a", "b"))

    # Followers of leaders that are near but not alike may still match each other.
    limit = 1 - percent / 100 + 1e-9
    near = between.where(~is_alike).join(pairs, ["a", "b"]).select("a", "b", (apart - limit).alias("gap")).where("gap <= slack")
    if near.isEmpty():
        return described, links
    groups = component_ids(links)
    for side in ("a", "b"):
        near = near.join(groups.toDF(side, f"{side}_group"), side, "left").withColumn(f"{side}_group", F.coalesce(f"{side}_group", side))
    open_pairs = corpus.stored(near.where("a_group != b_group").select("a", "b", "gap"), "near-leaders")
    return described, links.union(corpus.links_around(open_pairs, followers, sets))


def similar_documents(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Groups of alike documents: ``doc_id, n_shingles, component_id``, a row per input row.

    Two documents are linked if the Jaccard similarity of their sets of distinct
    ``width``-word shingles is at least ``percent`` per cent.  ``component_id`` is the smallest
    ``doc_id`` reachable by links, itself included.  Texts without a word, null texts and
    rows without ``doc_id`` are linked with nothing.
    """
    described, links = alike_sets(documents, width, percent)
    groups = component_ids(links).toDF("set_id", "root")
    rooted = described.join(groups, "set_id", "left").withColumn("root", F.when(F.col("size") > 0, F.coalesce("root", "set_id")))
    first = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return rooted.join(first, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``documents`` without those that are alike to one with a smaller id, directly or through others.

    Rows that share a ``doc_id`` are one document and stay or go together.
    """
    dropped = similar_documents(documents, width, percent).where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the ``documents`` table under ``root`` that share 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), 4, 85)
