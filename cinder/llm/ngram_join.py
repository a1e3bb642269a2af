"""Near-duplicate documents: a Jaccard self-join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 80 %.  The join filters with adaptive multi-match
prefixes.  All documents order their shingles alike, rare before common.  A set
of n shingles that must share at least r = ceil(0.8 n) with any partner shows
its first n - r + k shingles, and two such prefixes have at least the smaller k
in common.  Each document picks its own k: a prefix that reaches into common
shingles, and so would meet many documents, is lengthened in exchange for more
required matches.

Documents with equal sets are one set from the start.  For components it is
enough to check pairs between different components.  So a set is first compared
with the most central set it shares shingles with, then with the centres of other
components, and with their members only where its distance from the centre
leaves a link possible.  No link between components is lost, and large
groups of near copies never expand into all their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.components import connected_components
from cinder.llm.hashing import KeyCounts, mix, shingle_sets
from cinder.llm.storage import in_small_batches, small_side, stored
from cinder.session import read_table

#: A shingle is common if one document in so many has it: the table of common
#: shingles then has at most this many times the mean number of shingles of a document.
COMMON_SHARE = 1000
#: Shingles that a task counts at once, to find the common ones.
COUNTED = 500_000
Batches = Iterator[pa.RecordBatch]


def _signature(shingles: np.ndarray) -> int:
    """64 bits that identify a set of shingles."""
    return int(mix(np.array([mix(shingles).sum() ^ np.uint64(len(shingles))]))[0].view(np.int64))


def _table(**columns: tuple[object, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], names=list(columns))


def _sets_and_common(width: int) -> Callable[[Batches], Batches]:
    """A row per document (doc_id, size, id of its set), and a row (null, count,
    shingle) for each shingle with the common share of a partition's different sets."""
    def run(batches: Batches) -> Batches:
        seen, counts = set(), KeyCounts(COUNTED)
        for batch in batches:
            sizes, keys = [], []
            for _, shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                keys.append(_signature(shingles))
                if len(shingles) and keys[-1] not in seen:
                    seen.add(keys[-1])
                    counts.add(shingles)
            yield _table(doc_id=(batch["doc_id"], pa.int64()), common=([False] * len(keys), pa.bool_()),
                         n=(sizes, pa.int64()), set_id=(keys, pa.int64()))
        counts.merge()
        common = counts.counts >= max(2, len(seen) / COMMON_SHARE)
        yield _table(doc_id=([None] * int(common.sum()), pa.int64()), common=([True] * int(common.sum()), pa.bool_()),
                     n=(counts.counts[common], pa.int64()), set_id=(counts.keys[common].view(np.int64), pa.int64()))
    return run


def least_matches(n: int) -> int:
    """Matches that every document of n shingles asks for at least."""
    return 1 + n // 16


def enough(n: Column, percent: int) -> Column:
    """Matches that any partner of a document of n shingles asks for at least: it has ``percent`` of them or more."""
    return 1 + F.floor(F.ceil(n * percent / 100) / 16)


def may_link(shared: Column, n: Column, rest: Column, other_n: Column, other_rest: Column, percent: int) -> Column:
    """Whether two sets can still link when their prefixes have ``shared`` shingles in common.

    Beyond the prefix that ends first in the common order, they share at most what that prefix left out (``rest``)."""
    return (100 + percent) * (shared + F.greatest(rest, other_rest)) >= percent * (n + other_n)


def prefix_length(shingles: np.ndarray, meets: np.ndarray, percent: int) -> tuple[int, int]:
    """Prefix length and required matches k of a set.

    ``meets`` has, in the common order, how many sets each shingle is expected
    to meet.  The cost of k is the sets met while reading the prefix plus the
    checks of those that may reach k matches."""
    n = len(shingles)
    least = n - (percent * n + 99) // 100
    met = np.concatenate(([0], np.cumsum(meets)))
    base = least_matches(n)
    options = [base * k for k in (1, 2, 4, 8) if least + base * k <= n] or [n - least]
    costs = [least + k + met[least + k] + n * met[least + k] / k for k in options]
    k = options[int(np.argmin(costs))]
    return least + k, k


def _prefixes(width: int, percent: int, common: np.ndarray, counts: np.ndarray) -> Callable[[Batches], Batches]:
    def distinct_sets(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        seen = set()
        for batch in batches:
            for _, shingles in shingle_sets(batch["text"], width):
                if len(shingles) and (key := _signature(shingles)) not in seen:
                    seen.add(key)
                    yield key, shingles

    def run(batches: Batches) -> Batches:
        rows: list[tuple[np.ndarray, int, int, int, int, np.ndarray]] = []
        size = 0

        def out() -> pa.RecordBatch:
            each = [len(r[0]) for r in rows]
            column = lambda k: (np.repeat(np.array([r[k] for r in rows], np.int64), each), pa.int64())
            shingles = np.concatenate([np.zeros(0, np.uint64), *(r[0] for r in rows)])
            return _table(shingle=(shingles.view(np.int64), pa.int64()), set_id=column(1), n=column(2), rest=column(3),
                          n_common=column(4), common=(np.concatenate([np.zeros(0, bool), *(r[5] for r in rows)]), pa.bool_()))

        for key, shingles in distinct_sets(batches):
            meets = np.zeros(len(shingles), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                meets = np.where(common[at] == shingles, counts[at], 0)
            if meets.any():
                order = np.argsort(meets, kind="stable")
                shingles, meets = shingles[order], meets[order]
            length, _ = prefix_length(shingles, meets, percent)
            rows.append((shingles[:length], key, len(shingles), len(shingles) - length, int((meets > 0).sum()), meets[:length] > 0))
            size += length
            if size > 200_000:
                yield out()
                rows, size = [], 0
        if rows:
            yield out()
    return run


def pack(shingles: np.ndarray) -> bytes:
    """The low 40 bits of each shingle, enough to tell those of two documents apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Undo ``pack``, as far as it keeps the shingles."""
    part = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 5)
    whole = np.zeros((len(part), 8), np.uint8)
    whole[:, :5] = part
    return whole.view("<u8").ravel()


def _full_sets(width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield _table(set_id=(batch["set_id"], pa.int64()),
                         shingles=([pack(s) for _, s in shingle_sets(batch["text"], width)], pa.binary()))
    return run


def _overlaps(batches: Batches) -> Batches:
    for batch in batches:
        shared, total = [], []
        for x, y in zip(batch["x_shingles"], batch["y_shingles"]):
            both = np.sort(np.concatenate((unpack(x), unpack(y))))
            shared.append(int((both[1:] == both[:-1]).sum()))
            total.append(len(both) - shared[-1])
        yield _table(x=(batch["x"], pa.int64()), y=(batch["y"], pa.int64()),
                     shared=(shared, pa.int64()), total=(total, pa.int64()))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) of sets with their Jaccard distance, and whether they link."""
    pairs = pairs.join(sets.toDF("x", "x_shingles"), "x").join(sets.toDF("y", "y_shingles"), "y")
    pairs = pairs.select("x", "y", "x_shingles", "y_shingles").mapInArrow(_overlaps, "x long, y long, shared long, total long")
    return stored(pairs.select("x", "y", (1 - F.col("shared") / F.col("total")).alias("distance"),
                               (100 * F.col("shared") >= percent * F.col("total")).alias("linked")), "compared_sets")


def _linked_by_common(placed: DataFrame, percent: int) -> DataFrame:
    """The common shingles of sets that could link with another set by common shingles alone.

    Sets that share no rarer shingle have at most the common ones of either in
    common.  Near copies of one text that are too far apart mostly fail this."""
    common = placed.where("common")
    room = F.floor((100 + percent) * F.col("n_common") / percent) - F.col("n")  # size of the largest partner
    bounds = common.groupBy("shingle").agg(F.min("n").alias("smallest"), F.max(room).alias("most_room"))
    return common.join(bounds, "shingle").where((F.col("smallest") <= room) & (F.col("n") <= F.col("most_room"))).drop("smallest", "most_room")


def _near_stars(placed: DataFrame, percent: int) -> DataFrame:
    """Sets (x) and centres of stars in larger components (y) with a member that shares enough shingles."""
    stars = placed.groupBy("shingle", F.col("pivot").alias("y"), F.col("group").alias("y_group")).agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("rest").alias("most_rest"))
    return (placed.join(stars, "shingle").where(F.col("group") < F.col("y_group"))
            .groupBy(F.col("set_id").alias("x"), "y").agg(
                F.count("*").alias("shared"), F.max("n").alias("n"), F.max("rest").alias("rest"),
                F.min("least_n").alias("least_n"), F.max("most_n").alias("most_n"), F.max("most_rest").alias("most_rest"))
            .where((100 * F.col("most_n") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("least_n"))
                   & may_link(F.col("shared"), F.col("n"), F.col("rest"), F.col("least_n"), F.col("most_rest"), percent))
            .select("x", "y"))


def _set_components(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (id, component) of linked sets, from the prefixes that share shingles."""
    met = index.groupBy("shingle").agg(F.count("*").alias("met"))
    central = index.join(met, "shingle").groupBy("set_id").agg((F.sum("met") / F.max("n")).alias("central"))
    index = stored(index.join(central, "set_id"), "ranked_prefixes")

    # First each set meets one central set only.
    pivots = index.groupBy("shingle").agg(F.max(F.struct("central", "set_id"))["set_id"].alias("pivot"))
    met = index.join(pivots, "shingle").groupBy(F.col("set_id").alias("x"), F.col("pivot").alias("y")).agg(
        F.count("*").alias("shared"))
    nearest = met.groupBy("x").agg(F.max_by("y", F.struct("shared", "y")).alias("y"))
    first = _compared(nearest, sets, percent)
    links = first.where("linked").select(F.col("x").alias("a"), F.col("y").alias("b"))
    components = connected_components(links).withColumnRenamed("id", "set_id")
    labels = connected_components(links)
    sizes = labels.groupBy("component").agg(F.count("*").alias("members"))
    star = first.where("linked").select(F.col("x").alias("set_id"), F.col("y").alias("pivot"), "distance")
    placed = (index.drop("central").join(labels.join(sizes, "component").withColumnRenamed("id", "set_id"), "set_id", "left")
              .join(star, "set_id", "left")
              .withColumn("group", F.struct(F.coalesce("members", F.lit(1)).alias("members"),
                                            F.coalesce("component", "set_id").alias("component")))
              .withColumn("pivot", F.coalesce("pivot", "set_id")).withColumn("distance", F.coalesce("distance", F.lit(0.0)))
              .drop("members", "component"))
    placed = stored(placed, "placed_prefixes")

    # Then each meets the central sets of larger components with which it shares enough shingles.
    apart = placed.groupBy("shingle").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi")
    placed = placed.join(apart.select("shingle"), "shingle")
    near = _near_stars(placed.where("NOT common").withColumn("rest", F.greatest("rest", "n_common")), percent).union(
        _near_stars(_linked_by_common(placed, percent), percent)).distinct()
    second = _compared(near, sets, percent)

    # Jaccard distance obeys the triangle inequality: a set can only link with a member of a star if its
    # distance from the centre is at most the member's plus the largest distance of a link.
    widest = 1 - percent / 100 + 1e-9
    links = links.union(second.where("linked").select(F.col("x").alias("a"), F.col("y").alias("b")))
    labels = connected_components(links)
    open_pairs = second.where(~F.col("linked") & (F.col("distance") <= 2 * widest)).select("x", "y", "distance")
    for side in ("x", "y"):
        open_pairs = open_pairs.join(labels.toDF(side, f"{side}_component"), side, "left")
    open_pairs = (open_pairs.where(F.coalesce("x_component", "x") != F.coalesce("y_component", "y"))
                  .select("x", F.col("y").alias("pivot"), F.col("distance").alias("x_distance")))
    x = placed.select("shingle", F.col("set_id").alias("x"), F.col("n").alias("x_n"), F.col("rest").alias("x_rest")).join(open_pairs, "x")
    y = placed.where("set_id <> pivot").select("shingle", "pivot", F.col("set_id").alias("y"), "n", "rest", "distance")

    # A set that must share t of the h shingles it has in common with a star's members has at least
    # one of the h - t + 1 rarest in common with any partner, so only those meet.
    held = y.groupBy("shingle", "pivot").agg(F.count("*").alias("held"), F.min("n").alias("least_n"),
                                             F.max("rest").alias("most_rest"))
    whole = Window.partitionBy("x", "pivot")
    least_n = F.greatest(F.min("least_n").over(whole), F.col("x_n") * percent / 100)
    most_rest = F.greatest(F.max("most_rest").over(whole), F.col("x_rest"))
    x = (x.join(held, ["shingle", "pivot"])
         .withColumn("must", F.greatest(F.ceil(percent * (F.col("x_n") + least_n) / (100 + percent) - 1e-6) - most_rest, F.lit(1)))
         .withColumn("had", F.count("*").over(whole))
         .withColumn("place", F.row_number().over(whole.orderBy("held", "shingle")))
         .where("place <= had - must + 1").select("shingle", "pivot", "x", "x_n", "x_distance"))
    pairs = (x.join(y, ["shingle", "pivot"])
             .where((F.col("x_distance") - F.col("distance") <= widest)
                    & (100 * F.least("n", "x_n") >= percent * F.greatest("n", "x_n")))
             .select("x", "y").distinct())
    rest = _compared(pairs, sets, percent).where("linked").select(F.col("x").alias("a"), F.col("y").alias("b"))
    return connected_components(links.union(rest))


def near_duplicate_components(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Components of documents linked by shingle similarity.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns a row
    per input row: doc_id, n_shingles (size of its set) and component_id, the
    smallest doc_id reachable by links, its own included.  Null or blank texts
    have an empty set and link with nothing.  Repeated rows are copies of each
    other.  A null doc_id never names a component of other documents.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(docs.mapInArrow(_sets_and_common(width), "doc_id long, common boolean, n long, set_id long"),
                   "document_sets")
    members = found.where("not common").drop("common")
    n_sets = members.where("n > 0").count()
    common = (found.where("common").groupBy(F.col("set_id").alias("shingle")).agg(F.sum("n").alias("n"))
              .where(F.col("n") >= max(2.0, n_sets / COMMON_SHARE)).toPandas())
    order = np.argsort(common["shingle"].to_numpy(np.int64).view(np.uint64))
    tokens = common["shingle"].to_numpy(np.int64).view(np.uint64)[order]
    prefixes = docs.select("text").mapInArrow(
        _prefixes(width, percent, tokens, common["n"].to_numpy(np.int64)[order]),
        "shingle long, set_id long, n long, rest long, n_common long, common boolean")
    # Common shingles are shared for sure; only the others, which few sets have, must meet to be found shared.
    holders = Window.partitionBy("shingle", "spread")
    prefixes = prefixes.withColumn("spread", F.when(F.col("common"), F.col("set_id")).otherwise(0))
    index = stored(prefixes.withColumn("lo", F.min("set_id").over(holders)).withColumn("hi", F.max("set_id").over(holders))
                   .where("common OR lo < hi").select("shingle", "set_id", "n", "rest", "n_common", "common").distinct(), "shared_prefixes")
    candidates = stored(index.groupBy("set_id").agg(F.count("*").alias("found"), enough(F.max("n"), percent).alias("enough"))
                        .where("found >= enough").select("set_id"), "candidate_ids")
    index = index.join(candidates, "set_id", "left_semi")
    firsts = (members.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
              .join(candidates, "set_id", "left_semi"))
    firsts = stored(firsts, "candidate_documents")
    texts = docs.join(small_side(firsts, firsts.count()), "doc_id").select("set_id", "text")
    sets = stored(texts.mapInArrow(_full_sets(width), "set_id long, shingles binary"), "candidate_sets")
    labels = _set_components(index, sets, percent)
    grouped = members.where("n > 0").join(labels.withColumnRenamed("id", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = grouped.join(least, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    alone = members.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.union(alone)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole table ``documents``."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
