"""Approximate nearest neighbours by inner product: NN-descent and greedy search of the graph it builds.

A neighbour of a neighbour is likely a neighbour.  Each round brings together,
at every vector, the vectors that list it or that it lists, compares them with
each other, and keeps the nearest that each has seen.  A search starts at a
vector's own neighbours and follows the lists of the best found so far.

Both go on as long as they find something.  A larger table needs a wider search,
so a sample of the queries is also compared with all vectors, and the search
remembers more until it finds enough of the sample's true neighbours.  Where
the lists do not lead to them, as among vectors of very different lengths, that
helps little; then every query is also compared with all vectors long enough to
beat what it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from barlytics.sources.workspace import materialize

#: Neighbours listed per vector, and random orders that give the first lists.
LISTED, ORDERS, BLOCK = 24, 4, 256
#: Descent ends with the first round that changes no larger share of the list entries.
SETTLED = 0.01
#: Best vectors that a search remembers at first, and how many new ones of them it follows at once.
REMEMBERED, FOLLOWED = 400, 200
#: Queries compared with all vectors, and the share of their neighbours that the search must find.
SAMPLE, RECALL = 200, 0.93
#: Of those, so many are measured again on the original vectors.
MEASURED = 64
#: A wider search is worth going on with while it leaves no larger share of what was missing.
STILL_MISSING = 0.5
#: Vectors and queries that are compared at once where the lists do not lead to the nearest.
GROUP, SLICE = 1 << 16, 256


def _top(rows: DataFrame, by: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group; Spark keeps so many of each task before it shuffles."""
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("place") <= n).drop("place")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _codes(column: pa.Array) -> np.ndarray:
    """Vectors in one byte per part, of equal length."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.int8)[ends[0] : ends[-1]].reshape(len(column), -1).astype(np.float32)


def encode(points: DataFrame, longest: float, largest: float) -> DataFrame:
    """Adds ``code`` to ``id`` and ``vector``: the vector in bytes, with one more part that makes all equally long.

    Among equally long vectors the largest inner product is also the smallest
    distance, so neighbours of neighbours are near.
    """
    scale = 127 / max(largest, longest / 4)  # the part that is added is rarely large

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                rest = np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1, keepdims=True), 0))
                codes = np.clip(np.rint(np.hstack([x, rest]) * scale), -127, 127).astype(np.int8)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary())], ["id", "vector", "code"])

    return points.select("id", "vector").mapInArrow(run, "id long, vector array<float>, code binary")


def _pairs(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(near.astype(np.float32))], ["a", "b", "near"])


def _best_in_block(ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    near = x @ x.T
    np.fill_diagonal(near, -np.inf)
    n = min(LISTED, len(ids) - 1)
    best = np.argpartition(-near, n - 1, axis=1)[:, :n] if n else np.zeros((len(ids), 0), np.int64)
    return _pairs(np.repeat(ids, n), ids[best].ravel(), np.take_along_axis(near, best, 1).ravel())


def first_lists(points: DataFrame) -> DataFrame:
    """``a``, ``b``, ``near``: the nearest in blocks of vectors that fall on the same sides of random planes."""
    lists = []
    for seed in range(ORDERS):

        def sides(batches: Iterator[pa.RecordBatch], seed=seed) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _codes(batch.column(1))
                side = (x @ np.random.default_rng(seed).normal(size=(x.shape[1], 24)) > 0) @ (1 << np.arange(24))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(side.astype(np.int32))], ["id", "code", "side"])

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, x = np.zeros(0, np.int64), None
            for batch in batches:
                new = _codes(batch.column(1))
                ids, x = np.concatenate((ids, batch.column(0).to_numpy())), new if x is None else np.vstack((x, new))
                while len(ids) >= 2 * BLOCK:  # so the last block is no smaller than the others
                    yield _best_in_block(ids[:BLOCK], x[:BLOCK])
                    ids, x = ids[BLOCK:], x[BLOCK:]
            if len(ids):
                yield _best_in_block(ids, x)

        placed = points.select("id", "code").mapInArrow(sides, "id long, code binary, side int")
        lists.append(placed.repartitionByRange("side", "id").sortWithinPartitions("side", "id").select("id", "code").mapInArrow(blocks, "a long, b long, near float"))
    rows = lists[0]
    for other in lists[1:]:
        rows = rows.union(other)
    return _top(rows.distinct(), "a", [F.desc("near"), F.col("b")], LISTED)


def both_ways(lists: DataFrame) -> DataFrame:
    """``at`` and ``id``: each vector with those it lists and the nearest of those that list it."""
    back = _top(lists.select(F.col("b").alias("at"), F.col("a").alias("id"), "near"), "at", [F.desc("near"), F.col("id")], LISTED)
    return lists.select(F.col("a").alias("at"), F.col("b").alias("id")).union(back.select("at", "id")).distinct()


def descend(lists: DataFrame, points: DataFrame) -> DataFrame:
    """One round: compare all vectors that meet at a common neighbour, and keep the nearest of each; ``changed`` marks new entries."""
    worst = lists.groupBy("a").agg(F.min("near").alias("worst"), F.count("*").alias("listed"))
    worst = points.join(worst, F.col("id") == F.col("a"), "left").select("id", "code", F.when(F.col("listed") >= LISTED, F.col("worst")).otherwise(F.lit(float("-inf"))).cast("float").alias("worst"))
    groups = both_ways(lists).join(worst, "id").groupBy("at").agg(F.collect_list(F.struct("id", "worst", "code")).alias("members"))  # at most 2 * LISTED

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            ids, worst, x = (column.values.field(name) for name in ("id", "worst", "code"))
            ids, worst, x = ids.to_numpy(), worst.to_numpy(), _codes(x)
            found = []
            for a, b in zip(column.offsets.to_numpy(), column.offsets.to_numpy()[1:]):
                near = x[a:b] @ x[a:b].T
                np.fill_diagonal(near, -np.inf)
                i, j = np.nonzero(near > worst[a:b, None])
                found.append((ids[a + i], ids[a + j], near[i, j]))
            yield _pairs(*map(np.concatenate, zip(*found)))

    seen = groups.select("members").mapInArrow(compare, "a long, b long, near float")
    both = lists.select("a", "b", "near", F.lit(False).alias("changed")).union(seen.withColumn("changed", F.lit(True)))
    return _top(both.groupBy("a", "b").agg(F.max("near").alias("near"), F.min("changed").alias("changed")), "a", [F.desc("near"), F.col("b")], LISTED)


def _measured(pairs: DataFrame, asked: DataFrame, points: DataFrame) -> DataFrame:
    """Adds ``near``, the inner product in double precision, to pairs of ``query`` and ``id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = np.einsum("ij,ij->i", _matrix(batch.column(2)), _matrix(batch.column(3)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near)], ["query", "id", "near"])

    both = pairs.join(points.select("id", "vector"), "id").join(asked.select(F.col("id").alias("query"), F.col("vector").alias("wanted")), "query")
    return both.select("query", "id", "wanted", "vector").mapInArrow(run, "query long, id long, near double")


def least_near(sample: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """``query`` and ``least``: the inner product with the ``k``-th nearest of all points (or the last of fewer), for a few queries."""
    rows = sample.select("id", "vector").toArrow().combine_chunks()
    shared = sample.sparkSession.sparkContext.broadcast((rows["id"].to_numpy(), _matrix(rows["vector"].combine_chunks())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted = shared.value
        best = np.full((len(ids), k), -np.inf)
        for batch in batches:
            if len(batch):
                near = wanted @ _matrix(batch.column(1)).T
                near[ids[:, None] == batch.column(0).to_numpy()] = -np.inf
                best = -np.partition(-np.hstack((best, near)), k - 1, axis=1)[:, :k]
        some = np.isfinite(best)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, some.sum(axis=1))), pa.array(best[some])], ["query", "near"])

    near = points.select("id", "vector").mapInArrow(run, "query long, near double")
    return _top(near, "query", [F.desc("near")], k).groupBy("query").agg(F.min("near").alias("least"), F.count("*").alias("wanted"))


def compare_rest(best: DataFrame, asked: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """``query`` and ``id`` of the ``k`` nearest points that beat the ``k``-th of ``best``, for each of ``asked``.

    An inner product is at most the product of the lengths, so a query meets only
    the groups of points that hold a long enough one.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    found = _top(_measured(best.where("id <> query"), asked, points), "query", [F.desc("near")], k)
    found = found.groupBy("query").agg(F.when(F.count("*") == k, F.min("near")).alias("least"))
    queries = asked.select(F.col("id").alias("query"), F.col("vector").alias("wanted"), length.alias("reach")).join(found, "query", "left")
    queries = queries.withColumn("least", F.coalesce("least", F.lit(float("-inf"))))

    groups, slices = (-(-rows.count() // GROUP) for rows in (points, asked))
    placed = points.select("id", "vector", length.alias("length")).repartitionByRange(max(groups, 1), "length", "id")
    placed = materialize(placed.withColumn("part", F.spark_partition_id()), "points-by-length")
    parts = placed.groupBy(F.col("part").alias("met")).agg(F.max("length").alias("longest"))
    queries = queries.join(F.broadcast(parts), F.col("longest") * F.col("reach") * (1 + 1e-9) >= F.col("least"))
    queries = queries.select("met", F.pmod(F.xxhash64("query"), F.lit(max(slices, 1))).cast("int").alias("turn"), "query", "wanted", "least")
    placed = placed.select("part", F.explode(F.sequence(F.lit(0), F.lit(max(slices, 1) - 1))).alias("slice"), "id", "vector")

    def compare(some: pa.Table, wanted: pa.Table) -> pa.Table:
        pairs = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if len(some) and len(wanted):
            ids, x = some["id"].to_numpy(), _matrix(some["vector"].combine_chunks())
            for start in range(0, len(wanted), SLICE):
                part = wanted.slice(start, SLICE)
                query, least = part["query"].to_numpy(), part["least"].to_numpy()
                near = _matrix(part["wanted"].combine_chunks()) @ x.T
                near[query[:, None] == ids] = -np.inf
                if len(ids) > k:
                    least = np.maximum(least, np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k])
                i, j = np.nonzero((near >= least[:, None]) & (near > -np.inf))
                pairs.append((query[i], ids[j], near[i, j]))
        return pa.table(dict(zip(("query", "id", "near"), map(np.concatenate, zip(*pairs)))))

    near = placed.groupBy("part", "slice").cogroup(queries.groupBy("met", "turn")).applyInArrow(compare, "query long, id long, near double")
    return _top(near, "query", [F.desc("near"), F.col("id")], k).select("query", "id")


def search(asked: DataFrame, lists: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """``query`` and ``id``: the best vectors that each of ``asked`` (rows of ``points``) reaches over the lists.

    A query's row goes to the vectors it follows, whose neighbours are measured
    where they are stored, and takes back those that beat what it remembers.
    """
    around = both_ways(lists).join(points.select("id", "code"), "id").groupBy("at").agg(F.collect_list(F.struct("id", "code")).alias("neighbours"))
    around = materialize(around, "neighbourhoods")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                column = batch.column(3)
                members, count = column.flatten(), np.diff(column.offsets.to_numpy())
                wanted = _codes(batch.column(1))
                wanted[:, -1] = 0  # only the original parts of a vector count for a query
                row = np.repeat(np.arange(len(batch)), count)
                near = np.einsum("ij,ij->i", _codes(members.field("code")), wanted[row])
                better = near > batch.column(2).to_numpy()[row]
                offsets = pa.array(np.concatenate(([0], np.cumsum(np.bincount(row[better], minlength=len(batch))))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x[better])) for x in (members.field("id").to_numpy(), near)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["query", "ids", "near"])

    kept = "query long, wanted binary, worst float, ids array<long>, near array<float>, used array<boolean>, next array<long>"

    def remember(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(len(batch)):
                query, wanted, ids, near, used, found = (c[row] for c in batch.columns)
                ids, near, used = (np.array(x.values.to_numpy(zero_copy_only=False)) for x in (ids, near, used))
                if found.is_valid:
                    new = [found.values.field(i).flatten().to_numpy() for i in (0, 1)]
                    ids, first = np.unique(np.concatenate((ids, new[0])), return_index=True)
                    near, used = np.concatenate((near, new[1]))[first], np.concatenate((used, np.zeros(len(new[0]), bool)))[first]
                    best = np.argsort(-near, kind="stable")[:remembered]
                    ids, near, used = ids[best], near[best], used[best]
                follow = np.flatnonzero(~used)[:FOLLOWED]
                used[follow] = True
                worst = near[-1] if len(ids) == remembered else -np.inf
                rows.append((query.as_py(), wanted.as_py(), worst, ids, near, used, ids[follow]))
            kinds = [pa.int64(), pa.binary(), pa.float32(), pa.list_(pa.int64()), pa.list_(pa.float32()), pa.list_(pa.bool_()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds], [c.split()[0] for c in kept.split(", ")])

    state = asked.select(F.col("id").alias("query"), F.col("code").alias("wanted"), F.lit(float("-inf")).cast("float").alias("worst"), F.array("id").alias("ids"), F.array(F.lit(float("-inf")).cast("float")).alias("near"), F.array(F.lit(True)).alias("used"), F.array("id").alias("next"))
    sample = materialize(asked.orderBy(F.xxhash64("id"), "id").limit(SAMPLE), "sample")
    least = materialize(least_near(sample, points, k), "sample-neighbours")
    remembered, size, total = REMEMBERED, points.count(), least.agg(F.sum("wanted")).first()[0] or 0
    missing = float("inf")
    while True:
        while not state.where(F.size("next") > 0).isEmpty():
            reached = state.select("query", "wanted", "worst", F.explode("next").alias("at")).join(around, "at").select("query", "wanted", "worst", "neighbours")
            found = reached.mapInArrow(measure, "query long, ids array<long>, near array<float>").where(F.size("ids") > 0)
            found = found.groupBy("query").agg(F.collect_list(F.struct("ids", "near")).alias("found"))  # at most FOLLOWED
            state = materialize(state.join(found, "query", "left").select("query", "wanted", "ids", "near", "used", "found").mapInArrow(remember, kept), "search")
        best = state.select("query", F.explode(F.slice(F.array_distinct(F.concat(F.array("query"), "ids")), 1, MEASURED)).alias("id"))
        tried = _measured(best.join(least.select("query"), "query", "left_semi").where("id <> query"), sample, points).join(least, "query")
        hits = tried.where(F.col("near") >= F.col("least") - 1e-9 * F.abs("least")).groupBy("query", "wanted").count()
        before, missing = missing, total - (hits.agg(F.sum(F.least("count", "wanted"))).first()[0] or 0)
        if missing <= (1 - RECALL) * total:
            return best
        if remembered >= size or missing > STILL_MISSING * before:
            return best.union(compare_rest(best, asked, points, k)).distinct()
        remembered *= 2  # and follow all again, since what they led to was forgotten
        state = state.withColumns({"worst": F.lit(float("-inf")).cast("float"), "used": F.transform("ids", lambda _, i: i < FOLLOWED), "next": F.slice("ids", 1, FOLLOWED)})


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product) of the ``k`` nearest found for each row where ``queries`` holds.

    A row is no neighbour of itself; ties go to the smaller id.  Null and zero
    vectors, and those with a null or non-finite part, take no part; neither do
    rows without an id.  Equal vectors are one point of the graph, and all of their
    rows are found with it.  All vectors must have the same length.  ``k`` may not
    exceed the number of neighbours listed.  Repeated rows of an id count once.
    """
    if k > LISTED:
        raise ValueError(f"k is at most {LISTED}")
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("row_id"), F.col(vector_column).alias("vector"), F.coalesce(queries, F.lit(False)).alias("is_query"))
    rows = materialize(rows.where("row_id is not null").where(whole).dropDuplicates(["row_id"]), "vectors")
    points = materialize(rows.groupBy("vector").agg(F.min("row_id").alias("id")), "different-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    largest = F.array_max(F.transform("vector", F.abs))
    longest, largest = points.agg(F.max(length), F.max(largest)).first()
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = materialize(encode(points, longest, largest), "points")
    lists = materialize(first_lists(points), "neighbour-lists")
    changed = 1.0
    while changed > SETTLED:
        lists = materialize(descend(lists, points), "neighbour-lists")
        changed = lists.agg(F.avg(F.col("changed").cast("int"))).first()[0] or 0.0

    named = rows.join(points.select("id", "vector"), "vector").select("row_id", "id", "is_query")
    named = materialize(named, "named-rows")
    asked = points.join(named.where("is_query").select("id").distinct(), "id", "left_semi")
    found = _measured(search(asked, lists, points, k), asked, points)
    members = materialize(_top(named, "id", [F.col("row_id")], k + 1).select("id", F.col("row_id").alias("vec_id")), "members")
    answers = found.join(members, "id").join(named.where("is_query").select(F.col("id").alias("query"), F.col("row_id").alias("query_id")), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("near"), "vec_id")).cast("int")
    return answers.where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("near").alias("score"))
