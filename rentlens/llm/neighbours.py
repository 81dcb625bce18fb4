"""Approximate nearest neighbours by cosine: a neighbour graph and a greedy search in it.

NN-descent builds the graph from the rule that a neighbour of a neighbour is likely a
neighbour.  Every node starts with the nearest of some random others.  In each round a
node brings together the nodes that it links to and some that link to it, and each learns
of the others that are nearer than what it has.  All of this happens in Spark joins keyed
by node, so no task ever holds more than a part of the graph.

A search starts at a node and keeps the best nodes seen.  Each round looks at the links of
those not looked at yet, for all queries at once, until none is left.

Equal vectors are one node, which carries its smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from rentlens.llm.vectors import is_finite, matrix
from rentlens.session import materialize

#: Links of a node, links back to it that join them in a round, and rounds.
LINKS, BACK, ROUNDS = 28, 14, 4
#: Best nodes that a search keeps.
BEAM = 240
#: Nodes in a group of tasks, on average: random first links, rounds, and search.
START, HOSTS, PART = 1024, 512, 4096

_LINKS = "node long, other long, score float"


def _wide(table: DataFrame) -> DataFrame:
    """A table that grows with the vectors: joins deal it out, and never send it whole to the driver."""
    return table.hint("merge")


def _part(column: str, nodes: int, size: int, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(size + salt)), F.lit(-(-nodes // size) or 1))


def _scaled(v: np.ndarray) -> np.ndarray:
    """Vectors times a power of two each, so that squares neither overflow nor vanish."""
    return np.ldexp(v, -np.frexp(np.abs(v).max(axis=1, keepdims=True, initial=0))[1])


def _unit(v: np.ndarray) -> np.ndarray:
    v = _scaled(v)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _brief(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors that travel in half precision while the graph is built."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _best(node: np.ndarray, other: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best distinct others of each node."""
    # Copies of a pair may differ in the last digit of the score; the first one counts.
    order = np.lexsort((other, node))
    node, other = node[order], other[order]
    first = np.concatenate([[True], (node[1:] != node[:-1]) | (other[1:] != other[:-1])])[: len(node)]
    order, node = order[first], node[first]
    ranked = np.lexsort((-score[order], node))
    return order[ranked[np.arange(len(node)) - np.searchsorted(node, node) < k]]


def _link_table(node: np.ndarray, other: np.ndarray, score: np.ndarray, k: int) -> pa.Table:
    at = _best(node, other, score, k)
    return pa.table({"node": node[at], "other": other[at], "score": score[at].astype(np.float32)})


def _first_links(nodes: pa.Table) -> pa.Table:
    ids, v = nodes["node"].to_numpy(), _brief(nodes["brief"])
    scores = v @ v.T
    np.fill_diagonal(scores, -2)
    k = min(LINKS, len(ids) - 1)
    near = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    return _link_table(np.repeat(ids, k), ids[near].ravel(), np.take_along_axis(scores, near, 1).ravel(), LINKS)


def _introduce(guests: pa.Table) -> pa.Table:
    """Tell the nodes that meet at each host of one another, where that is news."""
    guests = guests.sort_by("host")
    host, ids = guests["host"].to_numpy(), guests["node"].to_numpy()
    fresh, floor = guests["fresh"].to_numpy(zero_copy_only=False), guests["floor"].to_numpy()
    v = _brief(guests["brief"])
    found: list[tuple[np.ndarray, ...]] = []
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(host)) + 1, [len(host)]])
    for a, b in zip(cuts[:-1], cuts[1:]):
        scores = v[a:b] @ v[a:b].T
        news = scores > floor[a:b, None]
        news &= fresh[a:b, None] | fresh[None, a:b]
        i, j = np.nonzero(news & (ids[a:b, None] != ids[None, a:b]))
        found.append((ids[a + i], ids[a + j], scores[i, j]))
    return _link_table(*(np.concatenate(x) for x in zip(*found)), LINKS)


def _keep_best(links: pa.Table) -> pa.Table:
    """The best links of each node; those that were not there before are fresh."""
    node, other, score = (links[c].to_numpy() for c in ("node", "other", "score"))
    fresh = links["fresh"].to_numpy(zero_copy_only=False)
    # A pair that was known before comes first among its copies.
    order = np.argsort(fresh, kind="stable")
    at = order[_best(node[order], other[order], score[order], LINKS)]
    return pa.table({"node": node[at], "other": other[at], "score": score[at], "fresh": fresh[at]})


def _both_ways(links: DataFrame, back: int) -> DataFrame:
    """(host, node, fresh): what each host links to, and up to ``back`` that link to it."""
    rank = F.row_number().over(Window.partitionBy("other").orderBy(F.desc("fresh"), F.xxhash64("node", "other")))
    backward = links.withColumn("rank", rank).where(f"rank <= {back}")
    return links.select(F.col("node").alias("host"), F.col("other").alias("node"), "fresh").union(
        backward.select(F.col("other").alias("host"), "node", "fresh"))


def neighbour_graph(nodes: DataFrame, count: int) -> DataFrame:
    """(node, other, score, fresh): about the LINKS nearest others of each of ``count`` nodes.

    ``nodes`` has columns node and brief, a vector of length 1 in half precision.
    """
    # Two ways to deal the nodes, so that no group is cut off from the others.
    first, second = (nodes.groupBy(_part("node", count, START, salt)).applyInArrow(_first_links, _LINKS)
                     for salt in (0, 1))
    links = first.union(second).withColumn("fresh", F.lit(True))
    keep = lambda links: materialize(
        links.groupBy(_part("node", count, HOSTS)).applyInArrow(_keep_best, _LINKS + ", fresh boolean"))
    links = keep(links)
    for _ in range(ROUNDS):
        floor = links.groupBy("node").agg(
            F.when(F.count("*") >= LINKS, F.min("score")).otherwise(F.lit(-2)).cast("float").alias("floor"))
        guests = _both_ways(links, BACK).join(
            _wide(nodes.join(_wide(floor), "node", "left").fillna(-2, "floor")), "node")
        news = guests.groupBy(_part("host", count, HOSTS)).applyInArrow(_introduce, _LINKS)
        links = keep(links.withColumn("fresh", F.lit(False)).union(news.withColumn("fresh", F.lit(True))))
    return links


def _look(nodes: pa.Table, asked: pa.Table) -> pa.Table:
    """Score the nodes of this part that queries ask for."""
    schema = pa.schema([("query", pa.int64()), ("node", pa.int64()), ("score", pa.float64()),
                        ("links", pa.list_(pa.int64()))])
    if not nodes.num_rows or not asked.num_rows:
        return schema.empty_table()
    nodes = nodes.sort_by("node")
    ids, v = nodes["node"].to_numpy(), matrix(nodes["unit"])
    out = []
    for query, q, floor, wanted in zip(asked["query"].to_numpy(), matrix(asked["vector"]), asked["floor"].to_numpy(),
                                       asked["wanted"].combine_chunks()):
        at = np.searchsorted(ids, wanted.values.to_numpy())
        scores = v[at] @ q
        good = scores >= floor
        out.append((np.full(good.sum(), query), at[good], scores[good]))
    query, at, scores = (np.concatenate(x) for x in zip(*out))
    links = nodes["links"].combine_chunks().take(pa.array(at))
    return pa.Table.from_arrays([pa.array(query), pa.array(ids[at]), pa.array(scores), links], schema=schema)


def greedy_search(nodes: DataFrame, links: DataFrame, starts: DataFrame, count: int, beam: int = BEAM) -> DataFrame:
    """(query, node, score): the best ``beam`` nodes found for each query.

    ``starts`` has columns query, node (where the search begins) and unit.
    """
    both = _both_ways(links, LINKS).groupBy("host").agg(F.collect_set("node").alias("links"))
    part = _part("node", count, PART)
    parts = materialize(nodes.join(_wide(both.withColumnRenamed("host", "node")), "node", "left").select(
        part.alias("part"), "node", "unit", F.coalesce("links", F.array().cast("array<long>")).alias("links")))
    queries = starts.select(F.col("query"), F.col("unit").alias("vector"))
    seen, asked = None, starts.select("query", "node")
    while True:
        floor = F.lit(-2.0).alias("floor")
        who = queries.withColumn("floor", floor)
        if seen is not None:
            who = queries.join(_wide(seen.groupBy("query").agg(
                F.when(F.count("*") >= beam, F.min("score")).otherwise(-2.0).alias("floor"))), "query")
        asked = asked.groupBy("query", part.alias("part")).agg(F.collect_set("node").alias("wanted")).join(
            _wide(who), "query")
        found = parts.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(
            _look, "query long, node long, score double, links array<long>").withColumn("open", F.lit(True))
        if seen is not None:
            closed = seen.withColumns({"open": F.lit(False), "links": F.lit(None).cast("array<long>")})
            found = found.union(closed.select(found.columns)).groupBy("query", "node").agg(
                F.max("score").alias("score"), F.first("links").alias("links"), F.min("open").alias("open"))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
        seen = materialize(found.withColumn("rank", rank).where(f"rank <= {beam}").drop("rank"))
        asked = seen.where("open").select("query", F.explode("links").alias("node"))
        if asked.isEmpty():
            return seen.select("query", "node", "score")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, beam: int = BEAM,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each query row, by cosine in double precision.

    Returns (query_id, rank, vec_id, score), nearest first and equal scores by id; fewer
    rows if there are fewer others.  The search is approximate: a larger ``beam`` finds more.
    Rows take no part without id, or if the vector is null, zero or has a null or non-finite
    component.  Rows that share id and vector count once.  Vectors must have one length.  An
    empty table gives no rows.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast(
        "array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & is_finite("v")).where(F.exists("v", lambda x: x != 0))
    rows = materialize(rows.groupBy("id", "v").agg(F.max("is_query").alias("is_query")))
    # Of equal vectors, no query needs more than the k + 1 smallest ids.
    rank = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    nodes = rows.withColumn("rank", rank).where(f"rank <= {k + 1}").groupBy("v").agg(
        F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = materialize(nodes.mapInArrow(
        _with_units, "node long, ids array<long>, v array<double>, unit array<float>, brief binary"))
    count = nodes.count()
    units = nodes.select("node", "unit")
    queries = rows.where("is_query").join(_wide(nodes), "v").select("id", "node")
    starts = units.join(_wide(queries.select("node").distinct()), "node").select(
        F.col("node").alias("query"), "node", "unit")
    graph = neighbour_graph(nodes.select("node", "brief"), count)
    found = greedy_search(units, graph, materialize(starts), count, beam)

    # Exact scores for the best nodes; a few more than k, as rounding may swap near ones.
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    near = found.withColumn("rank", rank).where(f"rank <= {2 * k + 5}").select("query", "node")
    near = near.join(_wide(nodes.select("node", "ids", "v")), "node").join(
        _wide(nodes.select(F.col("node").alias("query"), F.col("v").alias("q"))), "query")
    near = near.mapInArrow(_cosines, "query long, ids array<long>, score double")
    near = near.select("query", "score", F.explode("ids").alias("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    near = near.withColumn("rank", rank).where(f"rank <= {k + 1}").drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (queries.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(_wide(near), "query")
            .where("vec_id != query_id").withColumn("rank", rank).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))


def _with_units(batches):
    for batch in batches:
        unit = _unit(matrix(batch.column("v"))).astype(np.float32)
        ends = np.arange(len(unit) + 1, dtype=np.int32) * (unit.shape[1] if len(unit) else 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("ids"), batch.column("v"), pa.ListArray.from_arrays(ends, unit.ravel()),
             pa.array([u.tobytes() for u in unit.astype(np.float16)], pa.binary())],
            names=["node", "ids", "v", "unit", "brief"])


def _cosines(batches):
    for batch in batches:
        v, q = _scaled(matrix(batch.column("v"))), _scaled(matrix(batch.column("q")))
        score = (v * q).sum(1) / (np.sqrt((v * v).sum(1)) * np.sqrt((q * q).sum(1)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("query"), batch.column("ids"), pa.array(score)], names=["query", "ids", "score"])
