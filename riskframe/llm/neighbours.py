"""Approximate nearest neighbours by inner product, over pruned graphs.

Vectors are dealt into shards of a bounded size. In each, greedy searches of the growing graph propose
neighbours for every vector, and a relaxed distance rule keeps diverse ones. Queries, in blocks, then
run a beam search through every shard, and the best of all shards are merged. One more coordinate
gives all vectors of a shard the same length, so that the largest inner product is the nearest vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import cut_lineage
from riskframe.tables import read_table

DEGREE, BEAM, RELAX = 32, 128, 1.2


def beam_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int, entry: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best nodes found for each query and their inner products, best first.

    Node n of a graph of n vectors is a blank that fills short lists of neighbours.
    """
    n, rows = len(vectors) - 1, np.arange(len(queries))[:, None]
    ids = np.full((len(queries), beam), n)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    ids[:, 0], near[:, 0] = entry, queries @ vectors[entry]
    open_ = np.zeros((len(queries), beam), bool)
    open_[:, 0] = True
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, [entry, n]] = True
    while (busy := open_.any(axis=1)).any():
        at = np.flatnonzero(busy)[:, None]
        next_ = open_[at[:, 0]].argmax(axis=1)[:, None]
        open_[at, next_] = False
        new = graph[ids[at, next_][:, 0]]
        score = np.einsum("brd,bd->br", vectors[new], queries[at[:, 0]])
        score[seen[at, new]] = -np.inf
        seen[at, new] = True
        all_near = np.concatenate([near[at[:, 0]], score], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[at[:, 0]] = np.take_along_axis(all_near, order, 1)
        ids[at[:, 0]] = np.take_along_axis(np.concatenate([ids[at[:, 0]], new], axis=1), order, 1)
        fresh = np.concatenate([open_[at[:, 0]], np.isfinite(score)], axis=1)
        open_[at[:, 0]] = np.take_along_axis(fresh, order, 1)
    return ids, near


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` neighbours per node: the nearest first, without those much nearer to one already taken."""
    n = len(vectors) - 1
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = n
    candidates[candidates == nodes[:, None]] = n
    length = float(vectors[0] @ vectors[0])
    far = length - np.einsum("bkd,bd->bk", vectors[candidates], vectors[nodes])
    far[candidates == n] = np.inf
    order = np.argsort(far, axis=1)
    candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
    points = vectors[candidates]
    between = length - points @ points.transpose(0, 2, 1)
    live, taken = np.isfinite(far), np.zeros(len(nodes), int)
    out = np.full((len(nodes), degree), n)
    for k in range(candidates.shape[1]):
        take = live[:, k] & (taken < degree)
        at = np.flatnonzero(take)
        out[at, taken[at]] = candidates[at, k]
        taken[at] += 1
        live[at] &= relax ** 2 * between[at, k] > far[at]
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = 64, relax: float = RELAX, batch: int = 256) -> np.ndarray:
    """Neighbour lists for all but the last of ``vectors`` (a blank of zeros); all others are equally long."""
    n = len(vectors) - 1
    rng = np.random.default_rng(5)
    graph = np.full((n + 1, degree), n)
    graph[:n, :min(degree, 8)] = rng.integers(0, n, (n, min(degree, 8)))  # a random start keeps it connected
    order = rng.permutation(n)
    for a in range(0, n, batch):
        nodes = order[a:a + batch]
        found, _ = beam_search(vectors, graph, vectors[nodes], beam)
        graph[nodes] = robust_prune(vectors, nodes, np.concatenate([found, graph[nodes]], axis=1), degree, relax)
        to, source = graph[nodes].reshape(-1), np.repeat(nodes, degree)
        to, source = to[to < n], source[to < n]
        by = np.argsort(to, kind="stable")
        to, source = to[by], source[by]
        back, first, count = np.unique(to, return_index=True, return_counts=True)
        for b in range(0, count.max(initial=0), degree):  # all links back, a row of them at a time
            some = count > b
            slots = first[some][:, None] + b + np.arange(degree)
            given = np.where(b + np.arange(degree) < count[some][:, None], source[np.minimum(slots, len(source) - 1)], n)
            graph[back[some]] = robust_prune(vectors, back[some], np.concatenate([graph[back[some]], given], axis=1), degree, relax)
    return graph


def _index_shard(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("first_id")
    own = np.stack(frame["embedding"]).astype(np.float32)
    length = np.einsum("nd,nd->n", own, own)
    extra = np.sqrt(np.maximum(length.max() - length, 0))[:, None]
    vectors = np.concatenate([np.concatenate([own, extra], axis=1), np.zeros((1, own.shape[1] + 1), np.float32)])
    return pd.DataFrame({"shard": frame["shard"].iloc[:1], "size": len(own), "vectors": vectors.astype(np.float32).tobytes(),
                         "graph": build_graph(vectors.astype(np.float32)).astype(np.int32).tobytes(),
                         "ids": [frame["ids"].to_list()]})


def _search(k: int, beam: int):
    """Tasks over rows of one shard's index and one block of queries each."""
    def run(frames):
        for frame in frames:
            for row in frame.itertuples():
                vectors = np.frombuffer(row.vectors, np.float32).reshape(row.size + 1, -1)
                graph = np.frombuffer(row.graph, np.int32).reshape(row.size + 1, -1)
                exact = vectors[:, :-1].astype(np.float64)
                every = np.stack(row.queries)
                for a in range(0, len(every), 512):
                    queries = every[a:a + 512]
                    found, _ = beam_search(vectors, graph, np.pad(queries, ((0, 0), (0, 1))).astype(np.float32), beam)
                    scores = np.einsum("bkd,bd->bk", exact[found], queries.astype(np.float64))
                    out = []
                    for query_id, nodes, score in zip(row.query_ids[a:a + 512].tolist(), found.tolist(), scores.tolist()):
                        hits = [(-s, i) for node, s in zip(nodes, score) if node < row.size for i in row.ids[node] if i != query_id]
                        out += [(query_id, i, -s) for s, i in sorted(hits)[:k]]
                    yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
    return run


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows whose vector can take part: not null, not zero, and all components finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select("vec_id", "embedding").filter(finite & F.exists("embedding", lambda x: x != 0))


def nearest(table: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 4000, block_rows: int = 4000, beam: int = BEAM) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product to each query, other than the query itself.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, in
    double precision; ties go to the smaller id. Equal vectors are one node of the graph, with the
    k + 1 smallest ids that carry them, as no others can be among the nearest. Unusable vectors, those
    not as long as most in ``table``, and empty tables give no rows.
    """
    rows = usable_vectors(table)
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    as_long = F.size("embedding") == (usual["n"] if usual else 0)
    rows = rows.filter(as_long)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = cut_lineage(rows.distinct().withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= k + 1)
                        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                        .withColumn("first_id", F.col("ids")[0]))
    shards = max(1, -(-nodes.count() // shard_rows))
    index = cut_lineage(nodes.withColumn("shard", F.pmod(F.xxhash64("first_id"), F.lit(shards)).cast("int")).groupBy("shard")
                        .applyInPandas(_index_shard, "shard int, size int, vectors binary, graph binary, ids array<array<long>>"))
    asked = usable_vectors(queries).filter(as_long)
    blocks = max(1, -(-asked.count() // block_rows))
    grouped = (asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
               .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("q"))
               .select(F.col("q.vec_id").alias("query_ids"), F.col("q.embedding").alias("queries"),
                       F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
    found = index.join(grouped, "shard").mapInPandas(_search(k, beam), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    table = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest(table, table.filter("vec_id % 20 = 0"))
