"""Near-duplicate vectors by hierarchical navigable small-world graphs, one per shard.

Vectors with the same label are dealt to shards of bounded size.  Each shard
gets a layered graph: every layer holds a sixteenth of the one below, and a
search walks down the layers to its nearest vectors and on through all of
them that are close enough.  Every shard is queried with the vectors of its
own and all other shards of the label.  Before that, audits compare the
search with brute force, and the beam is widened until the recall suffices.
Found pairs are verified in double precision and joined to components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.components import LocalUnion, component_ids
from tickerflow.llm.vector_search import usable
from tickerflow.session import durable

SHARD_VECTORS = 4096
QUERIES_AT_ONCE = 512
FANOUT = 16
AUDITED = 64
AUDIT_RECALL = 0.995


class SmallWorld:
    """A layered proximity graph over unit vectors.

    ``layers[0]`` is the top layer; a layer holds the first vectors, so that
    upper layers are prefixes of lower ones.  A row lists up to ``2 * FANOUT``
    neighbours and is filled up with -1.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.layers = layers or []
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > 16 * FANOUT:
                sizes.append(sizes[-1] // 16)
            for size in reversed(sizes):
                self._add_layer(size)

    def _add_layer(self, size: int) -> None:
        """Insert the first ``size`` vectors in batches: search the layer so far, then link both ways."""
        table = np.full((size, 2 * FANOUT), -1, np.int32)
        self.layers.append(table)
        for start in range(0, size, 256):
            new = np.arange(start, min(size, start + 256))
            among = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(among, -np.inf)
            width = min(2 * FANOUT, len(new))
            near = np.argpartition(-among, width - 1, axis=1)[:, :width]
            ids, scores = new[near], np.take_along_axis(among, near, axis=1)
            if start:
                seen = self._search(self.vectors[new], 2 * FANOUT, start)
                ids, scores = np.hstack([ids, seen[0]]), np.hstack([scores, seen[1]])
            table[new, :FANOUT] = self._spread(ids, scores, FANOUT)
            self._link_back(table, new)

    def _link_back(self, table: np.ndarray, new: np.ndarray) -> None:
        """Let the neighbours of new vectors know them, keeping the best spread of links."""
        source = np.repeat(new, FANOUT)
        target = table[new, :FANOUT].ravel()
        source, target = source[target >= 0], target[target >= 0]
        closeness = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-closeness, target))
        source, target = source[order], target[order]
        heads = np.flatnonzero(np.r_[True, target[1:] != target[:-1]]) if len(target) else np.zeros(0, int)
        rank = np.arange(len(target)) - np.repeat(heads, np.diff(np.r_[heads, len(target)]))
        met = target[heads]
        offered = np.full((len(met), FANOUT), -1, np.int32)
        inside = rank < FANOUT
        offered[np.searchsorted(met, target[inside]), rank[inside]] = source[inside]
        ids = np.hstack([table[met], offered])
        ids[:, 2 * FANOUT:][(ids[:, 2 * FANOUT:, None] == table[met][:, None, :]).any(axis=2)] = -1
        for part in range(0, len(met), 1024):
            some = slice(part, part + 1024)
            scores = np.einsum("ijk,ik->ij", self.vectors[ids[some]], self.vectors[met[some]])
            scores[ids[some] < 0] = -np.inf
            table[met[some]] = self._spread(ids[some], scores, 2 * FANOUT)

    def _spread(self, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest of each row's candidates, those first that no nearer pick is closer to."""
        order = np.argsort(-scores, axis=1, kind="stable")
        ids, scores = np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)
        between = np.einsum("ijk,ilk->ijl", self.vectors[ids], self.vectors[ids])
        picked = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            hidden = (picked[:, :j] & (between[:, :j, j] > scores[:, j, None])).any(axis=1)
            picked[:, j] = ~hidden
        picked[scores == -np.inf] = False
        first = np.argsort(~picked, axis=1, kind="stable")
        ids, scores = np.take_along_axis(ids, first, axis=1), np.take_along_axis(scores, first, axis=1)
        ids = np.where(scores == -np.inf, -1, ids)[:, :count]
        return np.pad(ids, ((0, 0), (0, count - ids.shape[1])), constant_values=-1)

    def _search(self, queries: np.ndarray, beam: int, limit: int | None = None, hits: np.ndarray | None = None,
                least: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found per query in the lowest layer, with their scores.

        ``hits`` is marked at every vector met with a score of ``least`` or
        more, and the walk goes on from all of those.
        """
        entry = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:-1]:
            entry = self._walk(layer, queries, entry, 4, None, np.inf)[0][:, :1]
        return self._walk(self.layers[-1][:limit], queries, entry, beam, hits, least)

    def _walk(self, table, queries, entry, beam, hits, least):
        count = len(queries)
        seen, spent = np.zeros((count, len(table)), bool), np.zeros((count, len(table)), bool)
        ids, scores = np.full((count, beam), -1), np.full((count, beam), -np.inf, np.float32)
        ids[:, :1] = entry
        scores[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[entry[:, 0]])
        seen[np.arange(count), entry[:, 0]] = True
        done = np.zeros((count, beam), bool)
        if hits is not None:
            hits[np.arange(count), entry[:, 0]] |= scores[:, 0] >= least
        while True:
            waiting = np.where(done, -np.inf, scores)
            pick = waiting.argmax(axis=1)
            active = np.flatnonzero(waiting[np.arange(count), pick] > -np.inf)
            if not len(active):
                break
            at = ids[active, pick[active]]
            done[active, pick[active]] = True
            spent[active, at] = True
            near, close = self._meet(table, queries, active, at, seen, hits, least)
            both, together = np.hstack([ids[active], near]), np.hstack([scores[active], close])
            kept = np.argpartition(-together, beam - 1, axis=1)[:, :beam]
            done[active] = np.take_along_axis(np.hstack([done[active], np.zeros(near.shape, bool)]), kept, axis=1)
            ids[active], scores[active] = (np.take_along_axis(x, kept, axis=1) for x in (both, together))
        while hits is not None:
            rows, at = np.nonzero(hits & ~spent)
            if not len(rows):
                break
            for part in range(0, len(rows), 8192):
                some = slice(part, part + 8192)
                spent[rows[some], at[some]] = True
                self._meet(table, queries, rows[some], at[some], seen, hits, least)
        order = np.argsort(-scores, axis=1, kind="stable")
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)

    def _meet(self, table, queries, rows, at, seen, hits, least):
        """Neighbours of ``at`` not seen before by the queries ``rows``, and their scores."""
        near = table[at]
        fresh = (near >= 0) & (near < len(table)) & ~seen[rows[:, None], near]
        close = np.full(near.shape, -np.inf, np.float32)
        i, j = np.nonzero(fresh)
        met = near[i, j]
        close[i, j] = np.einsum("ij,ij->i", queries[rows[i]], self.vectors[met])
        seen[rows[i], met] = True
        if hits is not None:
            good = close[i, j] >= least
            hits[rows[i[good]], met[good]] = True
        return np.where(fresh, near, -1), close

    def close_pairs(self, queries: np.ndarray, least: float, beam: int) -> np.ndarray:
        """``hits[query, vector]``: pairs found with a score of ``least`` or more."""
        hits = np.zeros((len(queries), len(self.vectors)), bool)
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            self._search(queries[part], beam, None, hits[part], least)
        return hits

    def audited_beam(self, queries: np.ndarray, least: float, own: bool = False) -> int | None:
        """The narrowest beam that passes the recall audit; None when only brute force does.

        Audited are some of the queries, and made-up ones that lie just
        within the threshold of vectors spread over the shard.  The recall
        must suffice over all pairs and as the mean over the queries, so that
        a large group of close vectors does not outweigh what others miss.
        ``own`` says that the queries are the graph's own vectors, whose
        matches with themselves do not count.
        """
        rng = np.random.default_rng(3)
        spread = self.vectors[np.linspace(0, len(self.vectors) - 1, AUDITED).astype(int)]
        noise = rng.normal(size=spread.shape)
        noise -= np.einsum("ij,ij->i", noise, spread)[:, None] * spread
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        cosine = (1 + least) / 2
        made = cosine * spread + np.sqrt(1 - cosine ** 2) * noise
        places = np.linspace(0, len(queries) - 1, AUDITED).astype(int)
        tried = np.vstack([made, queries[places]]).astype(np.float32)
        truth = tried @ self.vectors.T >= least
        if own:
            truth[np.arange(len(made), len(tried)), places] = False
        due = truth.sum(axis=1)
        some = due > 0
        beam = FANOUT
        while beam < len(self.vectors):
            met = (self.close_pairs(tried, least, beam) & truth).sum(axis=1)
            if met.sum() >= AUDIT_RECALL * due.sum() and (met[some] / due[some]).sum() >= AUDIT_RECALL * some.sum():
                return beam
            beam *= 2
        return None


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id, n_links, component_id`` for every row of ``vectors``.

    Only vectors of the same label and length are compared.  Vectors that
    are null or zero, hold null or non-finite components, or have no label
    are linked with nothing and form their own component.  Equal vectors are
    folded into one before the search and counted as linked with each other.
    """
    vector = F.col(vector_col)
    linkable = (usable(vector) & F.col(label_col).isNotNull() & F.exists(vector, lambda x: x != 0))
    rows = durable(vectors.select(F.col(id_col).alias("id"), F.when(linkable, F.xxhash64(label_col, vector_col)).alias("node"),
                                  F.when(linkable, vector.cast("array<double>")).alias("vector"), F.col(label_col).alias("label")))
    known = rows.where("node is not null")
    distinct = known.groupBy("node", "label").agg(F.any_value("vector").alias("vector"), F.count("*").alias("copies")).withColumn(
        "dims", F.size("vector"))
    sizes = distinct.groupBy("label", "dims").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    parts = max(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    dealt = distinct.join(sizes, ["label", "dims"]).withColumn("shard", F.pmod("node", F.col("shards")).cast("int"))
    keys = ["label", "dims", "shard"]
    graphs = durable(dealt.select(*keys, "shards", "node", "copies", "vector").repartition(parts, *keys).groupBy(*keys)
                     .applyInPandas(_build_shard, _graph_schema(dealt)))
    met = (graphs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
           .withColumn("a", F.least("shard", "other")).withColumn("b", F.greatest("shard", "other")))
    found = durable(met.repartition(parts, "label", "dims", "a", "b").groupBy("label", "dims", "a", "b").applyInPandas(
        lambda both: _link_shards(both, min_cosine), "node long, root long, links long"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    total = distinct.select("node", "copies").join(counts, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    components = component_ids(known.select("id", "node"), found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    linked = known.select("id", "node").join(total, "node").join(components, "node").select("id", "n_links", "component_id")
    return linked.unionByName(rows.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"),
                                                                F.col("id").alias("component_id")))


def _graph_schema(dealt: DataFrame) -> str:
    label = dealt.schema["label"].dataType.simpleString()
    return (f"label {label}, dims int, shard int, shards int, node long, copies long, vector array<double>, "
            "place int, neighbours array<array<int>>")


def _unit(frame: pd.DataFrame) -> np.ndarray:
    """Vectors of length one in double precision; scaling by the largest component first avoids overflow."""
    vectors = np.stack(frame["vector"])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Add each vector's place and its neighbours in every layer that holds it, lowest layer first."""
    shard = shard.sort_values("node", ignore_index=True)
    world = SmallWorld(_unit(shard).astype(np.float32))
    neighbours = [[layer[i] for layer in reversed(world.layers) if i < len(layer)] for i in range(len(shard))]
    return shard.assign(place=np.arange(len(shard)), neighbours=neighbours)[
        ["label", "dims", "shard", "shards", "node", "copies", "vector", "place", "neighbours"]]


def _link_shards(both: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Query the graph of one shard with the vectors of another, or with its own.

    Gives one row per linked vector: the number of its links here, copies
    counted, and the root of its group within this task.
    """
    both = both.sort_values(["shard", "place"], ignore_index=True)
    first = both["shard"] == both["shard"].iat[0]
    held, asking = both[first], both[~first] if not first.all() else both[first]
    exact, asked = _unit(held), _unit(asking)
    depth = held["neighbours"].map(len).to_numpy()
    layers = [np.stack([n[k] for n in held["neighbours"][depth > k]]) for k in range(depth.max())]
    world = SmallWorld(exact.astype(np.float32), layers[::-1])
    queries, near = asked.astype(np.float32), min_cosine - 1e-5
    own = first.all()
    beam = world.audited_beam(queries, near, own)
    union, links = LocalUnion(len(both)), np.zeros(len(both), np.int64)
    copies = both["copies"].to_numpy()
    hits = world.close_pairs(queries, near, beam) if beam else queries @ world.vectors.T >= near
    if own:
        # A pair found from either side counts for both.
        hits |= hits.T
        np.fill_diagonal(hits, False)
    offset = 0 if own else len(held)
    for start in range(0, len(hits), 64):
        i, j = np.nonzero(hits[start:start + 64])
        i += start
        good = np.einsum("ij,ij->i", asked[i], exact[j]) >= min_cosine
        i, j = i[good], j[good]
        np.add.at(links, i + offset, copies[j])
        if not own:
            np.add.at(links, j, copies[i + offset])
        union.link(i + offset, j)
    linked = np.flatnonzero(links)
    nodes = both["node"].to_numpy()
    return pd.DataFrame({"node": nodes[linked], "root": nodes[union.root[linked]], "links": links[linked]})
