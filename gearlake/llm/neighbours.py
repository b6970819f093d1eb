"""Near duplicates among embeddings by dual traversal of cover trees.

Unit vectors are dealt to the nearest of a few centres, and crowded centres are split, so that a cell has a
bounded number of vectors. A task gets two cells and builds a cover tree over each: nested levels whose radii
halve, every node with the largest distance to a vector below it. Walking pairs of nodes down both trees, a
pair is dropped if its centres are too far apart for any link between the vectors below. If they are so close
that everything below is linked, the links are counted without being listed. What is left is compared exactly.

Tasks return a count per vector and links that connect what they found connected, never all pairs, so a dense
group of any size costs no more output than its members. The centres come from a bounded sample; they decide
where work is done, not what is found.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearlake.llm.components import components
from gearlake.llm.simhash import merge
from gearlake.llm.store import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

SAMPLE = 256  # vectors from which centres are chosen
CELL = 32768  # vectors that one side of a task holds at most, about
BLOCK = 1024  # vectors under one tree
SLACK = 1e-6  # distances taken from products of doubles are exact to this
ROUGH = 1e-4  # products of single-precision numbers are exact to this
LEAF = 256  # nodes with up to so many vectors are not opened further but compared whole, all at once
FINEST = 0.05  # below nodes of this radius stand single vectors


def unit_vector(values) -> np.ndarray | None:
    """The direction of a vector in doubles; None if it has none."""
    v = np.asarray([] if values is None else values, dtype=float)
    top = np.abs(v).max(initial=0)
    if not np.isfinite(top) or top == 0:
        return None
    v = v / top
    return v / np.sqrt(v @ v)


def choose_centres(vectors: list[np.ndarray], k: int) -> np.ndarray:
    """Up to ``k`` of the vectors, each as far as possible from those before it."""
    vectors = np.stack([v for v in vectors if len(v) == len(vectors[0])]) if vectors else np.zeros((0, 1))
    chosen = [0] if len(vectors) else []
    while 0 < len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    return vectors[chosen]


def _assigned(batches: Iterator[pd.DataFrame], centres: np.ndarray) -> Iterator[pd.DataFrame]:
    """Rows (vec_id, vector as bytes of doubles, cell, far: distance to its centre) for vectors that can link."""
    for df in batches:
        rows = []
        for i, values in zip(df["vec_id"], df["embedding"]):
            v = unit_vector(values)
            if v is None:
                continue
            near = centres @ v if centres.shape[1] == len(v) else np.array([-1.0])
            rows.append((i, v.tobytes(), int(near.argmax()), float(np.sqrt(max(0, 2 - 2 * near.max())))))
        yield pd.DataFrame(rows, columns=["vec_id", "vector", "cell", "far"])


class Tree:
    """A cover tree over unit vectors. The vectors below a node are a range of ``points``, its centre being the first.

    ``children`` has for each node the numbers of those one level down; a single vector is its own child.
    """

    def __init__(self, points: np.ndarray, first: int):
        self.first = first  # place of the tree's vectors among those of the task
        self.near = points @ points.T
        self.order: list[int] = []
        self.low, self.high, self.radius, self.children = [], [], [], []
        self._node(np.arange(len(points)), 1.0)
        del self.near
        self.order = np.array(self.order)
        self.points = points[self.order]
        self.rough = self.points.astype(np.float32)
        self.low, self.high, self.radius = map(np.array, (self.low, self.high, self.radius))

    def _node(self, members: np.ndarray, radius: float) -> int:
        me, low = len(self.low), len(self.order)
        self.low.append(low)
        self.high.append(low + len(members))
        self.radius.append(float(np.sqrt(max(0.0, 2 - 2 * self.near[members[0], members].min()))) if len(members) > 1 else 0.0)
        self.children.append([me])
        if len(members) == 1:
            self.order.append(int(members[0]))
            return me
        found = []
        while len(members):
            inside = self.near[members[0], members] >= 1 - radius ** 2 / 2 if radius > FINEST else np.zeros(len(members), bool)
            inside[0] = True
            found.append(self._node(members[inside], radius / 2))
            members = members[~inside]
        self.children[me] = np.array(found)
        return me


def _match(a: Tree, b: Tree, i: np.ndarray, j: np.ndarray, cosine: float, counts: np.ndarray, label: np.ndarray) -> None:
    """Link vectors at places ``i`` and ``j``. Products in single precision tell which need an exact cosine."""
    near = a.rough[i] @ b.rough[j].T >= cosine - ROUGH
    if not near.any():
        return
    i, j = i[near.any(axis=1)], j[near.any(axis=0)]
    linked = a.points[i] @ b.points[j].T >= cosine
    for tree, places, links in ((a, i, linked.sum(axis=1)), (b, j, linked.sum(axis=0)))[:1 if a is b else 2]:
        np.add.at(counts, tree.first + places, links)
        np.subtract.at(counts, tree.first + places + 1, links)
    x, y = np.nonzero(linked)
    merge(label, a.first + i[x], b.first + j[y])


def _descend(a: Tree, b: Tree, i: np.ndarray, j: np.ndarray, cosine: float, counts: np.ndarray,
             label: np.ndarray) -> list[tuple[int, int]]:
    """Compare nodes, at least one of each pair being large: link those that are wholly linked, return those to open."""
    reach = np.sqrt(2 - 2 * cosine)
    apart = np.sqrt(np.maximum(0, 2 - 2 * (a.points[a.low[i]] @ b.points[b.low[j]].T)))
    sizes_a, sizes_b = a.high[i] - a.low[i], b.high[j] - b.low[j]
    below = a.radius[i][:, None] + b.radius[j]
    linked = apart + below <= reach - SLACK
    x, y = np.nonzero(linked)
    if len(x):
        low_a, low_b = a.first + a.low[i], b.first + b.low[j]
        np.add.at(counts, low_a, linked @ sizes_b)
        np.subtract.at(counts, low_a + sizes_a, linked @ sizes_b)
        if a is not b:
            np.add.at(counts, low_b, sizes_a @ linked)
            np.subtract.at(counts, low_b + sizes_b, sizes_a @ linked)
        merge(label, low_a[x], low_b[y])
        for low, size in {*zip(low_a[x].tolist(), sizes_a[x].tolist()), *zip(low_b[y].tolist(), sizes_b[y].tolist())}:
            if size > 1:
                merge(label, np.full(size, low), np.arange(low, low + size))
    return [(int(i[x]), int(j[y])) for x, y in np.argwhere(~linked & (apart - below <= reach + SLACK))]


def traverse(a: Tree, b: Tree, cosine: float, counts: np.ndarray, label: np.ndarray) -> None:
    """Add the links between two trees to ``counts`` and join what they connect in ``label``.

    With ``a is b`` every vector also counts itself.
    """
    todo = [(0, 0)]
    while todo:
        i, j = todo.pop()
        if (a.high[i] - a.low[i]) * (b.high[j] - b.low[j]) <= LEAF ** 2:
            _match(a, b, np.arange(a.low[i], a.high[i]), np.arange(b.low[j], b.high[j]), cosine, counts, label)
            continue
        i, j = np.asarray(a.children[i]), np.asarray(b.children[j])
        sizes_i, sizes_j = a.high[i] - a.low[i], b.high[j] - b.low[j]
        few_i, few_j = sizes_i <= LEAF, sizes_j <= LEAF
        if few_i.any() and few_j.any():
            _match(a, b, a.low[i[0]] + np.flatnonzero(np.repeat(few_i, sizes_i)),
                   b.low[j[0]] + np.flatnonzero(np.repeat(few_j, sizes_j)), cosine, counts, label)
        for some_i, some_j in ((i[~few_i], j), (i[few_i], j[~few_j])):
            if len(some_i) and len(some_j):
                todo += _descend(a, b, some_i, some_j, cosine, counts, label)


def _linked(df: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the two cells of a task, or inside its only cell: (vec_id, links, root)."""
    out = []
    for _, same in df.groupby(df["vector"].str.len()):  # vectors of one dimension
        trees, sides, ids = [], [], []
        for side, cell in same.groupby("side"):
            points = np.frombuffer(b"".join(cell["vector"]), dtype=float).reshape(len(cell), -1)
            for s in range(0, len(cell), BLOCK):
                trees.append(Tree(points[s:s + BLOCK], sum(map(len, ids))))
                sides.append(side)
                ids.append(cell["vec_id"].to_numpy()[s:s + BLOCK][trees[-1].order])
        ids = np.concatenate(ids)
        counts, label = np.zeros(len(ids) + 1, dtype=np.int64), np.arange(len(ids))
        alone = not df["both"].iloc[0]
        for n, a in enumerate(trees):
            for m in range(n, len(trees)):
                if alone or sides[n] != sides[m]:
                    traverse(a, trees[m], cosine, counts, label)
        counts = np.cumsum(counts)[:-1]
        some = counts > 0
        out.append(pd.DataFrame({"vec_id": ids[some], "links": counts[some], "root": ids[label[some]]}))
    return pd.concat(out)


def near_embeddings(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row: links to vectors at ``cosine`` or more, and their groups.

    The component is the smallest ``vec_id`` reachable by links; the vector with that id is kept. Vectors that are
    NULL, empty, zero or have NULL or non-finite components link with nothing, nor do rows without a ``vec_id`` or
    vectors of different dimensions. Links of rows that repeat a ``vec_id`` are added up. Other columns are not read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    valid = rows.where("vec_id is not null and embedding is not null")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    sample = [unit_vector(r["embedding"]) for r in valid.where(usable).limit(SAMPLE).collect()]
    centres = choose_centres(sample, max(4, min(SAMPLE, valid.count() // CELL)))
    vectors = saved(valid.mapInPandas(functools.partial(_assigned, centres=centres),
                                      "vec_id long, vector binary, cell int, far double"), "unit-vectors")

    # One row per centre: how far its vectors reach, and into how many parts they are split.
    cells = vectors.groupBy("cell").agg(F.max("far"), F.count(F.lit(1))).collect()
    reach, pairs = np.sqrt(2 - 2 * cosine) + SLACK, []
    for c, far, n in cells:
        for d, other_far, m in cells:
            if np.sqrt(max(0, 2 - 2 * centres[c] @ centres[d])) <= far + other_far + reach:
                pairs.append((c, -(-n // CELL), d, -(-m // CELL)))
    near = embeddings.sparkSession.createDataFrame(pairs, "cell int, parts int, other int, other_parts int")
    own = F.struct("cell", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"))
    other = F.struct(F.col("other").alias("cell"), F.col("other_part").alias("part"))
    dealt = vectors.join(F.broadcast(near), "cell") \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)).alias("other_part")) \
        .select("vec_id", "vector", own.alias("own"), other.alias("other")) \
        .select("vec_id", "vector", F.xxhash64("own").alias("side"), (F.col("own") != F.col("other")).alias("both"),
                F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    found = saved(dealt.groupBy("a", "b").applyInPandas(functools.partial(_linked, cosine=cosine),
                                                        "vec_id long, links long, root long"), "embedding-links")

    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg((F.sum("links") - 1).alias("n_links"))  # a vector also finds itself
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(links, "vec_id", "left") \
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                F.col("vec_id").eqNullSafe(component).alias("kept"))
