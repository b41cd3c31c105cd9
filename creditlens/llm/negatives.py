"""Hard negatives for training embeddings, found with packed R-trees.

For an anchor vector and one of its positives (near vectors of the same label), hard negatives
are the best-scoring vectors of other labels whose score lies in a window below the positive's.
A score is the inner product of two vectors after each component was scaled and rounded down.

Vectors are dealt into pages by sort-tile-recursive packing: slabs along the first component,
stripes along the second.  A page packs its vectors further into the leaves of an R-tree.  The
smallest and largest components of a box bound the score of everything in it, so a best-first
queue visits the most promising boxes and passes over those outside a window or strictly below
the last score that still counts.  Every page meets the anchors in blocks; each such pair is a
group of bounded size, and only the best few rows per anchor leave it.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import materialize

#: Vectors in a leaf, and boxes under a node of the tree.
LEAF, FANOUT = 128, 8


def pack(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Order of the vectors in which each run of `leaf` forms a tile, sorted component by component."""
    order = np.argsort(vectors[:, 0], kind="stable")
    slab = leaf * max(int(np.ceil(np.sqrt(len(vectors) / leaf))), 1)
    second = vectors[:, min(1, vectors.shape[1] - 1)]
    return np.concatenate([part[np.argsort(second[part], kind="stable")]
                           for part in (order[i:i + slab] for i in range(0, len(order), slab))])


class Tree:
    """Vectors in packed order under levels of bounding boxes, leaves first."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        order = pack(vectors)
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        cuts = np.arange(0, len(order), LEAF)
        self.levels = [(np.minimum.reduceat(self.vectors, cuts), np.maximum.reduceat(self.vectors, cuts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            cuts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))


@dataclass
class Searches:
    """One search per row: the anchor's vector, id and label, and the least and greatest score that count."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def search(tree: Tree, asked: Searches, count: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(search, id, score) of the first `count` rows of each search, best score first, then smallest id."""
    up, down = np.maximum(asked.vectors, 0), np.minimum(asked.vectors, 0)
    found = np.zeros((3, 0), np.int64)
    last = np.full(len(asked.ids), -np.inf)      # a score below this one no longer counts
    queue: list[tuple[float, int, int, np.ndarray]] = []

    def push(level: int, boxes: range, rows: np.ndarray) -> None:
        """Queue the boxes for the searches that may find something in them."""
        low, high = (side[boxes.start:boxes.stop].T for side in tree.levels[level])
        best = up[rows] @ high + down[rows] @ low
        worst = up[rows] @ low + down[rows] @ high
        open_ = (best >= np.maximum(last, asked.least)[rows, None]) & (worst <= asked.greatest[rows, None])
        for i, box in enumerate(boxes):
            if open_[:, i].any():
                heapq.heappush(queue, (-best[open_[:, i], i].max(), level, box, np.stack([rows, best[:, i]])[:, open_[:, i]]))

    push(len(tree.levels) - 1, range(len(tree.levels[-1][0])), np.arange(len(asked.ids)))
    while queue:
        _, level, box, held = heapq.heappop(queue)
        rows = held[0].astype(np.int64)
        rows = rows[held[1] >= last[rows]]
        if not len(rows):
            continue
        if level:
            push(level - 1, range(box * FANOUT, min((box + 1) * FANOUT, len(tree.levels[level - 1][0]))), rows)
            continue
        leaf = slice(box * LEAF, (box + 1) * LEAF)
        scores = asked.vectors[rows] @ tree.vectors[leaf].T
        fits = ((scores >= np.maximum(last, asked.least)[rows, None]) & (scores <= asked.greatest[rows, None])
                & ((tree.labels[leaf] == asked.labels[rows, None]) == same_label) & (tree.ids[leaf] != asked.ids[rows, None]))
        row, place = np.nonzero(fits)
        if not len(row):
            continue
        new = np.stack([rows[row], tree.ids[leaf][place], scores[row, place].astype(np.int64)])
        touched = np.zeros(len(last), bool)
        touched[new[0]] = True
        old = touched[found[0]]
        both = np.concatenate([found[:, old], new], axis=1)
        both = both[:, np.lexsort((both[1], -both[2], both[0]))]
        rank = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
        full = both[:, rank == count - 1]
        last[full[0]] = full[2]
        found = np.concatenate([found[:, ~old], both[:, rank < count]], axis=1)
    return found[0], found[1], found[2]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, size).astype(np.float64)


def search_pages(pages: DataFrame, anchors: DataFrame, count: int, same_label: bool, block: int) -> DataFrame:
    """First `count` rows of every search in `anchors` over all pages, as (search, id, score, rank).

    `anchors` has the columns search, id, label, code, least and greatest.
    """
    held = pages.agg(F.max("page")).first()[0]
    blocks = int(anchors.count() // block) + 1
    everywhere = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (anchors.withColumn("block", F.pmod(F.xxhash64("search"), F.lit(blocks)).cast("int"))
             .withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(held or 0)))))

    def searched(page: pa.Table, some: pa.Table) -> pa.Table:
        parts = []
        lengths, wanted = (np.diff(t.column("code").combine_chunks().offsets.to_numpy()) for t in (page, some))
        for size in np.intersect1d(lengths, wanted):
            rows, queries = page.filter(pa.array(lengths == size)), some.filter(pa.array(wanted == size))
            tree = Tree(_matrix(rows.column("code"), size), rows.column("id").to_numpy(), rows.column("label").to_numpy())
            row, ids, scores = search(
                tree, Searches(_matrix(queries.column("code"), size), *(queries.column(c).to_numpy() for c in ("id", "label", "least", "greatest"))),
                count, same_label)
            parts.append(pa.table({"search": queries.column("search").to_numpy()[row], "id": ids, "score": scores}))
        return pa.concat_tables(parts) if parts else pa.table({c: pa.array([], pa.int64()) for c in ("search", "id", "score")})

    found = (everywhere.groupBy("page", "block").cogroup(asked.groupBy("page", "block"))
             .applyInArrow(searched, "search long, id long, score long"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def page_vectors(rows: DataFrame, keep: int, page: int) -> DataFrame:
    """Deal (id, label, code) rows into pages of about `page` rows, saved with their page number.

    Equal vectors of one label score alike everywhere, so only the `keep` smallest ids of them
    can ever be among the first; the others are left out before the pages are cut.
    """
    first = Window.partitionBy("code", "label").orderBy("id")
    rows = rows.distinct().withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= keep).drop("copy")
    rows = materialize(rows, "vectors")
    pages = int(rows.count() // page) + 1
    slabs = int(np.ceil(np.sqrt(pages)))
    cuts = rows.agg(F.percentile_approx(F.col("code")[0], [i / slabs for i in range(1, slabs)] or [0.5])).first()[0] or []
    slab = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda cut: cut <= F.col("code")[0]))
    second = F.coalesce(F.get("code", F.lit(1)), F.lit(0))
    return materialize(rows.repartitionByRange(pages, slab, second, "id").withColumn("page", F.spark_partition_id()), "pages")


def hard_negatives(vectors: DataFrame, anchors: Column | str, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256, page: int = 8192,
                   block: int = 2048) -> DataFrame:
    """Find hard negatives for the rows of `vectors` (vec_id, embedding, label) that `anchors` selects.

    Each component x becomes floor(scale * x); a score is the inner product of two such vectors,
    exact below 2**53.  Higher scores come first, then smaller ids.  An anchor's positives are its
    first `positives` other rows of the same label.  For each, the first `negatives` rows of other
    labels are returned that score from `least_percent` to `most_percent` of the positive's score:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or a null or non-finite component, take no part; nor do
    vectors of different lengths meet.  Repeated rows count once.  A positive score of 0 or less
    has an empty window, or one of 0 alone.  Other columns are ignored.
    """
    sound = ("vec_id is not null and label is not null and size(embedding) > 0 "
             "and forall(embedding, x -> x is not null and abs(x) < double('Infinity'))")
    code = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    rows = vectors.where(sound)
    chosen = F.expr(anchors) if isinstance(anchors, str) else anchors
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), code.alias("code")]
    anchor = materialize(rows.where(chosen).select(*columns).distinct(), "anchors")
    pages = page_vectors(rows.select(*columns), max(positives + 1, negatives), page)

    everything = [F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("greatest")]
    near = search_pages(pages, anchor.select(F.col("id").alias("search"), "*", *everything), positives, True, block)
    # A positive with its anchor is a search of its own.
    near = materialize(near.select(
        F.col("search").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.monotonically_increasing_id().alias("search")), "positives")
    windows = near.join(anchor, near["anchor_id"] == anchor["id"]).select(
        "search", "id", "label", "code", (F.col("positive_score") * least_percent / 100).alias("least"),
        (F.col("positive_score") * most_percent / 100).alias("greatest"))
    far = search_pages(pages, windows.where("least <= greatest"), negatives, False, block)
    return far.join(near, "search").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                           "positive_score", F.col("score").alias("negative_score"))
