"""Near-duplicate embeddings by a comparison of all vectors in tiles.

The vectors are dealt into chunks, and each pair of chunks meets in one task.  A product of single
precision settles almost every pair; the few near the limit are computed in double precision.
A vector is sent once per chunk, and a chunk is as large as a task can hold, so what is
shuffled stays a small multiple of the table while the comparisons grow with its square.

Equal vectors are joined as one.  Pairs never leave the task that finds them: a task returns
how many links each vector has and a vector of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from creditlens.llm.components import connected_components
from creditlens.session import materialize
from creditlens.sources.tables import read_table

#: Components of the vectors of a chunk; a task holds two chunks.
CHUNK_VALUES = 1 << 22
#: Chunks that even a small table is dealt into, so that several tasks share the work.
LEAST_CHUNKS = 8
#: Rows and columns of a product computed at once.
STRIP = 1024
SLACK = 1e-4


def merge_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i]; `root` names each row's group by one of its rows."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def link_tile(copies: np.ndarray, vectors: np.ndarray, left: np.ndarray, right: np.ndarray,
              least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows `left` and `right` of `vectors`, which are the same rows or have none in common.

    Returns for each row the number of vectors it links with, copies counted, and a row of its group.
    """
    # Scaled by powers of two, which changes no cosine, so that squares neither overflow nor vanish.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    norms = np.linalg.norm(vectors, axis=1)
    unit = (vectors / norms[:, None]).astype(np.float32)
    one, two = unit[left], unit[right]
    slack = SLACK + vectors.shape[1] * float(np.finfo(np.float32).eps)
    within = np.array_equal(left, right)
    count, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    for low in range(0, len(left), STRIP):
        for start in range(low if within else 0, len(right), STRIP):
            cosine = (one[low:low + STRIP] @ two[start:start + STRIP].T).ravel()
            near = np.flatnonzero(cosine >= least - slack)
            x, y = np.divmod(near, len(two[start:start + STRIP]))
            a, b = left[low + x], right[start + y]
            sure = cosine[near] >= least + slack
            for i in range(0, len(near), 1 << 16):
                unsure = i + np.flatnonzero(~sure[i:i + (1 << 16)])
                c, d = a[unsure], b[unsure]
                sure[unsure] = np.einsum("ij,ij->i", vectors[c], vectors[d]) / (norms[c] * norms[d]) >= least
            if within:
                sure &= a < b
            a, b = a[sure], b[sure]
            if len(a):
                np.add.at(count, a, copies[b])
                np.add.at(count, b, copies[a])
                root = merge_groups(root, a, b)
    return count, root


def tiles(classes: DataFrame) -> DataFrame:
    """Deal vectors into chunks, and send each chunk to the tiles (one, two) in which it meets another or itself."""
    held = classes.groupBy("size").agg(
        F.greatest(F.lit(LEAST_CHUNKS), F.ceil(F.count("*") * F.col("size") / CHUNK_VALUES)).cast("int").alias("chunks"))
    chunk, other = F.col("chunk"), F.col("other")
    return (classes.join(F.broadcast(held), "size")
            .withColumn("chunk", F.pmod(F.xxhash64("vector"), F.col("chunks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("id", "copies", "size", "vector", "chunk", F.least(chunk, other).alias("one"), F.greatest(chunk, other).alias("two")))


def similar_vectors(table: DataFrame, least: float = 0.9, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least `least`.

    Returns per vector vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links, itself included) and kept (whether that is its own).
    Vectors that are null, empty, zero, or hold null or non-finite components link with
    nothing, nor do vectors of different lengths.  Other columns are ignored.
    """
    kind = table.select(embedding).schema[0].dataType
    kept = "array<float>" if isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType) else "array<double>"
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast(kept).alias("vector"))
    sound = ("size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('Infinity')) "
             "and exists(vector, x -> x <> 0)")
    classes = materialize(rows.where(sound).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("size", F.size("vector")), "vectors")
    def linked(tile: pa.Table) -> pa.Table:
        ids, chunk = tile.column("id").combine_chunks(), tile.column("chunk").to_numpy()
        vectors = tile.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        one, two = tile.column("one")[0].as_py(), tile.column("two")[0].as_py()
        count, root = link_tile(tile.column("copies").to_numpy(), vectors, np.flatnonzero(chunk == one), np.flatnonzero(chunk == two), least)
        some = np.flatnonzero(count)
        return pa.table({"id": ids.take(pa.array(some)), "links": count[some], "root": ids.take(pa.array(root[some]))})

    found = materialize(tiles(classes).groupBy("size", "one", "two")
                        .applyInArrow(linked, "id long, links long, root long"), "vector-links")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "root").select(F.col("node").alias("id"), "component")
    known = (classes.join(totals, "id", "left").join(groups, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("vec_id")))


def run_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return similar_vectors(read_table(spark, root, "embeddings"))
