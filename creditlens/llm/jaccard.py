"""Near-duplicate texts: an exact Jaccard join over word shingles by enumerated partitions.

The domain of shingles is cut into partitions.  Two sets with a Jaccard similarity of at
least t differ in a bounded number k of shingles, hence in at most k partitions, and agree
on all others.  A signature is what a set holds in one partition, so similar sets
share all but k of theirs.  Sets are compared inside bands of similar size, because k and
the number of partitions follow the size.

The bound is used three times, always without losing a link: a text whose unshared
signatures exceed k has no partner; of the rest only the rarest signatures are kept, as many
as a pair needs to meet in one; and texts that meet form families, inside which the
similarity is computed exactly.  Equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.components import connected_components
from creditlens.llm.words import FOLDED_CODES, mix, text_blocks, window_hashes, word_hashes
from creditlens.session import materialize
from creditlens.sources.tables import read_table

#: Sizes of a band's smallest sets grow by this factor.
BAND_RATIO = 1.5
#: Partitions per shingle in which a similar pair may differ.
SPREAD = 1.5
#: Up to this size every shingle is a partition of its own, so that none is empty.
SMALL = 96
#: Members of a family compared at once.
CHUNK = 128

BANDS = np.unique(np.ceil(BAND_RATIO ** np.arange(0, 100)).astype(np.int64))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (first row, the sorted distinct shingle hashes of each text) block by block."""
    for row, data, offsets in text_blocks(texts):
        hashes, owner = window_hashes(*word_hashes(data, offsets, FOLDED_CODES), width)
        cuts = np.searchsorted(owner, np.arange(len(offsets)))
        yield row, [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit value for a whole set; equal sets have equal keys."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, ...]:
    """Signatures of sets: arrays of (position of the set, band, signature, needed).

    `needed` is the least number of signatures of that band which any similar partner of
    the set shares with it.
    """
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    own = np.searchsorted(BANDS, sizes, side="right") - 1
    out = []
    for band in (own, own - 1):
        # The larger set of a pair also appears in the band of a smaller partner.
        fits = (sizes > 0) & (band >= 0)
        if band is not own:
            fits &= sizes * percent <= (BANDS[np.maximum(band, 0) + 1] - 1) * 100
        picked = np.flatnonzero(fits)
        if not len(picked):
            continue
        top = BANDS[band[picked] + 1] - 1
        differ = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
        parts = np.where(top <= SMALL, 0, (SPREAD * (differ + 1)).astype(np.int64))
        mine = np.repeat(fits, sizes)
        values = shingles[mine]
        of = np.repeat(np.arange(len(picked)), sizes[picked])
        width = np.where(parts > 0, parts, sizes[picked])
        base = np.cumsum(width) - width
        single = np.repeat(parts == 0, sizes[picked])
        place = np.where(single, np.arange(len(values)) - np.repeat(np.cumsum(sizes[picked]) - sizes[picked], sizes[picked]),
                         (values % np.maximum(parts[of], 1).astype(np.uint64)).astype(np.int64))
        held = np.zeros(int(width.sum()), np.uint64)
        np.add.at(held, base[of] + place, mix(values))
        slot_of = np.repeat(np.arange(len(picked)), width)
        number = np.where(parts[slot_of] > 0, np.arange(len(held)) - base[slot_of], 0).astype(np.uint64)
        tag = number * np.uint64(1000003) + band[picked][slot_of].astype(np.uint64)
        full = held != 0
        signature = mix(held + mix(tag + np.uint64(1)))[full]
        # Errors a partner of this very size range can have, at most.
        errors = (sizes[picked] + sizes[picked] * 100 // percent) * (100 - percent) // (100 + percent)
        needed = np.bincount(slot_of[full], minlength=len(picked)) - errors
        out.append((picked[slot_of[full]], band[picked][slot_of[full]], signature, np.maximum(needed, 1)[slot_of[full]]))
    if not out:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty.astype(np.uint64), empty
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from products of incidence columns."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        out += held @ held.T
    return out.astype(np.int64)


def link_members(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets of one family: (key, smallest key reached through links here)."""
    sizes = np.array([len(s) for s in sets])
    both = _overlaps(sets)
    linked = both * 100 >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    root = np.array(keys)
    while True:
        lower = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    moved = root != keys
    return keys[moved], root[moved]


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least `percent` / 100.

    Returns one row per document: `doc_id`, `n_shingles` (distinct `width`-word shingles,
    A-Z lower-cased) and `component_id`, the smallest doc_id reachable by links, itself
    included.  A text of fewer than `width` words has one shingle, all its words.  A null,
    empty or blank text has none and links with nothing.  Equal texts always link; other
    columns of `docs` are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())],
                    names=["doc_id", "n_shingles", "key"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for _, sets in shingle_sets(batch.column(1), width):
                # Copies inside a batch are signed once, which thins out large groups of them.
                fresh = {k: s for s in sets if len(s) and (k := set_key(s)) not in seen}
                seen |= fresh.keys()
                of, band, signature, needed = signatures(list(fresh.values()), percent)
                keys = np.fromiter(fresh, np.int64, len(fresh))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature.astype(np.int64)), pa.array(keys[of]), pa.array(band.astype(np.int32)),
                     pa.array(needed.astype(np.int32))], names=["signature", "key", "band", "needed"])

    keys = materialize(rows.mapInArrow(keyed, "doc_id long, n_shingles long, key long"), "shingle-keys")
    classes = keys.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first_id"))

    shared = Window.partitionBy("signature")
    meet = (rows.mapInArrow(signed, "signature long, key long, band int, needed int")
            .withColumns({"low": F.min("key").over(shared), "high": F.max("key").over(shared),
                          "times": F.count("*").over(shared)})
            .where("low <> high").groupBy("signature", "key", "band", "needed").agg(F.max("times").alias("times")))
    of_set = Window.partitionBy("key", "band")
    rare = (meet.withColumns({"held": F.count("*").over(of_set),
                              "place": F.row_number().over(of_set.orderBy("times", "signature"))})
            .where("held >= needed and place <= held - needed + 1").select("signature", "key"))
    rare = materialize(rare, "rare-signatures")
    leaders = rare.groupBy("signature").agg(F.min("key").alias("leader"))
    families = connected_components(rare.join(leaders, "signature").select("key", "leader").distinct(),
                                    "key", "leader")
    families = materialize(families.withColumnsRenamed({"node": "key", "component": "family"}), "families")

    parts = families.groupBy("family").agg(F.ceil(F.count("*") / F.lit(CHUNK)).cast("int").alias("chunks"))
    members = (families.join(parts, "family").join(classes, "key")
               .withColumn("chunk", F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int"))
               .select("family", "key", "chunks", "chunk", F.col("first_id").alias("doc_id")))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column(4), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, len(sets)) for i in range(4)]
                    + [pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["family", "key", "chunks", "chunk", "shingles"])

    def compared(group: pa.Table) -> pa.Table:
        found = link_members(group.column("key").to_numpy(),
                             [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()], percent)
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    # Every two chunks of a family meet in one tile; a family of one chunk has one tile.
    other = F.explode(F.expr("sequence(0, chunks - 1)"))
    tiles = (rows.join(members, "doc_id").select("family", "key", "chunks", "chunk", "text")
             .mapInArrow(with_sets, "family long, key long, chunks int, chunk int, shingles binary")
             .withColumn("other", other)
             .select("family", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"),
                     "key", "shingles"))
    links = tiles.groupBy("family", "one", "two").applyInArrow(compared, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "key")

    # Components are named by their smallest document, copies included.
    named = classes.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_key = named.join(smallest, "component").select("key", "component_id")
    return (keys.join(of_key, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, root, "documents"))
