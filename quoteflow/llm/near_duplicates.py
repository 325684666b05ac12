"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

The join is exact.  Two similar sets must share one of their rarest shingles,
so each set is listed under a few of those only.  The sets listed under one
shingle are split into tiles of neighbouring size bands.  Inside a tile, the
bit counts of hashed signatures bound the overlap from above, and pairs that
may still be similar are decided by intersecting their sorted shingle arrays.

Equal sets count as one throughout.  Before the tiles are searched, a first
round links most of each group.  Sets are sorted by the smallest of their
shingle hashes, in several orders, so that similar sets come close to each
other, and each is compared with its neighbours only.  The tiles then give
the pairs that these links leave apart.  So a large group of similar texts costs
little more than its number of members, and no link between groups is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.arrays import binary_rows, gather_runs, mix, shingle_hashes, sum_runs, text_blocks, word_hashes
from quoteflow.llm.components import connected_components
from quoteflow.workspace import new_work_dir, ship_library

#: Counters of the shingle frequency sketch: a fixed size, whatever the corpus.
COUNTERS = 1 << 18

#: Orders in which the first round sorts the sets, and neighbours compared in each.
#: They only save work: the tiles find whatever these miss.
ORDERS, NEIGHBOURS = 8, 32
#: Of these neighbours, how many a set is paired with in each order.
LINKS = 4

#: Columns of a folded signature.
FOLDS = ["fold_0", "fold_1"]


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, size: int, levels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, rarest first when frequency ``levels`` are given, and the offsets between texts."""
    hashes, owner = shingle_hashes(*word_hashes(data, offsets), size)
    rank = hashes
    if levels is not None:
        rank = (levels[hashes & np.uint64(COUNTERS - 1)] << np.uint64(56)) | (hashes >> np.uint64(8))
    order = np.lexsort((rank, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(offsets)))


def set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set."""
    return mix(sum_runs(mix(shingles ^ np.uint64(0x5BD1E995)), offsets) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits for each set: is the number of its shingles that hash to a place odd?  As 64-bit words, with their offsets.

    Where two signatures differ, at least one shingle is in one set only.  The
    number of places is a power of two of 256 or more and at least the set's
    size, so that large sets differ in many places too.
    """
    sizes = np.diff(offsets)
    places = 1 << np.maximum(8, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(places)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = ends[owner] + ((shingles >> np.uint64(20)).astype(np.int64) & (places[owner] - 1))
    odd = np.bincount(at, minlength=ends[-1]) % 2 == 1
    return np.packbits(odd, bitorder="little").view(np.int64), ends // 64


def sort_keys(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each set ``2 * ORDERS`` numbers: a leading and a following sort key for every order.

    Shingles fall into two bins for each order by their hash.  The leading key
    mixes the smallest hash of both, so two sets share it about as often as the
    square of their similarity; the following key holds bits of the next four
    leading keys.  Shingles must be in ascending order within a set.
    """
    bins = 2 * ORDERS
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    least = np.zeros((len(offsets) - 1) * bins, np.uint64)
    # Of values written to one place the last stays, which is the smallest.
    least[(owner * bins + (shingles & np.uint64(bins - 1)).astype(np.int64))[::-1]] = shingles[::-1]
    least = least.reshape(-1, ORDERS, 2)
    first = mix(mix(least[:, :, 0] + np.arange(ORDERS, dtype=np.uint64)) ^ least[:, :, 1])
    then = np.zeros_like(first)
    for k in range(1, 5):
        then = (then << np.uint64(16)) | (np.roll(first, -k, axis=1) >> np.uint64(48))
    keys = np.stack([first, then], axis=2).view(np.int64).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(len(offsets), dtype=np.int32) * bins), pa.array(keys))


def _neighbours(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of set ids that come close to each other in one of the orders, with the same leading key.

    Sizes and folded signatures are compared on the spot, and a set is paired
    with the nearest ``LINKS`` that fit: a few links hold a group together.
    """
    columns = ["first", "set_id", "n_shingles", *FOLDS]

    def close(batches):
        rows = [np.zeros(0, np.int64)] * len(columns)
        for batch in batches:
            # The last rows of the batch before come again.
            known = len(rows[0])
            rows = [np.concatenate([before, batch.column(name).to_numpy()]) for before, name in zip(rows, columns, strict=True)]
            first, ids, sizes, *folds = rows
            links = np.zeros(len(ids), np.int64)
            for step in range(1, NEIGHBOURS + 1):
                at = np.arange(max(known, step), len(ids))
                at = at[(first[at] == first[at - step]) & (links[at] < LINKS)]
                most = (sizes[at] + sizes[at - step]) * (100 - percent) // (100 + percent)
                unlike = sum(np.bitwise_count((fold[at] ^ fold[at - step]).view(np.uint64)) for fold in folds)
                at = at[(np.abs(sizes[at] - sizes[at - step]) <= most) & (unlike <= most)]
                links[at] += 1
                x, y = ids[at], ids[at - step]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])
            rows = [column[-NEIGHBOURS:] for column in rows]

    keys = [F.struct(F.col("sort_keys")[2 * k].alias("first"), F.col("sort_keys")[2 * k + 1].alias("then")) for k in range(ORDERS)]
    placed = sets.select("set_id", "n_shingles", *FOLDS, F.inline(F.array(*keys))).repartitionByRange("first", "then", "set_id")
    ordered = placed.sortWithinPartitions("first", "then", "set_id").select(columns)
    return ordered.mapInArrow(close, "a long, b long").distinct()


def _describe_sets(documents: DataFrame, size: int) -> DataFrame:
    """For each document: ``n_shingles``, ``set_id`` (null if it has no words), its ``signature``, that folded to 128 bits in two numbers, and its ``sort_keys``."""

    def describe(batches):
        for batch, data, offsets in text_blocks(batches, max_bytes=2 << 20):
            shingles, ends = shingle_sets(data, offsets, size)
            counts, (bits, places) = np.diff(ends), signatures(shingles, ends)
            marks = pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(bits))
            ids = pa.array(set_ids(shingles, ends), mask=counts == 0)
            folded = np.bitwise_xor.reduceat(bits.reshape(-1, 2), places[:-1] // 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), ids, marks, *map(pa.array, folded.T), sort_keys(shingles, ends)],
                ["doc_id", "n_shingles", "set_id", "signature", *FOLDS, "sort_keys"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_shingles long, set_id long, signature array<long>, fold_0 long, fold_1 long, sort_keys array<long>"
    return documents.mapInArrow(describe, columns)


def _frequency_levels(documents: DataFrame, size: int) -> np.ndarray:
    """How far each counter of shingles lies above the mean, in powers of two, over all documents."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for _, data, offsets in text_blocks(batches, max_bytes=2 << 20):
            hashes, _ = shingle_hashes(*word_hashes(data, offsets), size)
            total += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    sums = documents.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS)
    counts[sums["counter"].to_numpy(np.int64)] = sums["n"]
    spread = counts.mean() + 4 * np.sqrt(counts.mean()) + 4
    return np.ceil(np.log2(np.maximum(counts / spread, 1))).astype(np.uint64)


def _rare_shingles(documents: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``shingle``, ``set_id``, ``band``: each set under its rarest shingles, one of which any similar set shares."""
    levels = documents.sparkSession.sparkContext.broadcast(levels)
    # At 100 % each size would be a band of its own; wider bands are right as well.
    edges = np.array(size_bands(min(percent, 99)))

    def rare(batches):
        for _, data, offsets in text_blocks(batches, max_bytes=2 << 20):
            shingles, ends = shingle_sets(data, offsets, size, levels.value)
            ids, first = np.unique(set_ids(shingles, ends), return_index=True)
            counts = np.diff(ends)[first]
            listed = np.where(counts > 0, counts - -(-percent * counts // 100) + 1, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shingles[gather_runs(ends[first], listed)].view(np.int64)),
                    pa.array(np.repeat(ids, listed)),
                    pa.array(np.repeat(np.searchsorted(edges, counts, "right"), listed).astype(np.int32)),
                ],
                ["shingle", "set_id", "band"],
            )

    return documents.select("text").mapInArrow(rare, "shingle long, set_id long, band int")


def size_bands(percent: int, largest: int = 1 << 31) -> list[int]:
    """First size of each band: sets that can be similar lie in the same or in neighbouring bands."""
    edges = [1]
    while edges[-1] < largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


def _most_apart(percent: int, left: str, right: str) -> Column:
    """How many shingles two similar sets can have that are in one of them only."""
    return F.floor((F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")) * (100 - percent) / (100 + percent))


def _sizes_and_folds_fit(percent: int, left: str, right: str) -> Column:
    """False only if sizes or folded signatures rule out the similarity."""
    most = _most_apart(percent, left, right)
    apart = F.abs(F.col(f"{left}.n_shingles") - F.col(f"{right}.n_shingles"))
    first, second = (F.bit_count(F.col(f"{left}.{fold}").bitwiseXOR(F.col(f"{right}.{fold}"))) for fold in FOLDS)
    return (apart <= most) & (first + second <= most)


def _signatures_fit(percent: int, left: str, right: str) -> Column:
    """False only if the signatures rule out the similarity."""

    def halved(marks: str, other: str) -> Column:
        # The longer signature, halved: places that fall together add up.
        half = F.size(other)
        halves = F.zip_with(F.slice(marks, F.lit(1), half), F.slice(marks, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(marks) > half, halves).otherwise(F.col(marks))

    ours, theirs = f"{left}.signature", f"{right}.signature"
    unlike = F.zip_with(halved(ours, theirs), halved(theirs, ours), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(unlike, F.lit(0), lambda total, x: total + x) <= _most_apart(percent, left, right)


def _similar_pairs(documents: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of set ids ``a``, ``b`` whose shingle arrays are similar, by exact intersection."""

    def arrays(batches):
        for _, data, offsets in text_blocks(batches, max_bytes=2 << 20):
            shingles, ends = shingle_sets(data, offsets, size)
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(shingles, ends)), binary_rows(shingles, ends)], ["set_id", "shingles"])

    def compare(batches):
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                # Positions of one sorted array in the other.
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                common = int((x[at] == y).sum())
                keep[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    spark = documents.sparkSession
    folder = new_work_dir(spark, "near-duplicate-arrays")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    one_each = sets.join(needed, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    # Once written, their size is known: Spark broadcasts a short list of ids, and shuffles the texts only for a long one.
    one_each.write.parquet(f"{folder}/one-each")
    texts = documents.join(spark.read.parquet(f"{folder}/one-each"), "doc_id", "left_semi").select("text")
    texts.mapInArrow(arrays, "set_id long, shingles binary").write.parquet(f"{folder}/arrays")
    arrays_of = spark.read.parquet(f"{folder}/arrays")
    both = pairs.join(arrays_of.toDF("a", "x"), "a").join(arrays_of.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For each document, the group of near duplicates it belongs to.

    Columns: ``doc_id``, ``n_shingles`` (distinct runs of ``shingle_words``
    words, ASCII letters in lower case; a shorter text counts as one run) and
    ``component_id``: the smallest ``doc_id`` that can be reached over links.
    Two documents are linked when their sets have a Jaccard similarity of
    ``percent`` / 100 or more.  Texts without words, null ones included, are
    linked with nothing.  Rows with a null ``doc_id`` keep their row.
    ``percent`` must be from 50 to 100.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must be from 50 to 100, not {percent}")
    spark = documents.sparkSession
    ship_library(spark)
    documents = documents.select("doc_id", "text")
    folder = new_work_dir(spark, "near-duplicates")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def links_among(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are similar: by sizes and signatures first, then exactly."""
        likely = (
            pairs.join(distinct_sets.alias("l"), F.col("a") == F.col("l.set_id"))
            .join(distinct_sets.alias("r"), F.col("b") == F.col("r.set_id"))
            .where(_sizes_and_folds_fit(percent, "l", "r") & _signatures_fit(percent, "l", "r"))
            .select("a", "b")
        )
        return written(_similar_pairs(documents, sets, written(likely, f"{name}-pairs"), shingle_words, percent), f"{name}-links")

    described = written(_describe_sets(documents, shingle_words), "sets")
    sets = described.select("doc_id", "n_shingles", "set_id")
    distinct_sets = written(described.where("set_id IS NOT NULL").drop("doc_id").dropDuplicates(["set_id"]), "distinct-sets")

    # First round: sets that come close to each other when sorted.
    links = links_among(_neighbours(distinct_sets, percent), "neighbour")
    roots = connected_components(links)
    rooted = written(
        distinct_sets.select("set_id", "n_shingles", *FOLDS)
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id")),
        "rooted",
    )

    # Tiles: the sets that share a rare shingle, in neighbouring size bands.
    listed = _rare_shingles(documents, shingle_words, percent, _frequency_levels(documents, shingle_words)).repartition("shingle")
    # Reading ``band`` here too lets both sides of the join below share one shuffle and one pass over the texts.
    apart = listed.groupBy("shingle").agg(F.min("set_id").alias("x"), F.max("set_id").alias("y"), F.max("band").alias("band"))
    shared = apart.where("x < y AND band > 0").select("shingle")
    listed = written(listed.join(shared, "shingle").distinct(), "listed")

    # Second round: pairs of a tile that the first round leaves apart.  The largest linked group of a tile is not joined with itself.
    # Sets meet their groups before the tiles double their rows.
    members = (
        listed.join(rooted, "set_id")
        .withColumn("next", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("tile", F.xxhash64("shingle", F.col("band") + F.col("next")))
        .select("tile", "set_id", (F.col("next") == 0).alias("own_band"), "n_shingles", *FOLDS, "root")
    )
    groups = members.groupBy("tile", "root").agg(F.count("*").alias("n")).groupBy("tile")
    largest = groups.agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    members = written(members.join(largest.drop("groups"), "tile"), "apart")
    pairs = (
        members.alias("l")
        .join(
            members.where("root <> largest").alias("r"),
            (F.col("l.tile") == F.col("r.tile"))
            & (F.col("l.root") != F.col("r.root"))
            & ((F.col("l.root") == F.col("l.largest")) | (F.col("l.set_id") < F.col("r.set_id")))
            & (F.col("l.own_band") | F.col("r.own_band"))
            & _sizes_and_folds_fit(percent, "l", "r"),
        )
        .select(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b"))
        .distinct()
    )
    more = links_among(pairs, "tile")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    grouped = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")
    )
    smallest = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
