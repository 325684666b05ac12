"""Hard negatives for contrastive training, found with the threshold algorithm.

For an anchor and one of its positives, the hard negatives are the best-scoring
vectors of other labels whose score is close to the positive's, but not above
it.  Vectors are stored in blocks of one label.  A block keeps, for each
dimension, its rows sorted by that component.  A search walks these lists
together, from the top where the anchor's component is positive and from the
bottom where it is negative, and scores every row it meets.  No row further down
can score more than the sum of the current list entries times the anchor; the
search of a block ends once that threshold is strictly below what each score
window still needs.

Anchors are stored in blocks too.  A task searches one block of vectors for one
block of anchors, so its time and memory do not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.files import read_arrays, write_arrays
from quoteflow.workspace import new_work_dir, ship_library

#: Components in a block of vectors, and anchors in a block of anchors.
BLOCK_COMPONENTS = 1 << 20
BLOCK_ANCHORS = 256
#: List entries looked at first; the depth doubles from step to step.
FIRST_DEPTH = 16
#: Scaled components are held within this range, which keeps 64-bit scores exact up to 2,048 dimensions.
LARGEST = 1 << 26
EVERYTHING = 1 << 62

#: Multiplications, if every row were scored, that one task takes on; about ten seconds of work.
TASK_WORK = 1 << 32

BLOCKS = "file string, dims int, label long, rows long"
FOUND = "anchor_id long, window int, vec_id long, score long"


def _exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which all inner products of the rows of ``a`` and ``b`` are exact."""
    bound = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


class VectorBlock:
    """Integer vectors with, for each dimension, the rows in the order of that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray | None = None):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T if order is None else order
        self.sorted = np.take_along_axis(vectors.T, self.order.astype(np.int64), axis=1)

    def search(self, anchor_id: int, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, kind: type) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window ``low .. high``, the best ``k`` rows in it: window, ids and scores, ties by the smaller id.

        Rows with the anchor's own id are left out.
        """
        count, low = len(self.ids), low.copy()
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        weights = anchor.astype(kind)
        new = np.zeros(count, bool)
        seen = self.ids == anchor_id
        scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, depth = 0, FIRST_DEPTH
        while at < count:
            threshold = int(anchor[up] @ self.sorted[up, count - 1 - at] + anchor[down] @ self.sorted[down, at])
            if (threshold < low).all():
                break
            end = min(at + depth, count)
            if end == count or not len(up) + len(down):
                new[:], end = True, count
            else:
                new[:] = False
                new[self.order[up, count - end : count - at]] = True
                new[self.order[down, at:end]] = True
            rows = np.flatnonzero(new & ~seen)
            seen[rows] = True
            met = (self.vectors[rows].astype(kind) @ weights).astype(np.int64)
            close = met >= low.min()
            scores, ids = np.append(scores, met[close]), np.append(ids, self.ids[rows[close]])
            best = np.lexsort((ids, -scores))
            scores, ids = scores[best], ids[best]
            for w in range(len(low)):
                # Once a window holds k rows, only a score at least its k-th can still matter.
                last = np.searchsorted(-scores, -high[w]) + k - 1
                if last < len(scores):
                    low[w] = max(low[w], scores[last])
            at, depth = end, 2 * depth
        for w in range(len(low)):
            first, last = np.searchsorted(-scores, [-high[w], -low[w] + 1])
            last = min(last, first + k)
            if first < last:
                yield w, ids[first:last], scores[first:last]


def _write_blocks(placed: DataFrame, folder: str, rows_per_block: int | None, with_order: bool) -> DataFrame:
    """Write sorted rows as blocks of one label and number of dimensions; returns where each block lies.

    ``placed`` has ``vec_id``, ``dims``, ``label``, ``vector`` and, for anchors, ``highs`` and ``lows``.
    """
    windows = [c for c in ("lows", "highs") if c in placed.columns]

    def write(batches):
        held: list[pa.RecordBatch] = []
        key = None

        def flush():
            if not held:
                return
            block = pa.Table.from_batches(held).combine_chunks()
            arrays = {"ids": block["vec_id"].to_numpy()}
            flat = block["vector"].combine_chunks().flatten().to_numpy()
            vectors = flat.reshape(len(block), -1)
            small = np.int16 if np.abs(flat).max(initial=0) < 1 << 15 else np.int32
            arrays["vectors"] = flat.astype(small)
            for name in windows:
                arrays[name] = block[name].combine_chunks().flatten().to_numpy()
            if with_order:
                narrow = np.uint16 if len(block) <= 1 << 16 else np.uint32
                arrays["order"] = np.argsort(vectors, axis=0, kind="stable").T.astype(narrow).ravel()
            held.clear()
            yield pa.RecordBatch.from_pydict(
                {"file": [write_arrays(folder, arrays)], "dims": pa.array([key[0]], pa.int32()), "label": [key[1]], "rows": [len(block)]}
            )

        for batch in batches:
            dims, labels = batch.column("dims").to_numpy(), batch.column("label").to_numpy()
            edges = np.flatnonzero((np.diff(dims) != 0) | (np.diff(labels) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(batch)], strict=True):
                while a < b:
                    if key != (int(dims[a]), int(labels[a])):
                        yield from flush()
                        key = (int(dims[a]), int(labels[a]))
                    room = (rows_per_block or max(1, BLOCK_COMPONENTS // key[0])) - sum(map(len, held))
                    held.append(batch.slice(a, min(b - a, room)))
                    a += len(held[-1])
                    if len(held[-1]) == room:
                        yield from flush()
        yield from flush()

    # The index is written, so that every later read finds the same files.
    placed.mapInArrow(write, BLOCKS).write.parquet(f"{folder}/index")
    return placed.sparkSession.read.schema(BLOCKS).parquet(f"{folder}/index")


def _search(blocks: tuple[str, DataFrame], anchors: tuple[str, DataFrame], same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows of each anchor and window over all blocks of its label, or of all other labels: ``FOUND`` and ``rank``."""
    (vector_folder, vector_index), (anchor_folder, anchor_index) = blocks, anchors
    left, right = vector_index.alias("v"), anchor_index.alias("a")
    labels = F.col("v.label") == F.col("a.label")
    pairs = left.join(right, (F.col("v.dims") == F.col("a.dims")) & (labels if same_label else ~labels))
    amount = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.sum(F.col("v.rows") * F.col("a.rows") * F.col("a.dims")).alias("work")).first()
    enough = max(pairs.sparkSession.sparkContext.defaultParallelism, (amount["work"] or 0) // TASK_WORK)
    tasks = max(1, min(amount["pairs"], enough))
    pairs = pairs.select(F.col("v.file").alias("vectors"), F.col("a.file").alias("anchors"), F.col("a.dims").alias("dims"))

    def search(batches):
        last, block = None, None
        for batch in batches:
            for vector_file, anchor_file, dims in sorted(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                if vector_file != last:
                    stored = read_arrays(vector_folder, vector_file)
                    block = VectorBlock(stored["ids"], stored["vectors"].reshape(-1, dims).astype(np.int64), stored["order"].reshape(dims, -1))
                    last = vector_file
                stored = read_arrays(anchor_folder, anchor_file)
                anchor_vectors = stored["vectors"].reshape(-1, dims).astype(np.int64)
                kind = _exact_type(block.vectors, anchor_vectors)
                lows, highs = (stored[name].reshape(len(anchor_vectors), -1) for name in ("lows", "highs"))
                out = [[], [], [], []]
                for anchor_id, anchor, low, high in zip(stored["ids"].tolist(), anchor_vectors, lows, highs, strict=True):
                    for window, ids, scores in block.search(anchor_id, anchor, low, high, k, kind):
                        for column, values in zip(out, ([anchor_id] * len(ids), [window] * len(ids), ids, scores), strict=True):
                            column.extend(values)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds, strict=True)], ["anchor_id", "window", "vec_id", "score"])

    found = pairs.repartition(tasks, "vectors", "anchors").mapInArrow(search, FOUND)
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Components are scaled and rounded down, and a score is an integer
    inner product.  Higher scores come first, ties by the smaller ``vec_id``.
    An anchor's positives are its best rows of the same label, its negatives
    for a positive the best rows of other labels with at least
    ``least_percent`` percent of the positive's score and at most all of it.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, a label or a
    vector, and those with a null or non-finite component, take no part.
    Vectors are only compared with vectors of the same length.  Rows that repeat
    an id count as one vector, the first by label and components.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    infinite = F.lit(float("inf"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    scaled = F.transform("embedding", lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int"))
    rows = (
        vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
        .where((F.size("embedding") > 0) & usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"), is_anchor.alias("is_anchor"))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*", F.size("row.vector").alias("dims"))
    )
    folder = new_work_dir(spark, "hard-negatives")
    order = ["dims", "label", "vec_id"]

    def place(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*order).sortWithinPartitions(*order)

    blocks = f"{folder}/vectors", _write_blocks(place(rows.select("vec_id", "dims", "label", "vector")), f"{folder}/vectors", None, True)
    anchors = rows.where("is_anchor").select("vec_id", "dims", "label", "vector")

    def anchor_blocks(df: DataFrame, name: str) -> tuple[str, DataFrame]:
        return f"{folder}/{name}", _write_blocks(place(df), f"{folder}/{name}", BLOCK_ANCHORS, False)

    any_score = anchors.withColumn("lows", F.array(F.lit(-EVERYTHING))).withColumn("highs", F.array(F.lit(EVERYTHING)))
    _search(blocks, anchor_blocks(any_score, "anchors"), True, positives).write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window")
    )
    # Whole numbers: least_percent * positive <= 100 * negative is negative >= ceil(least_percent * positive / 100).
    low = F.expr(f"CAST(-FLOOR(CAST(-{least_percent} * positive_score AS DECIMAL(38, 0)) / 100) AS LONG)")
    windows = near.select("anchor_id", F.struct("window", low.alias("low"), F.col("positive_score").alias("high")).alias("w"))
    windows = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    nothing = F.lit(positives) - F.size("w")
    padded = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "dims", "label", "vector",
        F.concat("w.low", F.array_repeat(F.lit(EVERYTHING), nothing)).alias("lows"),
        F.concat("w.high", F.array_repeat(F.lit(-EVERYTHING), nothing)).alias("highs"),
    )
    found = _search(blocks, anchor_blocks(padded, "windows"), False, negatives)
    return found.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
