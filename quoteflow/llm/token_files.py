"""Token ids of a corpus in Arrow stream files of equal-length sequences.

A file holds record batches with two fixed-size-list columns: ``ids`` and
``mask`` (false for the padding after the file's last id).  The lists of a
column lie next to each other in memory, so a mapped file gives any sequence,
or any run of ids, without copying or decoding.  Documents follow each other in
ascending order of their ids, within a file and from file to file.
"""

from __future__ import annotations

import functools
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.arrays import WHITESPACE, text_blocks
from quoteflow.llm.bpe import PieceCache, read_definition
from quoteflow.llm.files import new_name, open_folder
from quoteflow.workspace import ship_library

_WORD = ~np.isin(np.arange(256), list(WHITESPACE))


@functools.lru_cache(maxsize=1)
def _word_cache(definition: str) -> PieceCache:
    # Spark keeps all cores busy with tasks of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceCache(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space; no run crosses from one text to the next."""
    inside = np.concatenate([[False], _WORD[data], [False]])
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        batches = pa.ipc.open_stream(system.open_input_file(f"{path}/{name}")).read_all().to_batches()
        self.blocks = [b.column("ids").flatten().to_numpy() for b in batches]
        self.starts = np.concatenate([[0], np.cumsum([len(b) for b in self.blocks])]).astype(np.int64)

    def ids(self, start: int, count: int) -> np.ndarray:
        """A run of ids: a view of the file, or a copy where it crosses from one batch to the next."""
        first = int(np.searchsorted(self.starts, start, "right")) - 1
        parts = []
        while count:
            part = self.blocks[first][start - self.starts[first] :][:count]
            parts.append(part)
            start, count, first = start + len(part), count - len(part), first + 1
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


def write_token_files(
    documents: DataFrame, tokenizer: str, folder: str, end_id: int = 2, length: int = 2048, sequences: int = 128
) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, below ``folder`` and return the index of documents.

    Texts are encoded with the ``tokenizers`` file at ``tokenizer``, whose words
    must not span white space.  The index has a row for each document:
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with
    the end id), ``file`` and ``place`` (its first id within the file).  Null
    and empty texts have only the end id; a null ``doc_id`` comes first.
    ``length`` is the length of a sequence, ``sequences`` their number in a
    batch.
    """
    spark = documents.sparkSession
    ship_library(spark)
    text = read_definition(tokenizer)
    definition = spark.sparkContext.broadcast(text)
    kind = np.uint16 if max(end_id, Tokenizer.from_str(text).get_vocab_size()) < 1 << 16 else np.uint32
    arrow_kind = pa.from_numpy_dtype(kind)
    schema = pa.schema([("ids", pa.list_(arrow_kind, length)), ("mask", pa.list_(pa.bool_(), length))])

    def record_batch(ids: np.ndarray) -> pa.RecordBatch:
        padded = np.zeros(-(-len(ids) // length) * length, kind)
        padded[: len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(a), length) for a in (padded, np.arange(len(padded)) < len(ids))]
        return pa.RecordBatch.from_arrays(lists, schema=schema)

    def write(batches):
        system, path = open_folder(folder)
        name, part = new_name("arrow"), TaskContext.get().partitionId()
        place, waiting = 0, np.zeros(0, kind)
        with system.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_stream(out, schema) as writer:
            for batch, data, offsets in text_blocks(batches):
                starts, ends = word_spans(data, offsets)
                ids, counts = _word_cache(definition.value).lookup(data, starts, ends)
                edges = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
                ids = np.insert(ids.astype(kind), edges[1:], end_id)
                sizes = np.diff(edges) + 1
                first = place + np.cumsum(sizes) - sizes
                place += len(ids)
                waiting = np.concatenate([waiting, ids])
                while len(waiting) >= length * sequences:
                    writer.write_batch(record_batch(waiting[: length * sequences]))
                    waiting = waiting[length * sequences :]
                rows = len(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes), pa.array([name] * rows, pa.string()), pa.array(first), pa.array([part] * rows, pa.int32())],
                    ["doc_id", "n_tokens", "file", "place", "part"],
                )
            if len(waiting):
                writer.write_batch(record_batch(waiting))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, f"doc_id {id_type}, n_tokens long, file string, place long, part int").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    # One row for each file.
    sizes = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = sizes.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return index.join(files, "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "file", "place")


def read_token_checksums(index: DataFrame, folder: str) -> DataFrame:
    """Read every document's ids back from the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        name, file = None, None
        for batch in batches:
            sums = []
            for wanted, place, count in zip(*(batch.column(c).to_pylist() for c in ("file", "place", "n_tokens")), strict=True):
                if wanted != name:
                    name, file = wanted, TokenFile(folder, wanted)
                sums.append(zlib.crc32(file.ids(place, count).astype("<u4")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    id_type = index.schema["doc_id"].dataType.simpleString()
    rows = index.repartition("file").sortWithinPartitions("file", "place")
    return rows.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
