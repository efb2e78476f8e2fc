"""Token files with directly addressable codes.

Ids are cut into chunks of eight bits. Level 0 holds the lowest chunk of every id, and a
bit per id that says whether more follows; the next level holds the next chunk of those
that go on, and so on. Counts of set bits at regular steps tell where an id continues on
the next level, so any id is read without decoding those before it.

A file is a Parquet table of segments, each with the ids of consecutive documents, so it
lies on any storage that Spark writes to and is committed as a whole.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.byte_bpe import WHITE
from tickstream.session import ship_package

_STEP = 512  # bits between two counts of a rank directory
_LISTS = {"doc_ids": pa.int64(), "doc_tokens": pa.int64(), "chunks": pa.binary(),
          "more": pa.binary(), "ranks": pa.binary()}


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Per level: the chunks, the bitmap of ids that go on, and its rank directory."""
    chunks, more, ranks = [], [], []
    while True:
        goes_on = ids > 255
        chunks.append((ids & 255).astype(np.uint8).tobytes())
        bits = np.packbits(goes_on, bitorder="little")
        more.append(bits.tobytes())
        filled = np.bitwise_count(np.pad(bits, (0, -len(bits) % (_STEP // 8))))
        steps = filled.reshape(-1, _STEP // 8).sum(1, dtype=np.int64)
        ranks.append((np.cumsum(steps) - steps).astype("<u8").tobytes())
        if not goes_on.any():
            return chunks, more, ranks
        ids = ids[goes_on] >> 8


def unpack(chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.frombuffer(chunks[-1], np.uint8).astype(np.uint32)
    for low, bits in zip(chunks[-2::-1], more[-2::-1]):
        whole = np.frombuffer(low, np.uint8).astype(np.uint32)
        whole[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(whole),
                            bitorder="little").view(bool)] |= ids << 8
        ids = whole
    return ids


def token_at(chunks: list[bytes], more: list[bytes], ranks: list[bytes], i: int) -> int:
    """The ``i``-th id of a segment, read on its own."""
    value = 0
    for level, (low, bits, counts) in enumerate(zip(chunks, more, ranks)):
        value |= low[i] << 8 * level
        if not bits[i // 8] >> i % 8 & 1:
            break
        first = i // _STEP * _STEP
        between = int.from_bytes(bits[first // 8:i // 8 + 1], "little") & ((1 << i - first) - 1)
        i = int.from_bytes(counts[i // _STEP * 8:i // _STEP * 8 + 8], "little") \
            + between.bit_count()
    return value


class UnitEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, each distinct word
    once.

    Texts are cut where white space follows another character. The tokenizer's own split
    always cuts there, so the ids of a text are those of its parts. The first ``most``
    distinct parts, among them all common ones, are remembered.
    """

    _UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
    _SPACED = re.compile(f"[{WHITE}]+[^{WHITE}]")

    def __init__(self, tokenizer_path: str, most: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self.most, self.known = most, {}
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary writes each byte as one character.
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text, its ids as 32-bit little-endian numbers."""
        cut = [self._UNIT.findall(t) for t in texts]
        units = list(chain.from_iterable(cut))
        coded = list(map(self.known.get, units))
        new = [i for i, c in enumerate(coded) if c is None]
        fresh = self._encode_units({units[i] for i in new})
        for i in new:
            coded[i] = fresh[units[i]]
        if len(self.known) < self.most:
            self.known |= fresh
        parts = iter(coded)
        return [b"".join(islice(parts, len(c))) for c in cut]

    def _encode_units(self, units: set[str]) -> dict[str, bytes]:
        """The ids of each unit. Those of white space and a word are encoded as one text, which
        takes less time than many short ones, and their ids are told apart by their bytes."""
        spaced = list(filter(self._SPACED.match, units))
        coded = {}
        if spaced:
            ids = np.array(self._ids(["".join(spaced)])[0], "<u4")
            ends = np.cumsum([len(u.encode()) for u in spaced])
            reached = np.cumsum(self.n_bytes[ids])
            last = np.searchsorted(reached, ends)
            # Other vocabularies do not add up; their units are encoded one by one.
            if reached[-1] == ends[-1] and (reached[last] == ends).all():
                stops, whole = (4 * (last + 1)).tolist(), ids.tobytes()
                coded = {u: whole[a:b] for u, a, b in zip(spaced, [0, *stops], stops)}
        rest = list(units - coded.keys())
        return coded | {u: np.array(i, "<u4").tobytes() for u, i in zip(rest, self._ids(rest))}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [c.ids for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@cache
def _encoder(tokenizer_path: str) -> UnitEncoder:
    """One encoder per Python worker, which keeps its words from task to task."""
    return UnitEncoder(tokenizer_path)


def write_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_path: str | None = None, end_id: int = 0,
                 segment_tokens: int = 1 << 20) -> None:
    """Encode every text, append ``end_id``, and write the ids at the new ``path`` in
    ascending order of the documents' ids.

    A segment ends with the document that fills it to ``segment_tokens`` ids; ``part`` and
    ``segment`` give the order of segments. NULL and empty texts have the end id alone,
    NULL ids come first, and repeated rows are written each. The tokenizer's file must be
    readable on every executor.
    """
    ship_package(docs.sparkSession)
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"],
                                                    "byte_bpe_50k.json")
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        ids, coded, size = [], [], 0

        def segment() -> pa.RecordBatch:
            tokens = [len(c) // 4 for c in coded]
            lists = [ids, tokens, *pack(np.frombuffer(b"".join(coded), "<u4"))]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int64()),
                 pa.array([sum(tokens)], pa.int64()),
                 *(pa.array([x], pa.list_(t)) for x, t in zip(lists, _LISTS.values()))],
                names=["part", "segment", "tokens", *_LISTS])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [t or "" for t in some.column(1).to_pylist()]
                for doc_id, text in zip(some.column(0).to_pylist(), encoder.encode(texts)):
                    ids.append(doc_id)
                    coded.append(text + end)
                    size += len(coded[-1]) // 4
                    if size >= segment_tokens:
                        yield segment()
                        ids, coded, size, number = [], [], 0, number + 1
        if ids:
            yield segment()

    (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(segments, "part int, segment bigint, tokens bigint, doc_ids array<bigint>, "
                           "doc_tokens array<bigint>, chunks array<binary>, "
                           "more array<binary>, ranks array<binary>")
     .write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as 32-bit
    little-endian numbers."""
    files = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["chunks"], row["more"]).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()),
                     pa.array([row["segment"]] * n, pa.int64()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(row["doc_tokens"], pa.int64()), pa.array(crcs, pa.int64())],
                    names=["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32"])

    read = files.select("part", "segment", "doc_ids", "doc_tokens", "chunks", "more").mapInArrow(
        documents, "part int, segment bigint, doc_id bigint, within bigint, n_tokens bigint, "
                   "ids_crc32 bigint")
    # Segments are numbered within parts, so only the parts' totals are summed in one task.
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sums = files.select("part", "segment", "tokens")
    parts = sums.groupBy("part").agg(F.sum("tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(before(Window.orderBy("part"))), F.lit(0))
        .alias("part_start"))
    segments = sums.select("part", "segment", F.coalesce(F.sum("tokens").over(
        before(Window.partitionBy("part").orderBy("segment"))), F.lit(0)).alias("segment_start"))
    starts = segments.join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.col("segment_start")).alias("before"))
    return read.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
