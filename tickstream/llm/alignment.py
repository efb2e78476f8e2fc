"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers encode a whole text. Wherever tokens of both that begin with a space start at
the same byte, the text is cut, and each window between two cuts, mostly a word, is aligned on
its own: its tokens are grouped at the bytes where both tokenizers end one. A window is known
by its token ids, and of a batch of texts each distinct window is aligned once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tickstream.llm.byte_bpe import default_ranks_path, load_encoding
from tickstream.session import run_folder, ship_package

_SPACE = "▁"  # how the second vocabulary writes a space
_BATCH_BYTES = 1 << 20


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after the other."""
    return values[np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())]


def _joined(values: pa.Array, ends: np.ndarray, mark: str) -> pa.Array:
    """Texts joined in runs that end before ``ends``."""
    return pc.binary_join(pa.ListArray.from_arrays(
        pa.array(np.append(0, ends), pa.int32()), values), mark)


class _Tokens:
    """What the tokens of a vocabulary stand for, by id."""

    def __init__(self, texts: list[bytes]):
        self.texts = pa.array(texts, pa.binary())
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.spaced = np.array([t[:1] == b" " for t in texts])
        self.names = pa.array([str(i) for i in range(len(texts))])

    def give_back(self, ids: np.ndarray, counts: np.ndarray, texts: list[bytes]) -> list[bool]:
        """Whether each text is what its tokens stand for."""
        # The values of a new array lie next to each other in its last buffer.
        whole = self.texts.take(pa.array(ids)).buffers()[2].to_pybytes()
        ends = np.append(0, self.sizes[ids].cumsum())[np.append(0, counts.cumsum())].tolist()
        return [whole[i:j] == t for (i, j), t in zip(pairwise(ends), texts)]


class TokenPair:
    """Two tokenizers: ``ranks_path`` is a file of byte-level BPE ranks, ``piece_path`` a
    ``sentencepiece`` model that puts a space before every text."""

    def __init__(self, ranks_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self.first, self.second = load_encoding(ranks_path), SentencePieceProcessor(piece_path)
        pieces = self.second.id_to_piece(list(range(self.second.get_piece_size())))
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("the second vocabulary has pieces that go on after a word's end")
        self.tokens = [
            _Tokens([self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]),
            _Tokens([bytes([int(p[3:5], 16)]) if self.second.is_byte(i)
                     else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)])]

    def _by_first(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [self.first.encode_ordinary(t) for t in texts]
        return (np.fromiter(chain.from_iterable(coded), np.int32),
                np.array([len(c) for c in coded]))

    def _by_second(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # No token goes on where a space follows another character, so texts are cut there and
        # each distinct word is encoded once. The model adds the space again.
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if not any(c in t for t in texts))
        cut = pc.split_pattern(pc.replace_substring_regex(
            pa.array(texts, pa.string()), "([^ ]) ", rf"\1{mark}"), mark)
        words = cut.flatten().dictionary_encode()
        coded = self.second.encode(words.dictionary.to_pylist(), num_threads=1)
        # It adds none to an empty word.
        coded = [c or [self.second.piece_to_id(_SPACE)] for c in coded]
        sizes, at = np.array([len(c) for c in coded]), words.indices.to_numpy()
        ids = _runs(np.fromiter(chain.from_iterable(coded), np.int32),
                    (sizes.cumsum() - sizes)[at], sizes[at])
        return ids, np.diff(np.append(0, sizes[at].cumsum())[cut.offsets.to_numpy()])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """By each tokenizer, the ids of all texts and how many each text has. Texts that are
        empty or that one of them does not give back byte for byte have none."""
        spaced = [" " + t for t in texts]
        sides = [self._by_first(spaced), self._by_second(texts)]
        whole, good = [t.encode() for t in spaced], np.array([bool(t) for t in texts])
        for tokens, side in zip(self.tokens, sides):
            good &= tokens.give_back(*side, whole)
        return [(ids[np.repeat(good, n)], n * good) for ids, n in sides]

    def _shared(self, ids: list[np.ndarray], spaced: bool) -> list[np.ndarray]:
        """Per tokenizer, the tokens that start where one of the other's does, all or those
        that begin with a space, and the end."""
        sizes = [t.sizes[i] for t, i in zip(self.tokens, ids)]
        at = [np.flatnonzero(t.spaced[i]) if spaced else np.arange(len(i))
              for t, i in zip(self.tokens, ids)]
        starts = [(s.cumsum() - s)[k] for s, k in zip(sizes, at)]
        found = np.zeros((2, int(sizes[0].sum())), bool)
        found[0, starts[0]] = found[1, starts[1]] = True
        shared = found.all(0)
        return [np.append(k[shared[s]], len(i)) for k, s, i in zip(at, starts, ids)]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Per text: tokens of the first and the second tokenizer, groups and links."""
        (first, n_first), (second, n_second) = self.encode(texts)
        ids = [first, second]
        # Every text begins with a space, so no window spans two texts.
        cuts = self._shared(ids, True)
        keys = [pa.Array.from_buffers(
            pa.binary(), len(c) - 1, [None, pa.py_buffer((4 * c).astype(np.int32)), pa.py_buffer(i)])
            .dictionary_encode() for c, i in zip(cuts, ids)]
        pairs = pa.array(keys[0].indices.to_numpy().astype(np.int64) * len(second)
                         + keys[1].indices.to_numpy()).dictionary_encode()
        # Windows of the same ids are aligned once, where one of them stands.
        window, example = pairs.indices.to_numpy(), np.empty(len(pairs.dictionary), np.int64)
        example[window] = np.arange(len(window))
        groups, links, ends = self._align(
            [_runs(i, c[example], np.diff(c)[example]) for c, i in zip(cuts, ids)],
            np.diff(cuts[0])[example].cumsum())
        sizes = np.diff(ends, prepend=0)
        text_ends = np.searchsorted(cuts[0], n_first.cumsum())
        link_ends = np.append(0, sizes[window].cumsum())[np.append(0, text_ends)]
        return [pa.array(n_first, pa.int64()), pa.array(n_second, pa.int64()),
                _joined(groups.take(pairs.indices), text_ends, ";"),
                pa.ListArray.from_arrays(pa.array(link_ends, pa.int32()),
                                         _runs(links, (ends - sizes)[window], sizes[window]))]

    def _align(self, ids: list[np.ndarray], window_ends: np.ndarray
               ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Each window's groups as text; all links, per group the first tokenizer's last id
        times 2 ** 32 plus the second's; and where each window's links end."""
        ends = [starts[1:] for starts in self._shared(ids, False)]
        sides = [_joined(t.names.take(pa.array(i)), e, ",")
                 for t, i, e in zip(self.tokens, ids, ends)]
        upto = np.searchsorted(ends[0], window_ends) + 1
        groups = _joined(pc.binary_join_element_wise(*sides, "|"), upto, ";")
        return groups, (ids[0][ends[0] - 1].astype(np.int64) << 32) + ids[1][ends[1] - 1], upto


@cache
def _token_pair(ranks_path: str, piece_path: str) -> TokenPair:
    """One for each Python worker, as loading takes a while."""
    return TokenPair(ranks_path, piece_path)


def align_texts(docs: DataFrame, keep: list[str], text_col: str = "text",
                ranks_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """The ``keep`` columns with ``__n_a`` and ``__n_b``, the text's tokens by each tokenizer,
    ``__groups`` and ``__links``.

    A space stands before every text. ``__groups`` lists the smallest groups of tokens that
    cover the same bytes, as in ``a1,a2|b1;a3|b2,b3``. ``__links`` has, for each group, its
    last token by both: the first's id times 2 ** 32 plus the second's. Texts that are NULL or
    empty, and those that a tokenizer does not give back byte for byte, have no tokens. Both
    files must be readable on every executor.
    """
    paths = (ranks_path or default_ranks_path(),
             piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ship_package(docs.sparkSession)
    picked = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    schema = StructType([*picked.schema[:-1], StructField("__n_a", LongType()),
                         StructField("__n_b", LongType()), StructField("__groups", StringType()),
                         StructField("__links", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(*paths)
        for batch in batches:
            # Texts are few where they are long.
            size = pc.binary_length(batch.column(len(keep))).to_numpy().cumsum() // _BATCH_BYTES
            for i, j in pairwise([0, *(np.flatnonzero(np.diff(size)) + 1), batch.num_rows]):
                some = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:len(keep)], *pair.align(some.column(len(keep)).to_pylist())],
                    names=schema.names)

    return picked.mapInArrow(run, schema)


def rate_links(aligned: DataFrame, links_col: str = "__links", most: int = 1_000_000) -> DataFrame:
    """``aligned`` with ``__count_sum`` and ``__n_best``: how often the row's links occur in the
    whole table, summed, and how many of them no link of the same second token outdoes.

    Rows without links have zeros. Pairs of ids that make up a ``most``-th of all links or
    more, of which there are ``most`` at the most, are sent to every task; only links of rarer
    pairs are shuffled.
    """
    spark = aligned.sparkSession
    path = run_folder(spark, "alignment")
    aligned.withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    links = rows.select("__row", F.explode(links_col).alias("pair"))
    counts = links.groupBy("pair").agg(F.count("*").alias("n"))
    second = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    counts.withColumn("best", (F.col("n") == F.max("n").over(second)).cast("long")) \
        .write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    pairs, total = counts.agg(F.count("*"), F.sum("n")).first()

    sums = [F.sum("n").alias("n"), F.sum("best").alias("best")]
    common = F.lit(True) if pairs <= most else F.col("n") >= total / most
    sent = F.broadcast(counts.where(common))
    rated = links.join(sent, "pair").groupBy("__row").agg(*sums)
    if pairs > most:
        rare = links.join(sent, "pair", "left_anti").join(counts.where(~common), "pair")
        rated = rated.union(rare.groupBy("__row").agg(*sums)).groupBy("__row").agg(*sums)
    return (rows.join(rated, "__row", "left")
            .select(*[F.col(f"`{c}`") for c in aligned.columns],
                    F.coalesce("n", F.lit(0)).alias("__count_sum"),
                    F.coalesce("best", F.lit(0)).alias("__n_best")))
