"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and this stream of words is cut
into blocks of equal length. The training order is a row of slots. Slot ``i`` maps to the
``i``-th van der Corput point, and the point falls into one source's share of the
cumulative weights, so every stretch of the order holds all sources in proportion. The
point's rank within the share says which block the slot takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.lineage import written_out
from tickstream.llm.texts import WORD_PATTERN

#: Parts of a source's shuffled stream, and cells of the cumulative weights.
_PARTS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1),
                   epochs: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """One row per source of ``sizes`` (source, size): ``source_no`` in the order of code
    points with NULL last, ``source_size`` and ``target``, in words.

    ``weights`` go round the sources in that order and share ``epochs`` times all words. A
    source gets at most ``most_repeats`` times its size; the rest goes to the others by
    weight. Sources by rising size per weight reach their limit first, and the highest
    level that any prefix of them leaves to the others is the one where none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(order) - 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", number)
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)),
                                           F.col("source_no") % len(weights)).cast("double"))
               .withColumn("most", F.col("source_size") * most_repeats))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    from_here = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * epochs
              - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(from_here))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(everything)
                                          * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def _schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """Slots of the training order: ``slot``, ``source_no``, ``block``, ``pass``, how often the
    source was gone through before, and ``words``, the number of the block's words that the
    slot takes."""
    spark = targets.sparkSession
    size, goal = F.col("source_size"), F.round("target").cast("bigint")
    blocks = F.ceil(size / block_words)
    shares = (targets.where("source_size > 0")
              .select("source_no", "source_size", goal.alias("goal"), blocks.alias("blocks"))
              .withColumn("rest", F.expr("goal % source_size"))
              .withColumn("slots", F.expr("goal div source_size") * F.col("blocks")
                          + F.ceil(F.col("rest") / block_words)))
    running = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    shares = shares.withColumn("end", F.sum("slots").over(running)) \
        .withColumn("begin", F.col("end") - F.col("slots")).where("slots > 0")
    total = shares.agg(F.max("end")).first()[0] or 0
    bits = max(1, (total - 1).bit_length()) if total else 1
    cell = max(1, 2 ** bits // _PARTS)
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("bigint")
    points = (spark.range(2 ** bits).select(F.col("id").alias("slot"), point.alias("point"))
              .where(F.col("point") < total)
              .withColumn("cell", F.expr(f"point div {cell}")))
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.expr(f"begin div {cell}"), F.expr(f"(end - 1) div {cell}"))))
    rank = F.col("point") - F.col("begin")
    block = F.expr("rank % blocks")
    left = lambda whole: F.least(F.lit(block_words), whole - F.col("block") * block_words)
    last_pass = F.expr("rank div blocks = goal div source_size")
    return (points.join(cells, "cell").where("point >= begin and point < end")
            .withColumn("rank", rank).withColumn("block", block)
            .select("slot", "source_no", "block", F.expr("rank div blocks").alias("pass"),
                    F.when(last_pass, left(F.col("rest"))).otherwise(left(size)).alias("words")))


def _streams(sizes: DataFrame) -> DataFrame:
    """``sizes`` (row, id, source_no, size) with ``begin``, the words of the source's
    shuffled stream before the row. The stream is summed up in parts, so that no source is
    ordered in one task."""
    spot = F.xxhash64(F.col("id"), F.lit("shuffle"))
    rows = sizes.where("size > 0").withColumn("spot", spot) \
        .withColumn("part", F.pmod(F.shiftright("spot", 20), F.lit(_PARTS)))
    earlier = Window.partitionBy("source_no").orderBy("part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
             .select("source_no", "part",
                     F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source_no", "part").orderBy("spot", "id", "size", "row") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(parts, ["source_no", "part"])
            .withColumn("begin", F.col("offset") + F.coalesce(F.sum("size").over(within),
                                                              F.lit(0))))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", block_words: int = 1000,
                weights: tuple[int, ...] = (5, 2, 1),
                epochs: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and the mix.

    Sizes, one row per row of ``docs``: ``row``, ``id``, ``source``, ``size`` in words,
    ``source_no``, ``source_size``, ``target``. The mix, in training order by ``slot``:
    ``row`` of the document, ``from_word`` and ``n_words``, the stretch of it to take, and
    ``pass``, 0 or 1.

    A source takes its target to the word, and no word is taken more than twice. NULL and
    empty texts have no words and are never taken; NULL sources form one source; repeated
    rows count each. The shuffle is a hash of the id, so reruns agree.
    """
    counted = written_out(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint").alias("size")))
    targets = written_out(source_targets(counted, weights, epochs))
    sizes = (counted.alias("c").join(targets.alias("t"),
                                     F.col("c.source").eqNullSafe(F.col("t.source")))
             .select("c.*", "source_no", "source_size", "target"))
    block = F.col("block") * block_words
    pieces = (_streams(sizes.select("row", "id", "source_no", "size"))
              .withColumn("block", F.explode(F.sequence(
                  F.expr(f"begin div {block_words}"),
                  F.expr(f"(begin + size - 1) div {block_words}"))))
              .select("row", "source_no", "block", "begin",
                      F.greatest("begin", block).alias("a"),
                      F.least(F.col("begin") + F.col("size"), block + block_words).alias("b")))
    end = F.least("b", block + F.col("words"))
    mix = (_schedule(targets, block_words).join(pieces, ["source_no", "block"])
           .where(end > F.col("a"))
           .select("slot", "row", (F.col("a") - F.col("begin")).alias("from_word"),
                   (end - F.col("a")).alias("n_words"), "pass"))
    return sizes, mix


def taken_words(sizes: DataFrame, mix: DataFrame) -> DataFrame:
    """``sizes`` with ``taken``, the words that the mix takes of each row, repeats counted."""
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "row", "left").fillna(0, ["taken"])


def whole_copies(sizes: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix in whole documents: ``id`` and ``slots``, one for each copy of the document to
    take, none to two. A copy stands where the mix first takes the document in that pass.

    The words taken are rounded to whole documents. Rows of one id are taken equally often.
    """
    first = [F.min(F.when(F.col("pass") == n, F.col("slot"))).alias(f"slot_{n}") for n in (0, 1)]
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"), *first)
    times = F.round(F.expr("sum(taken) / sum(size)")).cast("int")
    return (sizes.where("size > 0").join(taken, "row", "left").groupBy("id")
            .agg(F.coalesce(times, F.lit(0)).alias("times"),
                 F.array(F.min("slot_0"), F.min("slot_1")).alias("slots"))
            .select("id", F.slice("slots", F.lit(1), F.col("times")).alias("slots")))
