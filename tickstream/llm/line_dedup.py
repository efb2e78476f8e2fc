"""Line dedup: removes passages that an earlier document, or an earlier place in the same
one, already has.

Three consecutive lines form a window; windows overlap. Of every window that occurs more
than once, all occurrences but the first are covered, and covered lines that follow each
other form a stretch, which is cut out if it is long enough.
A line ends at a line break and at the end of a sentence. In longer sentences the words
decide: a line also ends after the word with the smallest hash of any 12 in a row. Two
copies of a passage thus have the same lines after 12 words at most, whatever stands before
them, and every 50 words hold three whole lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tickstream.llm.lineage import written_out
from tickstream.session import run_folder
from tickstream.sinks.tables import write_table

# Listed one by one and repeated greedily, characters are matched fastest.
_WORD, _SPACE = r"[^ \t\n\x0B\f\r]", r"[ \t\n\x0B\f\r]"
_GAP = r"[ \t\x0B\f\r]"
#: Words up to one that ends a sentence or stands before a line break, with all white space.
_SENTENCE = rf"{_SPACE}*{_WORD}+(?:(?<![.!?]){_GAP}+{_WORD}+)*+{_SPACE}*"
_SPACED_WORD = rf"{_SPACE}*{_WORD}+{_SPACE}*"
_SENTENCE_END = rf"[.!?\n]{_SPACE}*+\z"
_BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 3
#: Of so many words in a row, the one with the smallest hash ends a line.
REACH = 12
#: A covered stretch of so many words is cut even if it holds no three whole sentences. Of 50
#: words in a row, 12 at most stay uncovered at either side.
LEAST_WORDS = 25


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _least(values: Column, first: Column, step: int, n: int) -> Column:
    """For each of the ``first`` values, the smallest of it and those ``step``, ``2 * step``, ...
    after it, ``n`` in all."""
    return F.transform(F.slice(values, F.lit(1), first), lambda x, i: F.least(
        x, *[F.get(values, i + k * step) for k in range(1, n)]))


def _lines_of_words(words: Column) -> Column:
    """The lines of a sentence of more than ``REACH`` words."""
    # The hash stands above the word's place, so the smallest key also tells the place. The
    # last word ends a line anyway.
    keys = F.transform(words, lambda w, i: F.shiftleft(F.xxhash64(w), 32) + i)
    # The smallest of REACH keys is found from those of three.
    smallest = _with(_with(keys, lambda k: _least(k, F.size(words) - 3, 1, 3)),
                     lambda k: _least(k, F.size(words) - REACH, 3, REACH // 3))
    ends = F.concat(F.array(F.lit(0)), F.transform(
        F.array_distinct(smallest), lambda k: k.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int") + 1),
        F.array(F.size(words)))
    line = lambda e: lambda end, i: F.array_join(
        F.slice(words, F.get(e, i) + 1, end - F.get(e, i)), "")
    return _with(ends, lambda e: F.transform(F.slice(e, F.lit(2), F.size(e)), line(e)))


def split_lines(text: Column) -> Column:
    """The text's lines with their white space; joined, they give the text back, unless it
    is blank."""
    lines = lambda sentence: F.when(F.length(sentence) <= 2 * REACH, F.array(sentence)).otherwise(
        _with(F.regexp_extract_all(sentence, F.lit(_SPACED_WORD), F.lit(0)),
              lambda w: F.when(F.size(w) <= REACH, F.array(sentence)).otherwise(_lines_of_words(w))))
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_SENTENCE), F.lit(0)), lines))


def _window_hashes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per text of ``WINDOW`` lines or more: id, text hash and ``w``, its windows' hashes."""
    # A generator of one row keeps its array from being computed once per use.
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        F.explode(F.array(F.transform(split_lines(F.col(text_col)), lambda x: F.xxhash64(
            F.rtrim(x, F.lit(_BLANKS)))))).alias("l"))
    window = lambda i: F.xxhash64(*[F.get("l", i + k) for k in range(WINDOW)])
    return lines.where(F.size("l") >= WINDOW).select(
        "id", "text_hash",
        F.transform(F.sequence(F.lit(0), F.size("l") - WINDOW), window).alias("w"))


def _windows(hashes: DataFrame) -> DataFrame:
    """One row per window: id, text hash, ``start`` line, ``window`` hash, and whether the
    same text has the window before (``again``)."""
    row = lambda window, start, again: F.struct(
        window.alias("window"), start.alias("start"), again.alias("again"))
    ordered = F.sort_array(F.transform(
        "w", lambda x, i: F.struct(x.alias("window"), i.alias("start"))))
    marked = _with(ordered, lambda o: F.transform(o, lambda x, i: row(
        x.window, x.start, F.get(o, i - 1).window.eqNullSafe(x.window))))
    # Few texts repeat a window, and only those need the order.
    return hashes.select("id", "text_hash", F.inline(
        F.when(F.size(F.array_distinct("w")) < F.size("w"), marked)
        .otherwise(F.transform("w", lambda x, i: row(x, i, F.lit(False))))))


def covered_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per text with repeated windows: id, text hash and ``runs``, the merged stretches of
    covered lines as (first, end) with the end left out."""
    # Splitting is most of the work, and the windows are used twice. They are given up before
    # the texts are moved, so that the disk need not hold both.
    hashes = _window_hashes(docs, id_col, text_col).persist(StorageLevel.DISK_ONLY)
    try:
        return written_out(_covered(hashes))
    finally:
        hashes.unpersist(blocking=True)


def _covered(hashes: DataFrame) -> DataFrame:
    # As a table of known size, few repeated windows are broadcast, and one that a large part
    # of the texts has is split over tasks.
    repeated = write_table(hashes.select("id", F.explode("w").alias("window")).groupBy("window")
                           .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"),
                           run_folder(hashes.sparkSession, "repeated_windows"))
    later = (_windows(hashes).join(repeated, "window")
             .where(F.col("again") | (F.col("id") > F.col("first_id"))))
    starts = later.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("start")).alias("s"))
    opens = F.filter("s", lambda x, i: F.coalesce(x > F.get("s", i - 1) + WINDOW, F.lit(True)))
    ends = F.filter("s", lambda x, i: F.coalesce(F.get("s", i + 1) > x + WINDOW, F.lit(True)))
    return starts.select("id", "text_hash", F.arrays_zip(
        opens.alias("first"), F.transform(ends, lambda x: x + WINDOW).alias("end")).alias("runs"))


def _long_enough(run: Column, lines: Column, least_chars: int) -> Column:
    """Whether a stretch holds ``LEAST_WORDS`` words, or three whole sentences or lines of the
    text with ``least_chars`` characters."""
    count = lambda text, pattern: F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    cut_before = (run.first > 0) & ~F.get(lines, run.first - 1).rlike(_SENTENCE_END)
    cut_after = (run.end < F.size(lines)) & ~F.get(lines, run.end - 1).rlike(_SENTENCE_END)
    whole = lambda text: count(text, _SENTENCE) - cut_before.cast("int") - cut_after.cast("int")
    # Every line has a word, so that most long stretches need no look at their text.
    return (run.end - run.first >= LEAST_WORDS) | _with(
        F.array_join(F.slice(lines, run.first + 1, run.end - run.first), ""), lambda text:
        (count(text, _SPACED_WORD) >= LEAST_WORDS)
        | ((F.length(text) >= least_chars) & (F.coalesce(whole(text), F.lit(0)) >= WINDOW)))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least_chars: int = 40) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, and ``__removed``, the number
    of lines cut.

    The smallest id keeps a passage. Passages of under ``least_chars`` characters stay, and
    so do those of under 25 words that hold no three whole sentences or lines of the text.
    Every row stays: a text that is all repeated becomes empty; NULL texts, empty texts and
    texts of under three lines are unchanged. Rows with a NULL id, and repeated rows of one
    id and text, do not count as later than each other.
    """
    covered = covered_lines(docs, id_col, text_col).select(
        F.col("id").alias("__id"), F.col("text_hash").alias("__hash"),
        F.col("runs").alias("__covered"))
    joined = docs.join(covered, (F.col(id_col) == F.col("__id"))
                       & (F.xxhash64(text_col) == F.col("__hash")), "left")
    lines = F.when(F.col("__covered").isNotNull(), split_lines(F.col(text_col)))
    split = joined.withColumn("__lines", F.explode(F.array(lines))).withColumn(
        "__runs", F.explode(F.array(F.filter(
            "__covered", lambda r: _long_enough(r, F.col("__lines"), least_chars)))))
    # Between two runs, and before the first and after the last, lines are kept.
    kept_from = F.concat(F.array(F.lit(0)), F.col("__runs.end"))
    kept_to = F.concat(F.col("__runs.first"), F.array(F.size("__lines")))
    kept = F.transform(F.arrays_zip(kept_from.alias("a"), kept_to.alias("b")),
                       lambda r: F.array_join(F.slice("__lines", r.a + 1, r.b - r.a), ""))
    removed = F.aggregate("__runs", F.lit(0), lambda n, r: n + r.end - r.first)
    text = F.when(F.col("__runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, ""))
    return split.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns],
                        F.coalesce(removed, F.lit(0)).alias("__removed"))
