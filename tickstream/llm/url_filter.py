"""URL filter: rules on hosts and paths, held in cascades of Bloom filters.

The first level of a cascade encodes the listed keys. The second encodes those keys of the
corpus that the first wrongly accepts, the third the listed keys that the second wrongly
accepts, and so on until none is left. For every key of the corpus, the answer is then
exact, and judging a URL needs no join.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.lineage import written_out

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path; both empty without ``://`` or for NULL."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")),
            F.coalesce(path, F.lit("")))


class _Level:
    """One Bloom filter, whose bits become a constant of the expressions that ask it."""

    def __init__(self, number: int, keys: DataFrame, n: int, error: float):
        # Levels hash differently: two keys that one confuses, the next tells apart.
        self.number = number
        self.hashes = max(1, round(-math.log2(error)))
        self.bits = 64 * max(1, math.ceil(n * self.hashes / math.log(2) / 64))
        spots = keys.select(F.explode(F.transform(self._seeds(), self._spot(F.col("key"))))
                            .alias("spot"))
        words = dict(spots.groupBy(F.expr("spot div 64").alias("word"))
                     .agg(F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))"))).collect())
        self.words = json.dumps([words.get(i, 0) for i in range(self.bits // 64)])

    def _seeds(self) -> Column:
        return F.array(*[F.lit(1000 * self.number + k) for k in range(self.hashes)])

    def _spot(self, key: Column):
        return lambda seed: F.pmod(F.xxhash64(key, seed), F.lit(self.bits))

    def accepts(self, key: Column) -> Column:
        words, spot = F.from_json(F.lit(self.words), "array<bigint>"), self._spot(key)
        return F.forall(self._seeds(), lambda seed: F.getbit(
            F.get(words, F.shiftright(spot(seed), 6).cast("int")),
            (spot(seed) % 64).cast("int")) == 1)


class BloomCascade:
    """Exact membership of a list, for all keys of a corpus.

    ``listed`` and ``corpus`` have a column ``key``; the corpus's keys may repeat. The
    filters' size follows the listed keys, about 2 bytes each, not the corpus.
    """

    def __init__(self, listed: DataFrame, corpus: DataFrame):
        self.levels: list[_Level] = []
        listed = written_out(listed.select("key").distinct())
        n = listed.count()
        if not n:
            return
        many = corpus.agg(F.approx_count_distinct("key")).first()[0]
        error = min(0.5, n / max(1, many) / math.sqrt(2))
        inside, outside = listed, corpus.select("key")
        while n:
            level = _Level(len(self.levels), inside, n, error)
            self.levels.append(level)
            wrong = outside.where(level.accepts(F.col("key"))).distinct()
            if len(self.levels) == 1:
                wrong = wrong.join(listed, "key", "left_anti")
            # The keys wrongly accepted are listed next, against those just encoded.
            inside, outside = written_out(wrong), inside
            n, error = inside.count(), 0.5

    def has(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.accepts(key) & ~answer
        return answer


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Id, ``host``, ``path``, the longest fitting ``rule`` (NULL if none) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits
    its host and all subdomains where the URL's path starts with the rule's. A URL without
    a rule is not listed, and allowed. NULL and malformed URLs have an empty host and fit
    no rule; repeated rows are judged each.
    """
    # What distinguishes the rules' keys in form: a few small numbers, not the keys.
    form = rules.select(F.size(F.split("host", r"\.")).alias("labels"),
                        F.length("path").alias("chars")) \
        .agg(F.collect_set("labels").alias("labels"), F.collect_set("chars").alias("chars")).first()
    host, path = host_and_path(F.col(url_col))
    parts = F.split("host", r"\.")
    keys = [F.when((F.size(parts) >= labels) & (F.length("path") >= chars), F.concat(
        F.substring_index("host", ".", -labels), F.left("path", F.lit(chars))))
        for labels in sorted(form.labels) for chars in sorted(form.chars)]
    candidates = F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>")
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    keyed = urls.select("*", F.explode(F.array(candidates)).alias("keys"))
    corpus = keyed.select(F.explode("keys").alias("key"))
    listed = {v: BloomCascade(rules.where(F.col("verdict") == v)
                              .select(F.concat("host", "path").alias("key")), corpus)
              for v in ("allow", "block")}

    found = F.transform("keys", lambda k: F.struct(
        F.length(k).alias("length"), k.alias("rule"),
        F.when(listed["block"].has(k), "block").when(listed["allow"].has(k), "allow")
        .alias("verdict")))
    best = F.array_max(F.filter(found, lambda x: x.verdict.isNotNull()))
    return (keyed.select(id_col, "host", "path", F.explode(F.array(best)).alias("best"))
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
