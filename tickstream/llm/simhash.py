"""SimHash near-dedup: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are split into blocks. Two that differ in at most three bits have at least
half of six blocks in common, so every choice of three blocks makes a key, and only
fingerprints that share a key are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.buckets import paired_blocks, spanning_links
from tickstream.llm.components import connected_components
from tickstream.llm.lineage import written_out
from tickstream.llm.texts import map_texts

_SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """Bits set in more than half of the XXH64 hashes of all ``shingle``-word shingles, as
    a signed 64-bit number. A-Z count as a-z; a text of fewer words is one shingle, and one
    without words has fingerprint zero."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    digest = xxhash.xxh64_digest  # big-endian bytes
    hashes = b"".join([digest(joined[a:b], _SEED)
                       for a, b in zip(starts[:len(words) - k + 1].tolist(),
                                       ends[k - 1:].tolist())])
    n = len(hashes) // 8
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # bounds the memory that very long texts take
        part = np.frombuffer(hashes, np.uint8, min(1 << 19, len(hashes) - 8 * at), 8 * at)
        votes += np.unpackbits(part).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def _block_keys(most_bits: int) -> list[int]:
    """Masks of the bits that make a key: three more blocks than bits may differ, and every
    choice of three."""
    blocks = most_bits + 3
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(sum(c)) for c in combinations(masks, 3)]


def _links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) between ids of ``prints`` (id, print) that join the same groups as all
    pairs within ``most_bits`` bits would."""
    keys = F.array(*[F.struct(F.lit(i).alias("key_no"), F.col("print").bitwiseAND(F.lit(m))
                              .alias("key")) for i, m in enumerate(_block_keys(most_bits))])
    cells = paired_blocks(prints.select("id", "print", F.inline(keys)), ["key_no", "key"], "print")

    def compare(cell: pa.Table) -> pa.Table:
        ids = cell.column("id").to_numpy()
        prints = cell.column("print").to_numpy().view(np.uint64)
        pairs = spanning_links(len(ids), lambda i, others: np.bitwise_count(
            prints[i] ^ prints[others]) <= most_bits)
        return pa.table({"a": pa.array(ids[pairs[:, 0]]), "b": pa.array(ids[pairs[:, 1]])})

    return (cells.select("id", "print", "key_no", "key", "block_a", "block_b")
            .groupBy("key_no", "key", "block_a", "block_b")
            .applyInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links of ``most_bits`` bits or fewer.

    NULL, empty and blank texts have fingerprint zero and link like any other. Ids are
    whole numbers; a row with a NULL id gets the component of its fingerprint, which is
    NULL if no row with an id belongs to it. Repeated rows get equal results.
    """
    prints = written_out(map_texts(docs, [id_col], text_col, {"print": "bigint"},
                       lambda: lambda text: (fingerprint(text, shingle),)))
    # Equal fingerprints are one group at once, however many texts share them.
    groups = written_out(prints.groupBy("print").agg(F.min(id_col).cast("bigint").alias("id"))
                         .where("id is not null"))
    components = connected_components(_links(groups, most_bits))
    known = written_out(groups.join(components, "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id")))
    return (prints.join(known, "print", "left")
            .select(id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))
