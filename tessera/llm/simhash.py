"""Near-duplicate groups by SimHash: fingerprints of word shingles, linked when few bits differ.

Candidate pairs come from a popcount embedding.  The 64 bits are cut into 32 segments of two bits
and each segment is replaced by its number of ones.  The Manhattan distance between two such count
vectors never exceeds the number of differing bits, so it may rule pairs out but never loses one.
If two fingerprints differ in at most three bits, their counts lie at distance one or less on at
least one half of the vector; a grid whose cells are the half vectors therefore finds every pair
by an equality join, with one side also visiting the cells one step below its own.  Each candidate
is then verified on the exact bits.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_text
from tessera.operators.components import connected_components
from tessera.session import cut_lineage

#: Seed of the shingle hashes.
SEED = 42
#: Shingle hashes whose bits are counted at a time.
_HASHES = 1 << 16
#: Largest bit distance that the half-vector grid covers.
MAX_BITS = 3


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(width)] if len(words) >= width else [[b" ".join(words)]]
    shingles = map(b" ".join, zip(*runs, strict=False)) if len(runs) > 1 else iter(runs[0])
    n = max(1, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _HASHES):
        size = min(_HASHES, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), SEED) for _ in range(size)), ">u8", size)
        ones += np.unpackbits(hashes.view("u1").reshape(size, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """One row per row of ``df``: the key and ``bits``, the fingerprint of the whole text.

    ASCII letters are lower-cased and words are runs without ASCII white space.  A text shorter
    than one shingle counts as a single shingle; null, empty and blank texts get fingerprint zero.
    """

    def make():
        return lambda texts: [[fingerprint(t, width) for t in texts]]

    return map_text(df, text, {key: key}, make, "bits bigint")


def _segment_counts(half: Column) -> Column:
    """Ones in each two-bit segment of a 32-bit number, packed in the same places."""
    mask = F.lit(0x55555555)
    return half.bitwiseAND(mask) + F.shiftrightunsigned(half, 1).bitwiseAND(mask)


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes whose fingerprints differ in at most ``max_bits``.

    ``distinct`` has the columns ``bits``, without repeats, and ``node``, an id.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    low, high = F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("bits", 32)
    cells = distinct.select(
        "bits", "node",
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("half"), _segment_counts(half).alias("cell")) for i, half in enumerate((low, high))
        ])),
    )
    # From a cell to those one step below: take one from a segment that has any.
    below = F.expr(
        "transform(filter(sequence(0, 30, 2), i -> (shiftright(cell, i) & 3) > 0), i -> cell - shiftleft(1L, i))"
    )
    home = cells.select("half", "cell", F.col("bits").alias("here"), F.col("node").alias("a"))
    visits = cells.select(
        "half", F.col("bits").alias("there"), F.col("node").alias("b"), F.col("cell").alias("from"),
        F.explode(F.concat(F.array("cell"), below)).alias("cell"),
    )
    close = F.bit_count(F.col("here").bitwiseXOR(F.col("there"))) <= max_bits
    once = (F.col("from") != F.col("cell")) | (F.col("a") < F.col("b"))
    return home.join(visits, ["half", "cell"]).where(close & once).select("a", "b")


def near_duplicate_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``df``: the key, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key in the group.  Equal texts share a fingerprint and so a
    group; all texts without words form one group around fingerprint zero.  A row with a null key
    joins the group of its fingerprint but names no group and links no others; where only null
    keys have a fingerprint, its ``component_id`` is null.
    """
    prints = cut_lineage(fingerprints(df, key, text, width))
    distinct = prints.groupBy("bits").agg(F.min(key).alias("node"))
    roots = connected_components(link_fingerprints(distinct.where("node is not null"), max_bits))
    named = distinct.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        key, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
