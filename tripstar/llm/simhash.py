"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most shingles have fingerprints
that differ in few bits. Pairs within a small distance are found by
multi-index hashing: the fingerprint is cut into segments, and each segment
has its own lookup table. Two fingerprints within the distance must be close
in at least one segment, so each one looks up the small Hamming ball around
each of its segments and verifies the whole distance of what it finds.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.components import connected_components
from tripstar.llm.tables import stored

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at a time, so that a very long text needs no more memory.
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text's word shingles; 0 without words."""
    words = (text or b"").lower().split()  # on bytes: A-Z only, ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(first), _BLOCK):
        spans = zip(first[at : at + _BLOCK], last[at : at + _BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(first), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the fingerprint ``bits`` of every row's whole text."""

    @F.arrow_udf("bigint")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle) for text in texts], pa.int64())

    return docs.select(id_col, bits(F.col(text_col).cast("binary")).alias("bits"))


def _segments(count: int, max_distance: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment.

    Radii add up to ``max_distance - count + 1``: if every segment differed in
    more bits than its radius, the whole would differ in more than
    ``max_distance``.
    """
    count = min(count, max_distance + 1)
    widths = [BITS // count + (i < BITS % count) for i in range(count)]
    spare = max_distance - count + 1
    radii = [spare // count + (i < spare % count) for i in range(count)]
    return [(sum(widths[:i]), widths[i], radii[i]) for i in range(count)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def close_pairs(prints: DataFrame, max_distance: int, segments: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``bits``) at most
    ``max_distance`` bits apart, each pair once.

    Of two fingerprints that differ within a segment, only the one whose
    lowest differing bit is 0 looks up the other.
    """
    tables, probes = [], []
    for table, (shift, width, radius) in enumerate(_segments(segments, max_distance)):
        within = _signed(((1 << width) - 1) << shift)
        tables.append((table, within))
        for flips in (c for r in range(radius + 1) for c in combinations(range(shift, shift + width), r)):
            flip = sum(1 << b for b in flips)
            probes.append((table, within, _signed(flip), _signed(flip & -flip)))

    def literal(rows: list[tuple], names: str) -> F.Column:
        return F.inline(F.array(*[F.struct(*[F.lit(v).cast("bigint").alias(n) for n, v in zip(names.split(), row)]) for row in rows]))

    entries = prints.select(F.col("bits").alias("b"), literal(tables, "table within"))
    entries = entries.select("b", "table", F.expr("b & within").alias("key"))
    looked_up = prints.select(F.col("bits").alias("a"), literal(probes, "table within flip low")).where("(a & low) = 0")
    looked_up = looked_up.select("a", "table", F.expr("(a & within) ^ flip").alias("key"), F.expr("flip <> 0").alias("flipped"))
    found = looked_up.join(entries, ["table", "key"]).where(f"(flipped OR a < b) AND bit_count(a ^ b) <= {int(max_distance)}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, segments: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, its fingerprint ``bits`` and
    ``component_id``, the smallest id among all rows that links of at most
    ``max_distance`` bits reach from it.

    Equal fingerprints count as one node, so exact copies never pair up with
    each other. A null or blank text has fingerprint 0 and links like any
    other. A row with a null id takes its group's id, or null if no row of the
    group has one. Use 2 segments for more than about a billion distinct
    fingerprints: more lookups each, but far fewer chance matches.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = prints.groupBy("bits").agg(F.min(id_col).alias("low_id"), F.count("*").alias("copies"))
    linked = connected_components(close_pairs(prints.select("bits").distinct(), max_distance, segments)).withColumnRenamed("node", "bits")
    nodes = nodes.join(linked, "bits", "left").where("component IS NOT NULL OR copies > 1")
    nodes = nodes.select("bits", "low_id", F.coalesce("component", "bits").alias("component"))
    lowest = nodes.groupBy("component").agg(F.min("low_id").alias("component_id"))
    return prints.join(nodes.join(lowest, "component").select("bits", "component_id"), "bits", "left").select(
        id_col, "bits", F.coalesce("component_id", id_col).alias("component_id")
    )
