"""Near-duplicates by SimHash, compared in bit slices.

A document's fingerprint holds, for each of 64 bits, what most of its shingles'
hashes have there; similar documents differ in few bits. Fingerprints within the
radius must agree in some choice of blocks of bits, so only those that share
such a choice are compared: 64 at a time, one machine word for each bit
position, with distances kept in bitwise counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm.common import read, release, stored, text_slices, unused
from churnmart.llm.components import components

SHINGLE, RADIUS = 3, 2
SEED = 42
BLOCKS = 5  # of 64 bits; two changed bits leave at least three blocks alone
LANES = np.uint64(64)
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
PAIRED = 64  # groups up to this size are compared pair by block at once


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, each counted as often as it occurs."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends[shingle - 1 :].tolist(), strict=False) if len(words) >= shingle else [(0, len(line))]
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) for each row."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, fingerprint long")


def _masks(radius: int) -> list[int]:
    """The bits of every choice of blocks that ``radius`` changed bits can leave alone."""
    blocks = max(BLOCKS, radius + 1)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [sum(kept) for kept in combinations(bits, blocks - radius)]


def planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: word [p, k] holds bit p of the 64 fingerprints from 64 k on."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.reshape(-1, 64, 64).transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8").reshape(64, -1).astype(np.uint64)


def near(sliced: np.ndarray, prints: np.ndarray, blocks: np.ndarray, lanes: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint and block of 64, the lanes that differ in at most ``radius`` bits.

    ``lanes`` says which lanes are asked for. Each differing bit is added to the
    lanes' counters by carries, for all lanes of a block at once. Blocks in which
    all lanes are beyond the radius are left out from then on.
    """
    result = np.zeros(len(prints), np.uint64)
    alive = np.arange(len(prints))
    digits = [np.zeros(len(prints), np.uint64) for _ in range((radius + 1).bit_length())]
    open_lanes = lanes.copy()
    for bit in range(64):
        own = np.where((prints[alive] >> np.uint64(bit)) & np.uint64(1), FULL, np.uint64(0))
        carry = sliced[bit][blocks[alive]] ^ own
        for digit in digits:
            carry, digit[:] = digit & carry, digit ^ carry
        beyond = FULL  # lanes whose count is exactly radius + 1, where it stays out of the open lanes for good
        for k, digit in enumerate(digits):
            beyond = beyond & (digit if (radius + 1) >> k & 1 else ~digit)
        open_lanes &= ~beyond
        if bit % 8 == 7:
            keep = open_lanes != 0
            alive, open_lanes, digits = alive[keep], open_lanes[keep], [d[keep] for d in digits]
    result[alive] = open_lanes
    return result


def _lanes(lowest: np.ndarray, beyond: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The lanes of a block whose positions are in [lowest, beyond)."""
    low = np.clip(lowest - block * 64, 0, 64).astype(np.uint64)
    high = np.clip(beyond - block * 64, 0, 64).astype(np.uint64)
    below = lambda n: np.where(n == LANES, FULL, (np.uint64(1) << (n % LANES)) - np.uint64(1))
    return below(high) & ~below(low)


def links(prints: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of near fingerprints that connect all near ones within each group; ``group`` is sorted."""
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(group)))
    sliced, found = planes(prints), [np.zeros((0, 2), np.uint64)]
    small = (size > 1) & (size <= PAIRED)
    at = np.flatnonzero(np.repeat(small, size))
    end = np.repeat(first + size, size)[at]
    for ahead in (0, 1):  # a small group reaches into two blocks at most
        block = at // 64 + ahead
        ok = block * 64 < end
        hits = near(sliced, prints[at[ok]], block[ok], _lanes(at[ok] + 1, end[ok], block[ok]), radius)
        some = np.flatnonzero(hits)
        for lane in range(64):
            on = some[(hits[some] >> np.uint64(lane)) & np.uint64(1) == 1]
            found.append(np.stack([prints[at[ok][on]], prints[block[ok][on] * 64 + lane]], axis=1))
    for start, length in zip(first[size > PAIRED], size[size > PAIRED], strict=True):
        found.append(_spread(sliced, prints, int(start), int(start + length), radius))
    return np.concatenate(found)


def _spread(sliced: np.ndarray, prints: np.ndarray, start: int, end: int, radius: int) -> np.ndarray:
    """Links that reach each fingerprint of a large group once: fewer links than fingerprints."""
    blocks = np.arange(start // 64, -(-end // 64))
    unseen = _lanes(np.full(len(blocks), start), np.full(len(blocks), end), blocks)
    found, queue = [], []
    for root in range(start, end):
        if not unseen[root // 64 - blocks[0]] >> np.uint64(root % 64) & np.uint64(1):
            continue
        queue.append(root)
        unseen[root // 64 - blocks[0]] &= ~(np.uint64(1) << np.uint64(root % 64))
        while queue:
            one = queue.pop()
            rest = np.flatnonzero(unseen)
            hits = near(sliced, np.full(len(rest), prints[one]), blocks[rest], unseen[rest], radius)
            unseen[rest] &= ~hits
            for k in np.flatnonzero(hits):
                bits = np.flatnonzero(np.unpackbits(hits[k : k + 1].astype("<u8").view(np.uint8), bitorder="little"))
                new = blocks[rest[k]] * 64 + bits
                queue += new.tolist()
                found.append(np.stack([np.full(len(new), prints[one]), prints[new]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 2), np.uint64)


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within the radius of each other.

    Fingerprints of one group share three fifths of their bits, so the rest
    bounds a group's size however many documents there are.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("kept")) for i, m in enumerate(_masks(radius))])
    dealt = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.choice", "key.kept")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, [batch.column(i).to_numpy().astype(np.int64) for i in range(3)]], axis=1)
            group = np.cumsum(np.any(np.diff(rows[1:], axis=1, prepend=rows[1:, :1]) != 0, axis=0))
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            yield pack(rows[0, :whole], group[:whole])
            rest = rows[:, whole:]
        yield pack(rest[0], np.zeros(rest.shape[1]))

    def pack(prints: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
        a, b = np.unique(links(prints.view(np.uint64), group, radius), axis=0).T.astype(np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.repartition("choice", "kept").sortWithinPartitions("choice", "kept").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for each row.

    Only A-Z are lower-cased; words end at ASCII white space. A text of fewer
    words than a shingle is one shingle; null and empty texts have fingerprint
    zero and are linked like others. ``component_id`` is the smallest ``doc_id``
    that can be reached over links; rows that repeat an id stay, and a null id is
    never the smallest unless a component has no other.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    release(docs.sparkSession)
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    roots = stored(components(near_links(distinct, radius)), "fingerprint-roots")
    member = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = member.groupBy("root").agg(F.min("smallest").alias("component_id"))
    of = stored(member.join(lowest, "root").select(F.col("fingerprint").alias("of"), "component_id"), "fingerprint-components")
    return prints.join(of, F.col("fingerprint") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row, with all its columns, of each component: that with the smallest id, then text hash."""
    ids = docs.select("text", F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"))
    kept = near_duplicates(ids, shingle, radius).where("doc_id = component_id").select("doc_id.*").distinct()
    of, hashed = unused(docs, "of", "hashed")
    kept = kept.select(F.col("doc_id").alias(of), F.col("hash").alias(hashed))
    same = F.col("doc_id").eqNullSafe(F.col(of)) & (F.xxhash64("text") == F.col(hashed))
    return docs.join(kept, same).dropDuplicates([of, hashed]).select(*docs.columns)


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read(spark, folder, "documents"))
