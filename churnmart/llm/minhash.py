"""Near-duplicates by the share of word shingles that two documents have in common.

A document's signature holds, for each of 64 orders of all shingles, its first
shingle. Two documents agree in about as many coordinates as their sets overlap.
Documents are posted under their signature's rarest coordinate values only: those
that agree in enough coordinates must meet there, while passages that many
documents share stay out of the lists. Full sets confirm every link.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm.common import read, stored, text_slices
from churnmart.llm.components import components
from churnmart.llm.words import mix, of_texts, windows
from churnmart.operators.dedup import hot_keys, left_lookup

SHINGLE, PERCENT = 3, 85
# Of 64 coordinates, documents of 85 % similarity agree in 40 but for 2 pairs in a million.
COORDINATES, AGREE = 64, 40
POSTED = COORDINATES - AGREE + 1
# Entries of the table of how common coordinate values are, the same for any corpus.
SLOTS = 1 << 18
# Members of a posting list, and shingles of its members, that one task compares with as many others.
BLOCK, BLOCK_SHINGLES = 4_096, 1 << 21
# Pairs whose signatures a task compares at once.
PAIRS = 1 << 18

_ORDERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) + np.uint64(977)) | np.uint64(1)


def shingle_sets(texts: list[bytes | None], shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The codes of each text's distinct shingles, and for each text and the end the position of its first.

    A text with fewer words than a shingle has one, of all its words.
    """
    words, first = of_texts([(t or b"").lower() for t in texts])
    size = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), size)
    codes, owners = [], []
    for width in range(1, shingle + 1):
        code = windows(words.codes, width, 40 + width)
        start = np.arange(len(code))
        own = owner[: len(code)]
        whole = (size[own] >= shingle) & (start + width <= first[own + 1]) if width == shingle else (size[own] == width) & (start == first[own])
        codes.append(mix(code[whole]))
        owners.append(own[whole])
    code, own = np.concatenate(codes), np.concatenate(owners)
    order = np.lexsort((code, own))
    code, own = code[order], own[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (own[1:] != own[:-1])
    return code[new], np.searchsorted(own[new], np.arange(len(texts) + 1))


def _names(codes: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """A 128-bit name for each set, the same for equal sets; none for an empty one."""
    sums = [np.append(np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(seed)))) for seed in (1, 2)]
    both = np.stack([s[first[1:]] - s[first[:-1]] for s in sums], axis=1).tobytes()
    return [both[16 * i : 16 * i + 16] if first[i + 1] > first[i] else None for i in range(len(first) - 1)]


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def signatures(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, the size ``n`` and name ``node`` of each row's set of shingles, and its ``signature``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            codes, first = shingle_sets(texts, shingle)
            size = np.diff(first)
            filled = size > 0
            lowest = np.zeros((filled.sum(), COORDINATES), np.uint32)
            for i, order in enumerate(_ORDERS if filled.any() else []):
                lowest[:, i] = np.minimum.reduceat((codes * order) >> np.uint64(32), first[:-1][filled])
            ends = np.concatenate(([0], np.cumsum(filled * COORDINATES)))
            columns = [part.column("doc_id"), pa.array(size), pa.array(_names(codes, first), pa.binary()), _lists(lowest.ravel().view(np.int32), ends)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "node", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n long, node binary, signature array<int>")


def postings(sets: DataFrame) -> DataFrame:
    """``token``, ``place``, ``node`` and ``n``: each set under the rarest values of its signature, the rarest first.

    How common a value is comes from exact counts, kept in a table of fixed
    size. Values that share an entry there only change the order, which is the
    same for all sets.
    """
    token = lambda at, value: F.shiftleft(at.cast("long"), 32) + F.pmod(value.cast("long"), F.lit(1 << 32))
    values = sets.select(F.posexplode("signature").alias("at", "value")).select(token(F.col("at"), F.col("value")).alias("token"))
    common = values.groupBy("token").count().where("count >= 8")
    table = np.zeros(SLOTS, np.int64)
    for slot, level in common.groupBy(F.col("token") % SLOTS).agg(F.max(F.log2("count").cast("int"))).collect():  # at most SLOTS rows
        table[slot] = level
    levels = table.astype(np.uint8).tobytes()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = np.frombuffer(levels, np.uint8)
        for batch in batches:
            values = batch.column("signature").flatten().to_numpy().view(np.uint32).reshape(-1, COORDINATES)
            tokens = (np.arange(COORDINATES, dtype=np.int64) << 32) + values
            rank = (level[tokens % SLOTS].astype(np.int64) << 38) + (values.astype(np.int64) << 6) + np.arange(COORDINATES)
            chosen = np.take_along_axis(tokens, np.argsort(rank, axis=1)[:, :POSTED], axis=1)
            rows = pa.array(np.repeat(np.arange(len(values)), POSTED))
            columns = [pa.array(chosen.ravel()), pa.array(np.tile(np.arange(POSTED, dtype=np.int32), len(values))), batch.column("node").take(rows), batch.column("n").take(rows)]
            yield pa.RecordBatch.from_arrays(columns, ["token", "place", "node", "n"])

    return sets.select("signature", "node", "n").mapInArrow(post, "token long, place int, node binary, n long")


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that agree in enough coordinates, with their number."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    same = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + x)
    return pairs.select("a", "b", same.alias("agree")).where(F.col("agree") >= AGREE)


def _full_sets(nodes: DataFrame, docs: DataFrame, sets: DataFrame, shingle: int) -> DataFrame:
    """``node`` and ``codes``, all shingles of each set in ``nodes``.

    Only documents that stand for such a set are read again. A bit for the
    checksum of each such id tells tasks which those are; a collision only has one read in vain.
    """
    asked = stored(nodes.distinct(), "asked-sets")
    ids = asked.join(sets, "node").select(F.crc32(F.coalesce(F.col("id").cast("string"), F.lit("")).cast("binary")).alias("sum"))
    table = np.zeros(1 << 18, "<i8")
    for word, bits in ids.groupBy(F.expr("(sum div 64) % 262144")).agg(F.expr("bit_or(shiftleft(1L, int(sum % 64)))")).collect():
        table[word] = bits
    flags = table.tobytes()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(("" if i is None else str(i)).encode()) % (1 << 24) for i in batch.column("doc_id").to_pylist()]
            for _, texts in text_slices([batch.filter(pa.array([bool(flags[s >> 3] >> (s & 7) & 1) for s in sums], pa.bool_()))]):
                codes, first = shingle_sets(texts, shingle)
                yield pa.RecordBatch.from_arrays([pa.array(_names(codes, first), pa.binary()), _lists(codes.view(np.int64), first)], ["node", "codes"])

    full = docs.select("doc_id", "text").mapInArrow(gather, "node binary, codes array<long>").join(asked, "node", "left_semi")
    return stored(full.dropDuplicates(["node"]), "full-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, percent: int, shingle: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    full = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, sets, shingle)
    for side in ("a", "b"):
        pairs = pairs.join(full.select(F.col("node").alias(side), F.col("codes").alias(f"codes_{side}")), side)
    both = F.size(F.array_intersect("codes_a", "codes_b"))
    return pairs.where(100 * both >= percent * (F.size("codes_a") + F.size("codes_b") - both)).select("a", "b")


def _whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by ``keys``, cut only between groups of equal keys, and the number of each row's group."""
    rest: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
        return rows, np.cumsum(np.append(False, _changes(rows, keys)))

    for batch in batches:
        if not len(batch):
            continue
        last = np.flatnonzero(_changes(batch, keys))
        if rest and any(rest[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield joined()
            rest = []
        if len(last):
            rest.append(batch.slice(0, int(last[-1]) + 1))
            yield joined()
            rest = []
        rest.append(batch.slice(int(last[-1]) + 1 if len(last) else 0))
    if rest:
        yield joined()


def _changes(rows: pa.RecordBatch, keys: tuple[str, ...]) -> np.ndarray:
    """For each row but the first, whether its keys differ from those of the row before."""
    differ = [pc.not_equal(rows.column(k).slice(1), rows.column(k).slice(0, len(rows) - 1)).to_numpy(zero_copy_only=False) for k in keys]
    return np.logical_or.reduce(differ)


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after each ``a`` was joined with its ``b``: the smallest position in the same family."""
    while (apart := label[a] != label[b]).any():
        x, y = label[a][apart], label[b][apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label


def _families(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sets that may have links which are still missing: ``family``, ``cell``, ``node``, ``root`` and ``apart``.

    Two sets of one posting list that are not joined yet, but agree in enough
    coordinates, get into one family. One of the two has another root than the
    list's typical set, so only such sets are compared with the whole list. Long
    lists are cut on both sides, so that a task holds one block of each. A
    family is named after its first set, so most lists of one group of copies
    give the same family. Coordinates are compared by their last eight
    bits, which at most lets a few more sets through.
    """
    apart = F.col("root") != F.col("of")
    blocks = lambda count, shingles: 1 + F.greatest(F.floor(count / BLOCK), F.floor(shingles / BLOCK_SHINGLES))
    mixed = members.groupBy("token").agg(
        blocks(F.count(F.lit(1)), F.sum("n")).alias("blocks"),
        blocks(F.sum(apart.cast("int")), F.sum(F.when(apart, F.col("n")).otherwise(0))).alias("apart_blocks"),
        F.max(apart).alias("mixed"),
    )
    short = F.transform("signature", lambda x: (F.pmod(x, F.lit(256)) - 128).cast("tinyint"))
    rows = members.join(mixed.where("mixed"), "token").join(sets.select("node", short.alias("codes")), "node")
    rows = rows.select("token", "node", "n", F.xxhash64("root").alias("root"), apart.alias("apart"), "blocks", "apart_blocks", "codes")
    own = lambda number: F.pmod(F.xxhash64("node"), F.col(number))
    every = lambda number: F.explode(F.expr(f"sequence(0L, {number} - 1)"))
    held = rows.withColumn("block", own("blocks")).withColumn("apart_block", every("apart_blocks")).withColumn("apart", F.lit(False))
    asked = rows.where("apart").withColumn("apart_block", own("apart_blocks")).withColumn("block", every("blocks"))
    cell = F.xxhash64("blocks", "block", "apart_blocks", "apart_block").alias("cell")
    dealt = held.unionByName(asked).select("token", cell, "apart", "node", "n", "root", "codes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in _whole_groups(batches, "token", "cell"):
            n, root = (rows.column(c).to_numpy() for c in ("n", "root"))
            asked = rows.column("apart").to_numpy(zero_copy_only=False)
            codes = rows.column("codes").flatten().to_numpy().reshape(-1, COORDINATES)
            one = np.flatnonzero(asked)
            first = np.searchsorted(group, group[one])
            size = np.searchsorted(group, group[one], "right") - first
            twice = np.flatnonzero(~_changes(rows, ("token", "cell", "node")))  # a set on both sides
            label, met = _merge(np.arange(len(rows)), twice, twice + 1), np.zeros(len(rows), bool)
            step = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + PAIRS, PAIRS), "right")
            for low, high in zip(step[:-1], step[1:], strict=True):
                a, b = np.repeat(one[low:high], size[low:high]), _spread(first[low:high], size[low:high])
                fits = ~asked[b] & (root[a] != root[b]) & (100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b]))
                a, b = a[fits], b[fits]
                agree = (codes[a] == codes[b]).sum(axis=1) >= AGREE
                a, b = a[agree], b[agree]
                met[a] = met[b] = True
                label = _merge(label, a, b)
            some = pa.array(np.flatnonzero(met))
            columns = [rows.column("node").take(pa.array(label[met])), *(rows.column(c).take(some) for c in ("cell", "node", "root", "apart"))]
            yield pa.RecordBatch.from_arrays(columns, ["family", "cell", "node", "root", "apart"])

    found = dealt.repartition("token", "cell").sortWithinPartitions("token", "cell", "node")
    found = found.mapInArrow(compare, "family binary, cell long, node binary, root long, apart boolean")
    return found.groupBy("family", "cell", "node").agg(F.first("root").alias("root"), F.max("apart").alias("apart"))


def _further(families: DataFrame, docs: DataFrame, sets: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Links ``a``, ``b`` that join all sets of a family whose full sets overlap enough.

    Shared shingles are counted inside the tasks, and a link is only given if it
    joins two groups, so there are fewer links than sets.
    """
    rows = families.join(_full_sets(families.select("node"), docs, sets, shingle), "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in _whole_groups(batches, "family", "cell"):
            lists = rows.column("codes")
            n = pc.list_value_length(lists).to_numpy().astype(np.int64)
            family = mix(group + 1)
            codes = lists.flatten().to_numpy().view(np.uint64) + np.repeat(family, n)  # families share no codes
            _, code, count = np.unique(codes, return_inverse=True, return_counts=True)
            posted = np.repeat(np.arange(len(n)), n)[np.argsort(code, kind="stable")]
            start, first = np.cumsum(count) - count, np.cumsum(n) - n
            _, label = np.unique(np.stack([group, rows.column("root").to_numpy()]), axis=1, return_inverse=True)
            a, b = [], []
            for x in np.flatnonzero(rows.column("apart").to_numpy(zero_copy_only=False)):
                own = code[first[x] : first[x] + n[x]]
                both = np.bincount(posted[_spread(start[own], count[own])], minlength=len(n))
                near = np.flatnonzero((100 * both >= percent * (n[x] + n - both)) & (label != label[x]))
                if len(near):
                    others, at = np.unique(label[near], return_index=True)
                    a += [x] * len(at)
                    b += near[at].tolist()
                    label[np.isin(label, others)] = label[x]
            yield pa.RecordBatch.from_arrays([rows.column("node").take(pa.array(side, pa.int64())) for side in (a, b)], ["a", "b"])

    dealt = rows.repartition("family", "cell").sortWithinPartitions("family", "cell")
    return dealt.select("family", "cell", "node", "root", "apart", "codes").mapInArrow(link, "a binary, b binary")


def near_sets(docs: DataFrame, sets: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``node`` and ``root`` for each set that is linked with another one.

    First each set is compared with the most typical set of its lists, which
    joins groups of near copies by as many links as they have members. Then only
    sets of one list that are not joined yet are compared with each other.
    """
    posted = stored(postings(sets), "postings")
    lists = posted.groupBy("token").agg(F.min(F.struct("place", "node")).alias("first"), F.count(F.lit(1)).alias("members"))
    lists = stored(lists.where("members > 1").select("token", F.col("first.node").alias("typical"), "members"), "posting-lists")
    shared = stored(left_lookup(posted, lists, "token", hot_keys(posted, "token")).where("members IS NOT NULL"), "shared-postings")

    stars = shared.where("node != typical").select(F.col("node").alias("a"), F.col("typical").alias("b")).distinct()
    closest = _alike(stars, sets).groupBy("a").agg(F.max(F.struct("agree", "b")).alias("best")).select("a", "best.b")
    near = stored(_confirmed(stored(closest, "closest-sets"), docs, sets, percent, shingle), "links")
    roots = stored(components(near), "set-roots")

    root = lambda of: F.coalesce(F.col(of), F.col(of.replace("_root", "")))
    named = lambda of: roots.select(F.col("node").alias(of), F.col("root").alias(f"{of}_root"))
    joined = shared.join(named("node"), "node", "left").join(named("typical"), "typical", "left")
    joined = joined.select("token", "node", "n", root("node_root").alias("root"), root("typical_root").alias("of"))
    joined = stored(joined, "rooted-postings")
    families = stored(_families(joined, sets, percent), "families")
    more = stored(_further(families, docs, sets, percent, shingle), "links")
    return stored(components(near.unionByName(more)), "set-roots")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if the shingles that both have are at least ``percent``
    of those that either has. ``component_id`` is the smallest ``doc_id`` that can
    be reached over links, and ``kept`` marks the rows that hold it. Only A-Z
    are lower-cased; words end at ASCII white space. Null and blank texts have no
    shingles and are linked with nothing. Rows that repeat an id stay, and a
    null id is never the smallest unless a component has no other.
    """
    rows = stored(signatures(docs, shingle), "signatures")
    sets = rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("signature").alias("signature"))
    sets = stored(sets, "shingle-sets")
    roots = near_sets(docs, sets, percent, shingle)
    member = sets.select("node", "id").join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    lowest = member.groupBy("root").agg(F.min("id").alias("component_id"))
    of = stored(member.join(lowest, "root").select("node", "component_id"), "set-components")
    found = left_lookup(rows.select("doc_id", F.col("n").alias("n_shingles"), "node"), of, "node", hot_keys(rows, "node"))
    component: Column = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def minhash_query(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read(spark, folder, "documents"))
