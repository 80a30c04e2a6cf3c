from __future__ import annotations

import numpy as np
import xxhash

from churnmart.llm.simhash import drop_near_duplicates, links, near_duplicates
from tests.llm.conftest import ODD


def roots(n, pairs):
    parent = list(range(n))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return [top(i) for i in range(n)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if hashes and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_sliced_comparison_finds_what_single_comparison_finds():
    r = np.random.default_rng(1)
    centres = r.integers(0, 2**63, 30, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(sum(1 << int(b) for b in r.choice(64, r.integers(0, 4), replace=False))) for c in centres for _ in range(25)])
    at = {int(p): i for i, p in enumerate(prints)}
    for size in (len(prints), 63, 64, 65, 3):
        group = np.arange(len(prints)) // size
        near = [(i, j) for i in range(len(prints)) for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 2) if group[i] == group[j]]
        found = [(at[int(a)], at[int(b)]) for a, b in links(prints, group, 2)]
        assert roots(len(prints), found) == roots(len(prints), near)


def test_components_match_comparison_of_all_pairs(make_docs, prose):
    rows = list(ODD)
    for g in range(12):
        words = prose(g, 150).split()
        for k in range(g + 1):  # copies with one changed word each, and exact ones
            rows.append((1000 - len(rows), " ".join(words[:k] + ["Changed"] + words[k + 1 :]) if k % 3 else " ".join(words)))
    prints = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    near = [(i, j) for i in range(len(rows)) for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 2)]
    root = roots(len(rows), near)
    lowest = {r: min((i for (i, _), o in zip(rows, root, strict=True) if o == r and i is not None), default=None) for r in root}
    expected = [(i, f"{p:016x}", lowest[r]) for (i, _), p, r in zip(rows, prints, root, strict=True)]
    docs = make_docs(rows)
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == sorted(expected, key=str)
    docs = docs.selectExpr("*", "1 AS _id", "2 AS _hash", "3 AS of", "4 AS HASHED")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))
    assert near_duplicates(docs.limit(0)).count() == 0
