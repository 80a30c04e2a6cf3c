from __future__ import annotations

from itertools import combinations

from churnmart.llm.minhash import near_duplicates
from tests.llm.conftest import ODD
from tests.llm.test_simhash import roots


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_components_match_comparison_of_all_pairs(make_docs, prose):
    rows = list(ODD) + [(7, "one two"), (8, "ONE\ttwo"), (9, "two one")]
    shared = prose(99, 60)  # a passage that many documents share
    for g in range(14):
        words = prose(g, 90).split()
        for k in range(g + 1):  # copies with up to four changed words, so that some are just too different
            changed = [w if i % 17 or i // 17 >= k % 5 else f"changed{g}x{k}x{i}" for i, w in enumerate(words)]
            rows.append((3000 - len(rows), " ".join(changed)))
        rows.append((5000 + g, f"{shared} {prose(200 + g, 40)}"))
    rows.append((6000, f"{prose(3, 90)} " * 300))
    sets = [shingles(t) for _, t in rows]
    near = [(i, j) for i, j in combinations(range(len(rows)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    root = roots(len(rows), near)
    lowest = {r: min((i for (i, _), o in zip(rows, root, strict=True) if o == r and i is not None), default=None) for r in root}
    expected = [(i, len(s), lowest[r] if s else i, i == (lowest[r] if s else i)) for (i, _), s, r in zip(rows, sets, root, strict=True)]
    assert sorted(map(tuple, near_duplicates(make_docs(rows).repartition(5)).collect()), key=str) == sorted(expected, key=str)


def test_empty_table_gives_no_rows(make_docs):
    assert near_duplicates(make_docs([(1, None)]).limit(0)).count() == 0
    assert [tuple(r) for r in near_duplicates(make_docs([(1, None)])).collect()] == [(1, 0, 1, True)]
