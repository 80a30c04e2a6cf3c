from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np

from churnmart.llm import spelling
from tests.llm.conftest import ODD


def one_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(rows):
    """The same rows by comparing every two words."""
    uses = Counter()
    for doc, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            uses[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 31 == 0 else word] += 1
    uses = {w: n for w, n in uses.items() if n >= 2 and len(w) >= 7}
    near = {w: [] for w in uses}
    for a, b in combinations(uses, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(others, key=lambda o: (-uses[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if uses[o] >= 10 * uses[w]}
    for w in uses:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, uses[w], len(near[w]), uses.get(form.get(w))


def misspelt(prose):
    """Made-up texts in which some words have one letter too many, too few or another one."""
    r = np.random.default_rng(5)
    rows = list(ODD)
    for i in range(150):
        words = prose(i % 9, 80, "kan lomi reto tusa vor eldé dança ñipi").split()
        for k in r.choice(len(words), 12):
            at = int(r.integers(0, len(words[k])))
            words[k] = words[k][:at] + ["", "é", "é" + words[k][at]][i % 3] + words[k][at + 1 :]
        rows.append((i + 10, " ".join(words).replace("kan", "KAN")))
    chain = ["wanderung"] * 400 + ["wanderunk"] * 30 + ["wamderunk"] * 2  # each form has ten times the uses
    return [*rows, (900, " ".join(chain)), (901, "ab×÷Àÿcde " * 3 + "z" * 3000 + " " + "z" * 3001 + " "), (902, "z" * 3000 + " " + "z" * 3001)]


def test_same_words_as_comparing_all_pairs(make_docs, prose, monkeypatch):
    rows = misspelt(prose)
    expected = sorted(plain_variants(rows), key=str)
    assert any(root not in (form, word) for word, form, root, *_ in expected)
    for cell in (spelling.CELL, 50):  # one cell for each length, then many
        monkeypatch.setattr(spelling, "CELL", cell)
        assert sorted(map(tuple, spelling.variants(make_docs(rows).repartition(5)).collect()), key=str) == expected


def test_empty_table_gives_no_rows(make_docs):
    assert spelling.variants(make_docs([(1, None)])).count() == 0
    assert spelling.variants(make_docs([(1, None)]).limit(0)).count() == 0
