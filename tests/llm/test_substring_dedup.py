from __future__ import annotations

import numpy as np
import pytest

from churnmart.llm.substring_dedup import remove_repeats
from tests.llm.conftest import ODD


def expected(rows, width):
    """Every window looked up in the set of those that stand earlier; rows equal in id and text count once."""
    seen, out = set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            if window in seen:
                gone[k : k + width] = True
            seen.add(window)
        out[i, text] = (b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode(), len(words), int(gone.sum()))
    return sorted(((i, *out[i, t]) for i, t in rows), key=str)


@pytest.mark.parametrize("width", [20, 5])
def test_same_words_go_as_by_comparing_all_windows(make_docs, prose, width):
    passages = [prose(k, 15 + 6 * k) for k in range(8)] + ["so " * 45, "buy now " * 30]
    rows = [(i, f"{prose(i + 99, i % 37)} {passages[i % 10]}\n{prose(i + 999, 9)}\t{passages[i * 7 % 10]}") for i in range(100, 180)]
    rows += ODD + [(200, passages[3]), (201, passages[3]), (201, passages[3])]
    docs = make_docs(rows).selectExpr("*", "1 AS _row", "2 AS original", "3 AS lone", "4 AS firsts", "5 AS Early")
    found = remove_repeats(docs, width, respace=True)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    assert sorted((tuple(r) for r in found.select("doc_id", "text", "n_words", "n_removed").collect()), key=str) == expected(rows, width)
    untouched = remove_repeats(docs, width).where("n_removed = 0").select("doc_id", "text").collect()
    assert {tuple(r) for r in untouched} <= set(rows)


def test_no_documents(make_docs):
    assert remove_repeats(make_docs(ODD).limit(0)).count() == 0
