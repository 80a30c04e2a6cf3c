from __future__ import annotations

import random

from churnmart.llm.decontamination import common_subsequence, drop_leaks, leaks
from tests.llm.conftest import ODD


def test_common_subsequence():
    assert common_subsequence([1, 2, 3, 4], [9, 1, 3, 9, 4, 2]) == 3
    assert common_subsequence([5, 5, 6], [5, 6, 5]) == 2
    assert common_subsequence([1], []) == 0


def test_copies_and_paraphrases_are_found_and_the_rest_is_left_alone(make_docs, spark, prose):
    items = [(k, prose(k, 15 + 4 * k) + ". " + prose(k + 50, 6) + ".") for k in range(12)]
    rows, expected = list(ODD), set()
    for i in range(100, 400):
        text = prose(i * 3, 30 + i % 90).split()
        if i % 5 == 0:
            item, passage = items[i % 12][0], items[i % 12][1].split()
            if i % 10 == 0:  # a paraphrase: some words changed, some added
                passage = [w if k % 9 else "indeed " + w for k, w in enumerate(passage) if k % 11 != 4]
            text[i % 30 : i % 30] = passage
            expected.add((i, item))
        rows.append((i, " ".join(text)))
    docs, benchmark = make_docs(rows), spark.createDataFrame([*items, (90, None), (91, ""), (None, "?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(docs, benchmark).collect()} == expected
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len(expected)
    assert leaks(docs.limit(0), benchmark).count() == leaks(docs, benchmark.limit(0)).count() == 0


def test_copies_of_short_items_are_found_among_other_words_of_the_benchmark(make_docs, spark, prose):
    items = [(k, prose(k, 16)) for k in range(60)]
    others = [w for k in range(60, 160) for w in prose(k, 16).split()]
    benchmark = spark.createDataFrame([*items, *((k, " ".join(others[(k - 60) * 16 :][:16])) for k in range(60, 160))], "item_id long, text string")
    rows = []
    for k, item in items:
        around = random.Random(k).sample(others, 120)
        rows.append((k, " ".join([*around[: 50 + k % 32], item, *around[50 + k % 32 :]])))
    found = {(r.doc_id, r.item_id) for r in leaks(make_docs(rows), benchmark).collect()}
    assert found == {(k, k) for k, _ in items}


def test_only_the_leaking_one_of_rows_with_the_same_or_no_id_goes(make_docs, spark, prose):
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    leak, clean = f"{prose(5, 20)} {prose(1, 30)} {prose(6, 20)}", prose(7, 60)
    docs = make_docs([(None, leak), (None, clean), (7, leak), (7, clean), (8, None), (9, clean)])
    docs = docs.selectExpr("*", "1 AS _id", "2 AS leaking", "3 AS hash")
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(None, clean), (7, clean), (8, None), (9, clean)], key=str)
