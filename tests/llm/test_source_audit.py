from __future__ import annotations

import re
from collections import Counter, defaultdict

from churnmart.llm import source_audit
from churnmart.llm.source_audit import audit

SCHEMA = "doc_id long, text string, lang string, source string, rank int, value string, key int"


def plain_audit(rows, least, top):
    """The same report by plain loops over all terms."""
    found, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        found[lang].update(set(terms))
        uses[lang, source].update(terms)
        sources[lang].add(source)
    for lang, names in sources.items():
        kept = [t for t, n in found[lang].items() if n >= least]
        whole = sum((uses[lang, s] for s in names), Counter())

        def shares(counts, kept=kept):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (size + 2 * len(kept)) for t in kept}

        apart = lambda a, b: (a - b) ** 2 // (a + b)
        q = shares(whole)
        p = {s: shares(uses[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(-apart(p[s][t], q[t]), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked))


def test_same_report_as_plain_loops(spark, prose):
    rows = []
    for i in range(120):
        words = prose(i % 7, 60).split() + ["Überraschung", "naïve", "don't", "x" * (i % 3 * 40 + 1), "Грамматика中文"]
        rows.append((" ".join(words[i % 11 :]), ["en", "de", None][i % 3], ["a", "b", "", None, "only"][i % 5 if i % 8 else 4]))
    rows += [(None, "en", "silent"), ("", "fr", "blank"), ("rare words only", "fr", "few"), (rows[0][0] * 400, "de", "long"), rows[5], rows[5]]
    docs = spark.createDataFrame([(i, *r, 1, "x", 2) for i, r in enumerate(rows)], SCHEMA)
    for least, top in ((10, 10), (3, 2)):
        got = audit(docs.repartition(5), least, top).collect()
        assert sorted(map(tuple, got)) == sorted(plain_audit(rows, least, top))


def test_empty_table_gives_no_rows(spark):
    assert audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_later_levels_count_only_terms_longer_than_their_prefixes(spark, monkeypatch):
    levels, store = [], source_audit.stored
    monkeypatch.setattr(source_audit, "stored", lambda df, name: levels.append(store(df, name)) or levels[-1])
    texts = spark.createDataFrame([("en", "some short words"), ("en", "one incomprehensible word")], "lang string, text string")
    kept = {bytes(r.key) for r in source_audit.kept_terms(texts, 1).collect()}
    assert kept == {b"some", b"short", b"words", b"one", b"incomprehensible", b"word"}
    assert [{bytes(r.key) for r in level.collect()} for level in levels] == [kept - {b"incomprehensible"} | {b"incomp"}, {b"incomprehensible"}]
