from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from churnmart.llm.packing import CAPACITY, END, Encoder, _best_fit, _fractional, pack_documents, plan
from tests.llm.conftest import ODD

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_plans_hold_every_length_once():
    r = random.Random(5)
    cases = [{1: 1}, {}, {10: 1000}, {6: 7, 4: 7, 3: 5}, {51: 3, 27: 3, 26: 3, 23: 3, 24: 6}, dict(Counter(int(r.paretovariate(0.6)) % 100 + 1 for _ in range(3000)))]
    for histogram in cases:
        patterns = plan(histogram, 100)
        used = Counter()
        for many, held in patterns:
            assert sum(n * k for n, k in held) <= 100
            for n, k in held:
                used[n] += many * k
        assert used == Counter(histogram)
        least = -(-sum(n * k for n, k in histogram.items()) // 100)
        assert sum(many for many, _ in patterns) <= 1.03 * least + 2


def test_pieces_are_the_tokenizer_s_and_fill_sequences(make_docs, prose):
    marks = ["it's 'quoted' don't", "<|endoftext|> a<|startoftext|>b", "3.14 №5 ½ x²", "ÀÉ Straße ŒUVRE e\u0301t\u00a0é", "tab\tand\x1cunit\u2028line", "%%% a_b ### |x|", "Both, BOTH. both \x1c. é, b., <|ENDOFTEXT|> c"]
    rows = ODD + [(50 + i, m) for i, m in enumerate(marks)] + [(100 + i, prose(i, 1 + i * i % 900)) for i in range(80)] + [(300, prose(3, 9000))]
    found = pack_documents(make_docs(rows), FILE).toPandas()
    tokenizer = Tokenizer.from_file(FILE)
    expected = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END], "<u4")
        expected += [(i, k // CAPACITY, k, len(ids[k : k + CAPACITY]), zlib.crc32(ids[k : k + CAPACITY].tobytes())) for k in range(0, len(ids), CAPACITY)]
    got = found[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)
    assert sorted(((None if i != i else int(i), *rest) for i, *rest in got), key=str) == sorted(expected, key=str)
    for _, held in found.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum().tolist()[:-1]] and held.length.sum() <= CAPACITY
    assert found.sequence_id.nunique() <= -(-found.length.sum() // CAPACITY) + 1
    assert pack_documents(make_docs(rows).limit(0), FILE).count() == 0


def test_each_word_is_learned_once_in_any_case_and_before_any_stop():
    with open(FILE, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    encoder.encode([b"Word, word. WORD word"])
    assert set(encoder.words) == {"", "word", ",", "."}


def test_program_packs_most_pieces_of_many_lengths():
    r = random.Random(8)
    histogram = Counter(min(CAPACITY, int(r.lognormvariate(6.3, 0.9)) + 2) for _ in range(5000))
    lengths, counts = np.array(sorted(histogram)), np.array([histogram[n] for n in sorted(histogram)])
    covered = np.zeros(len(lengths))
    for amount, taken in _fractional(lengths, counts, CAPACITY):
        assert sum(int(lengths[i]) * n for i, n in taken.items()) <= CAPACITY
        for i, n in taken.items():
            covered[i] += amount * n
    assert np.allclose(covered, counts)
    assert sum(n for n, _ in plan(histogram)) <= sum(n for n, _ in _best_fit(lengths, counts, CAPACITY))
