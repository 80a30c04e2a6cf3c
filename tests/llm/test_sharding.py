from __future__ import annotations

import numpy as np

from churnmart.llm.sharding import jump, shard_documents
from tests.llm.conftest import ODD


def test_only_the_new_shard_gains_keys():
    keys = np.arange(20_000, dtype=np.uint64)
    for shards in (1, 2, 8, 100):
        before, after = jump(keys, shards), jump(keys, shards + 1)
        moved = before != after
        assert set(after[moved]) <= {shards}
        assert abs(moved.mean() - 1 / (shards + 1)) < 0.02
        assert np.bincount(before, minlength=shards).std() < 0.2 * len(keys) / shards


def test_places_are_gapless(make_docs, prose):
    rows = ODD + [(i, prose(i % 5, 10)) for i in range(100, 500)]
    found = shard_documents(make_docs(rows)).toPandas()
    assert len(found) == len(rows)
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sorted(found["size"]) == sorted(len((t or "").encode()) + 1 for _, t in rows)
    assert found.groupby(found.doc_id.fillna(-1)).shard.nunique().max() == 1
    assert shard_documents(make_docs(rows).limit(0)).count() == 0
