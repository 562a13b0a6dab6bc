"""Documents of flat files, cut by blocks of every size."""

from __future__ import annotations

import numpy as np

from aerolith.llm.token_scan import document_lengths


def test_documents_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(1)
    files = {
        "a": rng.integers(0, 9, 500), "b": np.array([7]), "c": np.array([3]), "d": np.array([1, 2, 7, 7, 5]),
        "e": np.array([7 << 8, 7 << 16, 7]), "f": np.zeros(40, int), "empty": np.array([], int),
    }
    want = set()
    for name, ids in files.items():
        ids.astype("<u4").tofile(tmp_path / name)
        start = 0
        for n, end in enumerate([*np.flatnonzero(ids == 7), *([len(ids)] if len(ids) and ids[-1] != 7 else [])]):
            want.add((name, n, start, int(end) - start))
            start = int(end) + 1
    for block in (1, 3, 64, 10_000):
        rows = document_lengths(spark, f"file://{tmp_path}", 7, block_tokens=block).collect()
        got = {(r["file"].rsplit("/", 1)[1], r["document"], r["start"], r["n_tokens"]) for r in rows}
        assert got == want and len(rows) == len(want)
