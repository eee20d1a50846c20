import os

import numpy as np

from postlens.llm.token_files import document_lengths


def test_documents_across_blocks(spark, tmp_out):
    rng = np.random.default_rng(4)
    files = {"a": [5, 0, 1, 40, 3, 0], "b": [100], "c": []}
    for name, sizes in files.items():
        parts = [np.append(rng.integers(1, 65535, n), 0) for n in sizes]
        np.concatenate([*parts, np.zeros(0)]).astype("<u2").tofile(os.path.join(tmp_out, name))
    np.array([9, 9, 0, 8, 8, 8], dtype="<u2").tofile(os.path.join(tmp_out, "open"))
    for block_bytes in (2, 7, 16, 1 << 20):
        found = {}
        for r in document_lengths(spark, tmp_out, block_bytes=block_bytes).orderBy("path", "doc_no").collect():
            assert r.start == sum(found.get(r.path[-1:], [])) + r.doc_no
            found.setdefault(r.path[-1:], []).append(r.n_tokens)
        assert found == {"a": files["a"], "b": [100], "n": [2, 3]}
