import numpy as np
import pyarrow as pa

from postlens.llm import fingerprints as fp
from postlens.llm.textblocks import TextBlock
from tests.llm.rows import ODD, prose, table


def digests(texts):
    return fp.Digests(TextBlock(pa.array(texts, pa.string())))


def test_peeling_recovers_the_differing_paragraphs():
    a = [prose(i, 10 * i) for i in range(12)]
    b = [t.replace(" ", " new ", i) for i, t in enumerate(a)]
    left, right = digests(a), digests(b)
    found, owner = fp.differences(left, right)
    for i in range(len(a)):
        own, other = (set(d.values[d.bounds[i]:d.bounds[i + 1]].tolist()) for d in (left, right))
        assert set(found[owner == i].tolist()) == own ^ other
        assert (owner == i).sum() == len(own ^ other)


def test_likeness(spark):
    text = prose(9, 200)
    docs = table(spark, [*ODD, text]).selectExpr("doc_id", "text", "text as same", "concat(text, ' more') as longer", "'zz yy' as far")
    rows = fp.fingerprint_versions(docs, ["same", "longer", "far"]).orderBy("doc_id").collect()
    assert all(r.near_same == 1 and r.fingerprint == r.same_fingerprint and not r.changed_same for r in rows)
    assert rows[-1].near_far == 0 and 0.8 < rows[-1].near_longer < 1
    assert len({r.fingerprint for r in rows}) == len({" ".join((t or "").split()) for t in [*ODD, text]})


def test_repeated_paragraphs_count():
    one, two = digests(["a b c\na b c"]), digests(["a b c"])
    assert len(np.unique(one.values)) == len(one.values) == 2 * len(two.values)
