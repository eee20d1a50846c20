"""Plan shape of the batch jobs.

Every job must stay JVM-side (no Python evaluation nodes), keep every
window partitioned, and take its top-k rows without a global sort. The
physical plan before adaptive re-planning is walked node by node,
subquery plans included.
"""

import pytest

from tests.batch_jobs import READ_ONLY_JOBS

# The global rank's one unpartitioned window computes ``_offset``, a prefix
# sum over a table of one row per partition, never over the data itself.
PARTITION_OFFSETS = "_offset"

TOP_K_JOBS = ["top_mentioned", "top_hashtags", "top_retweeted", "approx_top_mentions"]


def _nodes(plan):
    stack, seen = [plan], []
    while stack:
        node = stack.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.inputPlan())
            continue
        seen.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
        subs = node.subqueries()
        stack.extend(subs.apply(i) for i in range(subs.size()))
    return seen


def _physical(df):
    return _nodes(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def plans(spark, small_dir):
    return {name: _physical(job(spark, small_dir)) for name, job in READ_ONLY_JOBS.items()}


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_no_python_evaluation(plans, name):
    python_nodes = [n.getClass().getSimpleName() for n in plans[name]
                    if any(k in n.getClass().getSimpleName() for k in ("Python", "InPandas", "InArrow"))]
    assert python_nodes == []


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_windows_are_partitioned(plans, name):
    windows = [n for n in plans[name] if n.getClass().getSimpleName() == "WindowExec"]
    unpartitioned = [n for n in windows if n.partitionSpec().size() == 0]
    outputs = [[n.windowExpression().apply(i).name() for i in range(n.windowExpression().size())]
               for n in unpartitioned]
    assert all(names == [PARTITION_OFFSETS] for names in outputs), outputs


@pytest.mark.parametrize("name", TOP_K_JOBS)
def test_top_k_without_global_sort(plans, name):
    kinds = [n.getClass().getSimpleName() for n in plans[name]]
    assert "TakeOrderedAndProjectExec" in kinds
    range_shuffles = [n for n in plans[name] if n.getClass().getSimpleName() == "ShuffleExchangeExec"
                      and n.outputPartitioning().getClass().getSimpleName() == "RangePartitioning"]
    assert range_shuffles == []
