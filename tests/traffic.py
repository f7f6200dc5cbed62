"""How many rows a query sends between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _shuffled(node) -> int:
    metrics, name = node.metrics(), node.nodeName()
    own = metrics.apply("shuffleRecordsWritten").value() if metrics.contains("shuffleRecordsWritten") and name == "Exchange" else 0
    if name == "AdaptiveSparkPlan":
        below = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        below = [node.plan()]
    else:
        below = [node.children().apply(i) for i in range(node.children().size())]
    return own + sum(map(_shuffled, below))


def shuffled_rows(df: DataFrame) -> int:
    """Runs ``df`` and counts the rows that its shuffles wrote."""
    df.collect()
    return _shuffled(df._jdf.queryExecution().executedPlan())
