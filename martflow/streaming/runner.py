"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

# Trigger that processes everything available now, in micro-batches, then stops.
AVAILABLE_NOW = {"availableNow": True}


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger; re-raise a failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error


def paths(root: str, job: str) -> dict[str, str]:
    """Standard folders of one job under ``root``: its output and its checkpoint."""
    base = f"{root.rstrip('/')}/{job}"
    return {"out": f"{base}/out", "checkpoint": f"{base}/checkpoint", "state": f"{base}/state"}


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows that stateful operators dropped as late, over the query's recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total
