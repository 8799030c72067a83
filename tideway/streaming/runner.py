"""Running a stream to completion over everything landed so far."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now through `sink`, then stop.

    The checkpoint folder records which files and micro-batches are done, so
    calling this again after a stop resumes where the last run ended.
    """
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
