"""Running a stream until it has caught up with what has landed.

Continuous jobs process everything available, batch by batch, and return;
a later call resumes from the query's checkpoint.  Their state lives in tables
with one folder per micro-batch (``barlytics.sources.batches``), so a batch
replayed after a restart replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    stop_after_batches: int | None = None,
) -> None:
    """Process everything available now, batch by batch, then return.

    ``stop_after_batches`` stops the query after that many batches of this
    run, as a stop at an arbitrary point would; a later call resumes from the
    checkpoint.
    """
    seen = {"n": 0, "stopped": False}

    class _Stop(Exception):
        pass

    def guarded(df: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and seen["n"] >= stop_after_batches:
            seen["stopped"] = True
            raise _Stop()
        handler(df, batch_id)
        seen["n"] += 1

    query = (
        stream.writeStream.foreachBatch(guarded)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception:
        if not seen["stopped"]:
            raise
    finally:
        if query.isActive:
            query.stop()
