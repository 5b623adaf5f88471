"""Consumer applications: named readers of a stream that save their progress.

Each application name owns a checkpoint folder under a shared root, so
applications read independently, and a restarted application resumes from
its own saved position rather than from its start position.  Spark saves
progress once per micro-batch, so the save interval is the trigger
interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def application_folders(root: str, app_name: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of an application."""
    if not app_name or "/" in app_name:
        raise ValueError(f"invalid application name {app_name!r}")
    base = f"{root.rstrip('/')}/{app_name}"
    return f"{base}/output", f"{base}/checkpoint"


def checkpoint_resume(stream: DataFrame, root: str, app_name: str, *,
                      interval_ms: int | None = None, run: int | None = None,
                      until_caught_up: bool = True) -> StreamingQuery:
    """Run one session of an application over ``stream``.

    Rows go to the application's output folder (tagged with ``run`` when
    given); progress goes to its checkpoint folder, which wins over the
    stream's start position on every later run.  With ``until_caught_up``
    the call returns once everything landed so far is processed and the
    query is stopped cleanly.
    """
    output, checkpoint = application_folders(root, app_name)
    if interval_ms is not None and int(interval_ms) <= 0:
        raise ValueError("the save interval must be a positive number of milliseconds")
    rows = stream.withColumn("app_name", F.lit(app_name))
    if run is not None:
        rows = rows.withColumn("run", F.lit(int(run)))
    writer = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if interval_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(interval_ms)} milliseconds")
    query = writer.start(output)
    if until_caught_up:
        if interval_ms is None:
            query.awaitTermination()
        else:
            query.processAllAvailable()
            query.stop()
        if query.exception() is not None:
            raise query.exception()
    return query
