"""Start streaming jobs, storing each checkpoint alongside the job's tables."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carestrata.sinks.tables import Layer, batched_listing_settings


def start(
    writer: DataStreamWriter, layer: Layer, job_name: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    With an ``interval`` such as ``"5 minutes"``, the query runs on a processing-time trigger until stopped.
    Otherwise it uses an ``availableNow`` trigger, which processes all available input and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with batched_listing_settings(layer.spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=layer.path(f"{job_name}_checkpoint")
        )
