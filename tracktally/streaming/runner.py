"""Helpers for reading a table as a stream and processing its micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tracktally.sources.folder import Folder
from tracktally.sources.id_ranges import within_id_spans
from tracktally.sources.schemas import SCHEMAS
from tracktally.sources.scratch import scratch_scope
from tracktally.sources.sizes import input_bytes, is_broadcastable
from tracktally.sources.store import SchemaError, Store
from tracktally.sources.stored_table import StoredTable
from tracktally.sources.task_sizes import UNKNOWN_BYTES, bounded_tasks

_CHECKPOINT_FOLDER = "progress"


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger options for a streaming job.

    ``batch_bytes`` limits the total file size of a micro-batch, which always includes at least one
    file. Every batch rewrites the affected partitions, so large batches clear a backlog fastest.

    With a ``poll_interval`` such as "5 minutes", the job runs until stopped; otherwise it exits
    after processing the available data. A ``paused`` job consumes nothing and returns its current
    result. Use it to read the result while another process is running the stream.
    """

    batch_bytes: int = 4 << 40
    poll_interval: str | None = None
    paused: bool = False


DEFAULT_STREAM_OPTIONS = Pace()


def table_stream(
    store: Store, name: str, output: Folder, stream_options: Pace
) -> DataFrame:
    """Read a table as a stream for the job that is checkpointed in ``output``.

    Uses the stream supplied to the store if there is one. Otherwise, reads the files of
    ``<name>.parquet`` as they arrive, falling back to a stored table written by a job.
    """
    if name in store.given:
        return store[name]
    if store.folder is None:
        raise SchemaError(f"table {name} is missing")
    if store.folder.contains(f"{name}.parquet"):
        paths = [f"{name}.parquet"]
    else:
        paths = _stored_paths(store.folder, name, output)
    # By default, Spark skips a newly arrived file whose timestamp is over a week old.
    reader_options = {
        "maxBytesPerTrigger": stream_options.batch_bytes,
        "maxFileAge": "36500d",
    }
    # Spark can stream a single file only through a glob pattern, hence the braces.
    source_glob = store.folder / f"{{{','.join(paths)}}}"
    reader = store.spark.readStream.options(
        **reader_options, recursiveFileLookup="/" in paths[0]
    )
    return reader.schema(SCHEMAS[name]).parquet(source_glob.path)


def _stored_paths(folder: Folder, name: str, output: Folder) -> list[str]:
    """Return the data folders of a stored table.

    Raises if the table was rewritten after the stream read it, as all rows would be reprocessed.
    """
    table = StoredTable(folder.spark, folder / name)
    if not table.exists():
        raise SchemaError(f"table {name} is missing")
    paths = sorted(f"{name}/{path}" for path in table.version().folders.values())
    manifests = output / "sources"
    if not manifests.contains(name):
        manifests.publish_text(name, "\n".join(paths))
    if manifests.read_text(name).splitlines() != paths:
        raise ValueError(
            f"{name} was rewritten after this stream read it; use a new output folder"
        )
    return paths or [f"{name}.parquet"]


def batch_store(store: Store, lines: DataFrame) -> Store:
    """Return a view of the store restricted to a micro-batch of invoice lines.

    An invoice table too large to broadcast is filtered to the batch's id ranges. Invoice ids
    increase over time, so Parquet predicate pushdown skips most of it. Columns missing from the
    stream are filled with nulls.
    """
    invoices = store["invoice"]
    if not is_broadcastable(invoices):
        invoices = invoices.where(within_id_spans(lines, "invoice_id"))
    return store.replacing(
        invoice_line=lines.to(SCHEMAS["invoice_line"]), invoice=invoices
    )


def consume(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: Folder,
    stream_options: Pace,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each batch not yet checkpointed in ``output``.

    Spark cannot prune columns inside ``foreachBatch``, so ``stream`` should have only those needed.
    """
    if stream_options.paused:
        if not output.contains(_CHECKPOINT_FOLDER):
            raise FileNotFoundError(f"no stream has run in {output.path}")
        return

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        # The batch uses the stream's cloned session, while the stored tables use the job's session.
        with (
            scratch_scope(output.spark),
            bounded_tasks(batch_df.sparkSession, input_bytes(batch_df)),
            bounded_tasks(output.spark, input_bytes(batch_df)),
        ):
            process_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", (output / _CHECKPOINT_FOLDER).path)
        .foreachBatch(process_batch_with_cleanup)
    )
    if stream_options.poll_interval:
        writer = writer.trigger(processingTime=stream_options.poll_interval)
    else:
        writer = writer.trigger(availableNow=True)
    # Files are split into partitions before foreachBatch runs, using the reader session's config.
    with bounded_tasks(stream.sparkSession, UNKNOWN_BYTES):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
