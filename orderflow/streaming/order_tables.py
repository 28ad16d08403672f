"""Stored order tables kept current from the change logs.

Every micro-batch is decoded once, its unusable messages are quarantined and
the others merged into the stored table. The table keeps the commit order of
its rows and its deletes, so the stream needs no state and no watermark: a
change of any age finds its place, and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.snapshot import changed_rows
from orderflow.sources import changelog
from orderflow.sources.sinks import batch_name
from orderflow.sources.stored import StoredTable
from orderflow.streaming.sources import started


def merge_changes(batch: DataFrame, name: str, decode: Callable[[DataFrame], DataFrame], table: StoredTable,
                  source: str, quarantine: str) -> None:
    """Merge one piece of a change log into its table."""
    decoded = decode(batch).persist()
    changelog.rejected(decoded, source).write.mode("overwrite").parquet(f"{quarantine}/batch={name}")
    table.merge(changed_rows(decoded.filter("reason IS NULL")), name)
    decoded.unpersist()


def start_header_table(landed: DataFrame, table: StoredTable, quarantine: str, checkpoint: str,
                       **trigger) -> StreamingQuery:
    """Keep ``table`` equal to the order headers that the log describes."""
    return _start(landed, changelog.decode_header_changes, table, "header", quarantine, checkpoint, trigger)


def start_line_table(landed: DataFrame, table: StoredTable, quarantine: str, checkpoint: str,
                     **trigger) -> StreamingQuery:
    """Keep ``table`` equal to the order lines that the log describes."""
    return _start(landed, changelog.decode_detail_changes, table, "detail", quarantine, checkpoint, trigger)


def _start(landed, decode, table, source, quarantine, checkpoint, trigger) -> StreamingQuery:
    def commit(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch, batch_name(checkpoint, batch_id), decode, table, source, quarantine)

    return started(landed.writeStream.foreachBatch(commit), checkpoint, **trigger)
