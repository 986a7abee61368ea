"""Retention and compaction for daily snapshot tables."""

from datetime import date

from jobtide.sources.store import TARGET_FILE_BYTES, DatedTable

RETENTION_DAYS = 7


def expire_and_compact(
    table: DatedTable,
    keep_days: int = RETENTION_DAYS,
    target_file_bytes: int = TARGET_FILE_BYTES,
    as_of_date: date | None = None,
) -> None:
    """Drop days older than the ``keep_days`` window ending on ``as_of_date`` and compact the rest.

    ``as_of_date`` defaults to the table's latest day. Each of the two steps commits atomically, so
    an interruption loses no data, and a second run is a no-op. Files removed from the table are
    then listed in its ``unused_folders``.
    """
    if keep_days < 1:
        raise ValueError("at least one day must be kept")
    days = table.days()
    table.drop(
        day for day in days if ((as_of_date or days[-1]) - day).days >= keep_days
    )
    table.compact(table.days(), target_file_bytes)
