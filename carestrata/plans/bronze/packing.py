"""Compact small files from dated directories into landing tables, which are far cheaper to list and scan."""

import time
from collections.abc import Collection
from datetime import date

from carestrata.sinks.tables import repartition_for_write
from carestrata.sources.bronze import Bronze
from carestrata.sources.tables import FILE_TABLES, get_table_path

_JOB_ATTEMPT_CONF = "mapreduce.job.application.attempt.id"


def pack_files(
    source: Bronze, landing: Bronze, run_dates: Collection[date] | None = None
) -> None:
    """Append files that aren't in the landing tables yet, optionally limited to ``run_dates``.

    Each file becomes one row, so it can't be partially loaded, and a rerun picks up late-arriving files and any
    missed by an interrupted run. Tables are partitioned by date, so single-date jobs can use partition pruning.
    """
    for table in FILE_TABLES:
        files = source.files(table, run_dates)
        if landing.has_table(table):
            files = files.join(
                landing.files(table, run_dates), "file_path", "left_anti"
            )
        # With the default attempt ID, an append would also commit task output left behind by a killed run.
        writer = repartition_for_write(files, ["drop_date"]).write.option(
            _JOB_ATTEMPT_CONF, int(time.time()) % 2**31
        )
        writer.parquet(
            get_table_path(landing.location, table),
            mode="append",
            partitionBy="drop_date",
        )
