"""Streaming jobs that incrementally update stored tables as files arrive in the input tables.

Feeds revise values months later, so late data cannot be dropped and no watermark could ever evict rows from a
state store. Job state is therefore kept in partitioned tables, and each micro-batch reads only the affected
partitions. Updates are idempotent, so restarts do not change the results. Except in online training, results
are also independent of arrival order and micro-batch boundaries.

Each job processes the available input and returns its table, stored under ``<output>/<job>``. Rerun it with
the same ``output`` to resume, or set ``poll_seconds`` to keep it running.
"""
