"""Jobs composed from the operators.

* ``layers``: the bronze, silver and gold layers (extract, rebuild, publish).
* ``daily``: the daily run of all three layers, full or incremental.
* ``upsert``: merging a new batch into a stored current table.
* ``snapshots``: each key as every batch stored it.
* ``backfill``, ``versions_report``: report histories, one version per batch or run.
* ``history_audits``: how rows change between snapshots.
* ``source_db``: loading the operational source database.
* ``jobs``: the same jobs over a folder of Parquet tables, taking ``(spark, folder)``.
"""
