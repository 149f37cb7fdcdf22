"""The jobs: one function per job taking ``(spark, tables_dir, **parameters)``.

``listing_jobs`` reads report pages into listing fields, ``snapshot_jobs``
maintains the date-partitioned snapshot table, ``page_jobs`` watches the
page archive, ``history_jobs`` analyses the stored snapshots and
``mail_jobs`` turns mailbox exports into login links.  ``sql`` holds DuckDB
reference SQL for the jobs whose result SQL can state.
"""
