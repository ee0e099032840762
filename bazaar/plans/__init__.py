"""Whole jobs: each takes (spark, tables_dir[, parameters]) and returns a DataFrame.

``tables_dir`` holds the landed tables, one ``<name>.parquet`` each.  Jobs
that write (topics, quarantines, CSV, snapshots, streaming sinks) write under
a fresh folder of the shared work area (``bazaar.plans.workspace``) and
return what they wrote, read back.
"""
