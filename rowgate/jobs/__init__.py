"""Job entry points: each takes a Spark session and the folder holding the input tables.

A job reads its inputs from ``<tables_dir>/<table>.parquet``, runs one
operator chain of the library and returns the resulting DataFrame.  Jobs that
store datasets write them under a stable folder in the session's shared root
(see ``rowgate.sources.tables.job_root``), replacing earlier runs.
"""
