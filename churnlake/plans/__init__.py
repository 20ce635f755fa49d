"""End-to-end jobs.  Each public job takes (spark, tables_dir), reads the
tables it needs from ``tables_dir`` and returns its result as a DataFrame."""
