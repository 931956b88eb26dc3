"""Every job and report, exposed as a function that takes a SparkSession and a folder of input tables.

These functions back `python -m lexloom query` and are the quickest way to try the library. Any output is written to
a new folder under `spark.checkpoint.dir`. To persist a catalogue between runs, call the underlying functions directly
or use the other CLI commands.

Each `*_sql` module is an independent DuckDB SQL reference implementation of the matching PySpark module. The tests
compare their results.
"""
