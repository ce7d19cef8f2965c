"""Batch jobs that write tables without modifying their source and are safe to stop and rerun.

Omitting ``output_dir`` performs a dry run: tables are written to scratch space and exist only for
the lifetime of the Spark application.
"""
