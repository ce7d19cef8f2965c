"""Structured Streaming jobs that incrementally update stored tables.

Late data is never dropped, and results do not depend on arrival order, batch size or restarts.
Each job stores its checkpoint and tables in ``<output_dir>/<job name>``, processes the data that
has arrived since that checkpoint, and returns its result table.
"""
