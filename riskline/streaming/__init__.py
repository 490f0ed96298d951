"""Structured Streaming versions of the loading and reporting jobs.

Every stream keeps its progress in a checkpoint folder under the shared checkpoint
root, so a stopped job resumes where it left off without losing or repeating input.
``start_*`` functions return the running ``StreamingQuery``; the ``(spark, tables_dir)``
jobs process everything available now and return the resulting table.
"""
