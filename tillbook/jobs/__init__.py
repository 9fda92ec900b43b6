"""Batch jobs that validate inputs, run plans and write the results.

A job takes ``(spark, data_dir, output)`` and returns its main result. CSV exports go to
``<output>/<name>`` and published tables to ``<output>/tables/<name>``, where a rerun replaces each
with a new version. Without an output location, a job does a dry run and writes temporary files
that last only for the lifetime of the application.
"""
