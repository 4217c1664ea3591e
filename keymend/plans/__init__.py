"""Batch jobs and reports, with one package per subject area.

In each package, the transformation modules take and return DataFrames. ``queries`` binds them to
a directory of extracts, and ``expected_sql`` provides reference DuckDB SQL for the tests.

A query with an ``output`` parameter is a job: it publishes its tables there, or to the workspace
by default, and is safe to rerun after an interruption. The others are reports and publish nothing.
"""
