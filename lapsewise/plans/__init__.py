"""Batch jobs.

Every job is called as ``job(spark, source, output=None)`` and returns its result. ``source`` is the
directory of input tables or delivered files. If an ``output`` directory is given, the job also publishes
its result and reports there. The ``*_sql`` modules hold DuckDB SQL reference queries for the tests.
"""
