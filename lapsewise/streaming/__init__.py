"""Incremental jobs built on Structured Streaming.

Each job is called like a batch job, processes the files that have arrived since its last run with the same
``output``, and returns its current table. Results never depend on arrival order or micro-batch boundaries:
no job uses a watermark, because late data must always be included.
"""
