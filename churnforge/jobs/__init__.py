"""End-to-end batch jobs. Each publishes one run to its output location and returns its main result.

A failed job publishes nothing; see `churnforge.sources.runs`. Use `python -m churnforge` to run a job on
an input path.
"""
