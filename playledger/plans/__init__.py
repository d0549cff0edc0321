"""Batch jobs, grouped by subject area.

Each subpackage exports its jobs as functions of ``(spark, location)`` that return a DataFrame. A
``.sql`` file named after a job holds the equivalent plain SQL query (see ``playledger.sql``).
"""
