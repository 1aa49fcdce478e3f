"""Batch jobs.

Each module contains DataFrame transformations, which implement the logic, and jobs that run them on an input
folder. A job takes `(spark, folder)`, plus an optional `output_root` if it writes tables.
"""
