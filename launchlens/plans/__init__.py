"""Batch jobs that compose operators, validate the results and write to a warehouse.

Every job is idempotent: rerunning it after an interruption at any point produces the same tables.
"""
