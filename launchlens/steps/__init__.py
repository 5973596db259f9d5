"""Intermediate job results, exposed as named queries for debugging.

Use these to inspect the data after each step and trace an incorrect value to its source. They call
the same functions as the jobs and contain no business logic of their own.
"""
