"""Data quality reports for loads, stored tables and metric definitions."""
