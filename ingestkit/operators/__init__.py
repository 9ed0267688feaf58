"""Operators over DataFrames and tables: writes, counts, audit rows, archiving, merges, sizing."""
