"""Whole jobs: each reads the stored tables of a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults the dashboard and the batch reports use.
"""
