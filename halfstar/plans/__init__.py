"""Batch jobs.

A job takes a session and the folder of input tables, and returns its result as a DataFrame. One that publishes
tables also takes an output folder. Each ``*_sql`` module restates its neighbour's results in plain DuckDB SQL,
which the tests compare them with.
"""
