"""The reports and jobs. Each report is a function from DataFrames to a DataFrame.

Reports aggregate the fact rows by ``city_id`` first and only then join the
city dimension, so the large table is reduced by a partial aggregate before
any join; groupings by city name fold those per-id aggregates.
"""
