"""Runnable jobs: each takes a SparkSession and the folder holding the
project's tables (``ticker_listing``, ``price_payloads``, ``ticker_values``,
``ticker_metadata``, ``daily_bars``, ``stock_splits``) and returns its
result as a DataFrame.  Jobs that maintain tables write them to a fresh
folder under the session's shared work root and return what they wrote.
"""
