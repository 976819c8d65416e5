"""gridline: a Spark-native racing data warehouse.

Normalises landed timing feeds into typed season stores, merges the stores
into one warehouse, audits it, and answers cube, rule-mining, clustering and
pit-strategy questions over it. Every job takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
