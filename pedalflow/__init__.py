"""pedalflow: Spark jobs for bike-share trip studies, message feeds and event-log audits.

Every query is a function from a SparkSession and a data folder (or from DataFrames) to a lazy
DataFrame. The heavy lifting is plain DataFrame work (filters, grouped aggregates, windows, joins)
so that Catalyst pushes filters into the Parquet scans and aggregates partially before shuffling.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
