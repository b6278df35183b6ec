"""Named queries: each takes a SparkSession and the folder of the stored tables."""
