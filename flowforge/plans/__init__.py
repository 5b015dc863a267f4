"""End-to-end jobs. Each job function takes a SparkSession and the folder holding the input tables."""
