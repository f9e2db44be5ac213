"""End-to-end jobs: each takes a SparkSession and the folder holding the input tables,
applies the game's configured settings, and returns the result as a DataFrame."""
