"""Batch jobs: each takes a Spark session and a tables folder and returns a DataFrame."""
