"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns a DataFrame. Most
jobs have a companion DataFrame transformation that can be reused on other inputs.
"""
