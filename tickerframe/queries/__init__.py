"""Predefined queries. Each takes a SparkSession and a landing directory, and returns a DataFrame.

Queries run the operators and jobs with the default settings. Any tables they write go to a new
warehouse in the cluster's shared directory. To write elsewhere, call the underlying job in ``plans``.
"""
