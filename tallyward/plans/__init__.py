"""Batch jobs, organised by domain.

A job is a function that takes a SparkSession, a data directory and keyword settings, and returns a DataFrame.
Jobs that publish tables also take ``target``, a warehouse directory; if it is omitted, they create a new warehouse
in the cluster's shared directory. The DataFrame transformations that the jobs use are defined alongside them.
"""
