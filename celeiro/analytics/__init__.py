"""Analyses over the star schema.

Each analysis is a transformation from fact tables to a DataFrame, paired with a job that takes ``(spark, folder)``
and runs it on a lakehouse root or directly on a landing folder.
"""
