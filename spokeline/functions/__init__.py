"""Column expressions shared by training and scoring.

Each function takes column names and returns a ``Column`` that uses only built-in Spark functions.
"""
