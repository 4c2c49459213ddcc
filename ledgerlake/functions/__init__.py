"""Column expressions shared by the batch and streaming jobs.

Each function takes column names (or SQL expressions) and returns a native Spark expression, so
each rule is defined once and no Python UDFs are needed.
"""
