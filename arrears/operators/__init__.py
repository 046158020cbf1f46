"""Reports and maintenance operators: DataFrames in, lazy DataFrame out.

Operators never collect rows, read the clock or touch storage; report
dates are parameters and every aggregate runs on the executors.
"""
