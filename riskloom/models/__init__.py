"""Model fitting and optimization.

Spark handles partitioning, joins and aggregation; NumPy does the numerical work on one bounded
chunk at a time, such as a batch of symbols or one portfolio's returns.
"""
