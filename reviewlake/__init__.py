"""reviewlake: batch and streaming analytics over business, review and user records on Spark.

The library loads `::`-delimited dumps whose records span several lines, keeps a typed entity
store, and answers questions about businesses, reviews and reviewers with DataFrame plans that
Catalyst optimizes and Spark runs in parallel.
"""

__all__ = ["schema"]
