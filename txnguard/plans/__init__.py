"""Bounded jobs and the query set, each a plain function over DataFrames or paths."""
