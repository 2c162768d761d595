"""Whole jobs over a folder of collection tables: each reads its inputs, runs on Spark and returns or writes its result."""
