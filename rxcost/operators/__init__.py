"""Relational operators built from Spark DataFrame primitives.

Key-detecting enrichment joins, salted fan-out joins, exact skew-safe top-k,
effective-dated range joins, gap sessionization, connected components and
reproducible stratified sampling.
"""
