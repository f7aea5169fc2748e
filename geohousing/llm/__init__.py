"""Operators that prepare text corpora for training language models.

Nothing outside this package imports it. Every operator takes DataFrames and ignores
columns that it doesn't need; ``geohousing.llm.queries`` applies each to a folder of tables.
"""
