"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and, at its end, a
thin job ``(spark, folder) -> DataFrame`` that runs it over the landed tables.
"""
