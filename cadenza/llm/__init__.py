"""Operators that prepare text corpora for language-model training.

``cadenza.llm.jobs`` holds the ``(spark, data_dir)`` entry points; every other module holds one
operator that takes and returns DataFrames.
"""
