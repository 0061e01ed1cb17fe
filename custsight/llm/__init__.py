"""Preparing text corpora for language-model training.

Every module holds one operator with a general interface; ``corpus_jobs`` holds
the jobs ``(spark, base) -> DataFrame`` that apply them to whole tables.
"""
