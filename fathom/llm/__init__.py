"""Preparing text for language-model training: scoring, cleaning, deduplicating, packing and archiving documents.

Every module offers DataFrame functions with column-name parameters, and one ready job over the raw tables that
takes ``(spark, base_dir)``. The functions return only the columns they name, so extra input columns never clash;
a null text counts as an empty one.
"""
