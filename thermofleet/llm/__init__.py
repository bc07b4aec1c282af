"""Operators that turn a table of documents into training data for language models.

A document table has an integer `doc_id` and a string `text`. Unless noted otherwise, an operator:

- returns one row per input row, so empty input produces empty output;
- treats null text as an empty string and never truncates text;
- passes other columns through, overwriting any that share a name with an output column.
"""
