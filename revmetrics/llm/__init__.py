"""Operators that prepare web pages and documents as language-model training data.

Each module holds one operator on DataFrames of pages or documents;
``revmetrics.llm.queries`` applies them to whole tables of a folder.
"""
