"""Preparing text corpora for language-model training.

Operators over DataFrames of documents, web pages and conversations: quality
rules, near-duplicate and repeated-passage removal, benchmark
decontamination, personal-data detection, HTML extraction, chat formatting,
tokenization and keyed token storage. ``jobs`` holds the runnable queries.
"""
