"""Text corpus preparation for language models: cleaning, deduplication, scoring and tokenization.

Per-document operators map one column to another and do not affect other columns, regardless of
their names. Cross-document operators take a DataFrame and read only the columns they specify. All
operators treat null text as empty, invalid UTF-8 bytes as U+FFFD, and duplicate rows as separate
documents.
"""
