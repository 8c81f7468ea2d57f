"""Text corpus preparation for language model training: scanning, scoring, deduplication, mixing and encoding.

Operators take a DataFrame with a ``text`` column. Those that compare rows with each other also need an integer
``doc_id``. Null text is always treated as an empty string, and every text is processed in full without truncation.
"""
