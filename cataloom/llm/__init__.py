"""Operators that turn crawled pages and documents into training data for language models.

All operators follow the same conventions. Texts are processed in full, and null text is treated as empty.
Duplicate rows are preserved. Operators that add columns overwrite input columns of the same name and pass
the rest through; operators with their own output schema ignore extra columns. Empty input produces an
empty DataFrame with the usual output schema.
"""
