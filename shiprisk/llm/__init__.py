"""Prepare text corpora for training language models: filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with the columns ``doc_id`` (bigint) and ``text`` (string). Unless documented
otherwise, they return one row per input row, including duplicates, so empty input produces empty output. Text is never
truncated and null text is treated as empty. Other columns pass through unless an output column has the same name.

Nothing else in the library depends on this package.
"""
