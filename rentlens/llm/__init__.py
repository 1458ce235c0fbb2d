"""Text corpus preparation for language model training: filtering, deduplication, tokenization and layout.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD;
* each document is processed whole, so task memory is proportional to the longest document;
* ids may be null or duplicated, and duplicate rows get the same result;
* other columns pass through, except that an output column replaces an input column of the same name.
"""
