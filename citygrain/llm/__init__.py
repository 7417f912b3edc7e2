"""Prepare a text corpus for training language models: filter, deduplicate, mix, tokenize and pack it.

The operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. The rest of the
library does not depend on this package.
"""
