"""Operators for preparing language-model training corpora.

Each module holds one operator over a table of documents (``doc_id, text, ...``)
or embeddings: byte-pair encoding, near-duplicate detection, licence, secret and
toxicity scans, language identification, quality rules, nearest-neighbour
search, sharding, packing, collocations, filter audits and web archives.  ``queries`` applies each to the tables of a folder.
"""
