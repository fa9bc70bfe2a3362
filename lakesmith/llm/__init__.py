"""Operators for preparing text corpora: quality scoring, archives, search,
near-duplicate joins, source mixing, fingerprints, language-model scoring, chat
threads, sharding and byte-pair encoding. Each module holds one operator over
DataFrames and the report that applies it to a tables folder."""
