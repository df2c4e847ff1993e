"""Text corpus preparation for model training: filtering, deduplication, mixing, packing, sharding and search.

The operators take DataFrames with the standard column names (`doc_id`, `text`, `lang`, `source`). Unless documented
otherwise, each returns its input rows with columns added; an input column of the same name is overwritten and all
others pass through unchanged. Nothing outside this package depends on it.
"""
