"""Operations for preparing text corpora: tokens, duplicates, filters, mixing, shards.

Every operator takes DataFrames and returns DataFrames.  Nothing outside this
subpackage imports it.
"""
