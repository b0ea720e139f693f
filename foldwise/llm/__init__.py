"""Text corpus preparation for language-model training: filter, deduplicate, decontaminate, tokenize, pack and shard.

Each operator takes DataFrames and lists its input columns in its docstring. ``jobs`` applies the operators to the
stored tables. Nothing else in the library depends on this subpackage.
"""
