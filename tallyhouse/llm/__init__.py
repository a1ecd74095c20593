"""Text corpus preparation for language model training.

Cleaning is in ``toxicity``, ``line_dedup``, ``simhash`` and ``language``; dataset assembly and
storage in ``mixing``, ``sharding``, ``bpe`` and ``token_files``; embedding search in ``ball_tree``
and ``hilbert``. ``jobs`` applies each to the tables in a source directory. The rest of the library
does not depend on this package.

An operator's output column overwrites any input column of the same name. All other input columns
are left unchanged, regardless of their names.
"""
