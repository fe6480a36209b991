"""Operations for preparing language-model training data.

Each module holds one operation on DataFrames plus the job that applies it to
a folder of tables (``documents``, ``embeddings``, ``pages``,
``conversations``).  Nothing else in the library depends on this subpackage.
"""
