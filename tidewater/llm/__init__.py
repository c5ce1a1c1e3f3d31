"""Operators for preparing language-model training text at corpus scale.

Each operator module takes DataFrames and returns DataFrames; ``jobs`` binds them to the tables
of a folder.  The corpus table is ``documents(doc_id, text, lang, source, n_chars)``.
"""
