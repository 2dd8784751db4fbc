"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames with ``doc_id`` and ``text`` (or ``page_id`` and ``html``) and
returns a DataFrame; its job of ``(spark, data_dir)`` applies it to a whole table of a folder.
"""
