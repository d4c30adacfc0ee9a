"""Operators that prepare large text corpora for language-model training.

Every operator takes DataFrames with at least ``doc_id`` and ``text`` (extra
columns are ignored or passed through) and stands on its own; each module also
holds the job ``(spark, data_dir) -> DataFrame`` that applies its operator to
the ``documents`` or ``conversations`` table of a data folder.
"""
