"""Preparing text corpora for language-model training.

Each module holds one operator over tables of documents (or web pages): a general
function that takes DataFrames, and a ready-to-run job taking ``(spark, data_dir)``.
All of them work on whole texts and whole tables, and share these rules:

* a NULL text is an empty text, and an empty table gives an empty result;
* columns other than the documented inputs are ignored, whatever their names;
* repeated rows are each answered.
"""
