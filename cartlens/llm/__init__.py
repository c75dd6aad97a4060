"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents, web pages or vectors:
duplicate removal, scoring, mixing, packing, extraction and scanning.  Nothing
else in the library depends on this subpackage.
"""
