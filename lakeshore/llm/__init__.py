"""Preparing text corpora for language-model training: de-duplication, language
and quality scoring, main-text extraction, source mixing and sequence packing.

Nothing else in the library imports this subpackage. Every operator takes and
returns DataFrames; the ``*_job`` functions apply one operator to a landed table.
"""
