"""Preparation of text corpora for language-model training: scoring, filtering, de-duplication and packing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (or ``page_id`` and ``url``), reads only
those columns, and returns a DataFrame.  ``queries`` applies each operator to whole tables.
"""
