"""Corpus preprocessing for language-model training. Nothing else in the library imports this.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``; web page
operators take ``page_id``, ``url`` and ``html``. Unless documented otherwise, an operator treats
null text as empty, never truncates text, returns one row per input row (including duplicate rows
and null ids), returns no rows for empty input, and ignores all other columns regardless of their
names.
"""
