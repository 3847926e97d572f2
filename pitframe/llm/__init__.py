"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or pages: quality voting,
balanced shards, exact and near duplicates, repeated passages, benchmark leaks,
language, main text of web pages, URL verdicts and subword encoding. ``queries``
applies them to a folder of landed tables. Every operator reads whole texts of all
rows, returns only the columns it names, and ignores any other input column.
"""
