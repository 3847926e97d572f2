"""Readers and writers: landed tables, holdings CSV text, keyed stores, CSV and JSON files."""
