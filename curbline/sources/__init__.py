"""Readers and writers: vendor folders, JSON documents, tables, exports and databases."""
