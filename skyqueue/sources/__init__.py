"""Readers and writers for request files, tables, masks, CSV dumps and SQL databases."""
