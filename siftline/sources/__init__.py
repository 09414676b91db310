"""Readers and writers for tables, CSV files, keyed lists, models, bundles and the journal."""
