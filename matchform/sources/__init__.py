"""Readers and writers of the stored tables and fetched pages."""
