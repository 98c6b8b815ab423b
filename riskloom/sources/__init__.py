"""Readers and writers of transaction tables, reports and model bundles."""
