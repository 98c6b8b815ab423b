"""Incremental monitoring and scoring of arriving transaction files."""
