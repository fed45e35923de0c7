"""Readers: registry tables, CSV delivery files, ZIP archives and stored listings."""
