"""Readers, writers and raw-record parsers."""
