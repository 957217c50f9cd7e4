"""Readers and writers: source tables, landed portal files, CSV extracts."""
