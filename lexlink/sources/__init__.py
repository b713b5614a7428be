"""Readers and writers: side tables, plain text lines and key<TAB>value files."""
