"""Readers and writers: raw feed tables, delimited text, JSON objects and the
run-scoped table store."""
