"""Readers and writers: declared-schema table scans, point documents, CSV."""
