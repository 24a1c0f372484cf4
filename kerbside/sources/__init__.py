"""Readers and writers: declared-schema table scans, CSV binding by header,
image listings and the table sinks the jobs publish to."""
