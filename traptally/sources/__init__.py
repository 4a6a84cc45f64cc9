"""Readers and writers: typed table scans, CSV exports with JSON cells, flat vote files."""
