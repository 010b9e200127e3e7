"""Readers and writers: log files, input tables, settings, scratch space and output tables."""
