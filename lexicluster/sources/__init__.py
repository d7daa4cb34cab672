"""Readers and writers: corpus lines, review records, text folders, JSON reports."""
