"""Readers and writers: activity scans, saved factor models, logs and dumps."""
