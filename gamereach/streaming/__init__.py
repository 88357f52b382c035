"""Structured Streaming versions of the activity, trial-log and dump jobs."""
