"""Readers and writers: tables, the event feed, the lake and the logs."""
