"""Readers and writers: landed records and CSV snapshots, provider bars, stored tables."""
