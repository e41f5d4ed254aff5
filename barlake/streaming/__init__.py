"""Structured Streaming jobs over landed record files.

Landed records arrive as files (Parquet, one row per CSV record with its
source path, record number and arrival time).  Each job reads them with
``readStream`` and a declared schema, keeps its progress in a checkpoint and
can be stopped and restarted without loading a file twice or skipping one.
"""
