"""Readers and writers: landed CSV snapshots, ticker payload archives, the processed table."""
