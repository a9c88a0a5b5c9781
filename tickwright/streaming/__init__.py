"""Structured Streaming jobs over landed files and archived ticker responses.

Every job reads a file stream with a fixed schema, records progress in a
checkpoint folder and writes to its output folder so that a stop and restart
neither loses nor repeats rows. Sinks written from ``foreachBatch`` key their
files by batch id, so a batch replayed after a failure overwrites itself.
"""
