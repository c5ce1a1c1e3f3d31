"""Structured Streaming jobs over topic copies and landing folders.

Sources are Spark file streams of the message envelope (topic, part_id, log_offset, msg_key,
msg_value, ts) or of landing rows; with a broker connector installed, ``format("kafka")`` yields
the same envelope after renaming.  Every job keeps its position in a checkpoint folder, so a
restart with the same folder continues where the last completed batch ended.
"""
