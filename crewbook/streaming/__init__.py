"""Streaming jobs that consume live feeds. Each resumes from its output folder on restart.

Records can arrive months late and must still be processed, so no job sets a watermark. State with
one row per employee is kept in Spark's state store. State that grows with the feed is kept in
partitioned tables instead, and each micro-batch reads only the partitions it affects.
"""
