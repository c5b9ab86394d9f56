"""Structured Streaming jobs that incrementally update warehouse tables.

Events can arrive days or years late and none may be dropped, so a watermark could never safely
evict state. Instead, the jobs keep their state in date-partitioned warehouse tables, and each
micro-batch reads and rewrites only the affected partitions.
"""
