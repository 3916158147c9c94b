"""Long-running Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. Each
``stream_*`` function replays stored tables through one of them and returns its final result.

No job sets a watermark. A booking can conflict with a stay of any age and a row may arrive years
late, so state must never expire and late data must never be dropped. Rows are deduplicated against
the tables already written; streaming ``dropDuplicates`` would send all copies of a row to one task.
"""
