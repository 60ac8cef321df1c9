"""Structured Streaming jobs that incrementally update tables as files arrive.

Logs, revisions and reports can arrive weeks or years late and must still be processed, so no job
sets a watermark or keeps state on executors. Each micro-batch is aggregated or deduplicated and
merged into the affected partitions of the target table.
"""
