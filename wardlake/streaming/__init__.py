"""Structured Streaming jobs that incrementally update lake tables from live feeds.

Clinical events can arrive weeks late and must not be dropped, so a watermark cannot bound the
state store. These jobs keep their state in the lake instead. Each micro-batch is pre-aggregated,
reads only the affected part of the target table, and writes only changed rows. Every write records
its batch id, so replaying a batch after a restart is idempotent.
"""
