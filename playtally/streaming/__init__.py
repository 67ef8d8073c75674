"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because clients upload days late and late data must never be dropped. State
that grows with players or dates is kept in Spark's state store or a keyed table. For state that
grows with events, jobs use the output table itself and read only the dates present in the batch.
"""
