"""Structured Streaming versions of the warehouse's loads.

No query uses a watermark, because late data must never be dropped. Keyed state is stored in the
warehouse tables, and every micro-batch is an idempotent merge, so restarting from a checkpoint
causes no data loss or duplicates.
"""
