"""Structured Streaming queries over the live feeds.

Each function returns a stream writer; ``feeds.start`` runs it indefinitely and ``feeds.run_available_now`` runs it
until all available data is processed. No query uses a watermark: alarms arrive days late and vehicle clocks reset,
and every alarm must be counted. Results are independent of micro-batch boundaries, and restarting from the
checkpoint neither loses nor duplicates rows.
"""
