"""Live monitors built on Structured Streaming.

The monitors use no watermarks, so rows that arrive days late are still counted. Results are independent of input
order, micro-batch boundaries and restarts.
"""
