"""PySpark jobs for polled weather and air-quality observations.

Replies from a weather provider are typed into an append-only raw table, bad replies are
set aside with a reason, and the raw table feeds marts, dashboard metrics, data-quality
reports and models, in batch and with Structured Streaming.
"""
