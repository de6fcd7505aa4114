"""Structured Streaming versions of the recurring loads."""

from lakeshore.streaming.loads import (read_landing, read_mart, stream_append_load, stream_daily_orders,
                                       stream_flatten_payloads)

__all__ = ["read_landing", "read_mart", "stream_append_load", "stream_daily_orders", "stream_flatten_payloads"]
