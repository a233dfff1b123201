"""Incremental ledger jobs on Structured Streaming."""

from eurotally.streaming.enrich import RestampStream, restamped_stream
from eurotally.streaming.ledger_stream import LedgerStream
from eurotally.streaming.lookups import FeedStream, FirstSeenLookup
from eurotally.streaming.windowed import WindowedMetricsStream, windowed_metrics

__all__ = ["LedgerStream", "FeedStream", "FirstSeenLookup", "WindowedMetricsStream",
           "windowed_metrics", "RestampStream", "restamped_stream"]
