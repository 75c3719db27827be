"""Feed definitions: which rows each feed extracts and how it maps them to documents."""

from haulcast.feeds.base import Feed
from haulcast.feeds.milestone import MilestoneFeed
from haulcast.feeds.trace import TraceFeed

TRACE = TraceFeed()
MILESTONE = MilestoneFeed()
FEEDS: dict[str, Feed] = {feed.name: feed for feed in (TRACE, MILESTONE)}

__all__ = ["FEEDS", "MILESTONE", "TRACE", "Feed"]
