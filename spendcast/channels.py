"""Advertising channels used by the revenue model, and their identifiers in each table."""

from typing import NamedTuple


class MarketingChannel(NamedTuple):
    """A channel's identifiers: spend value or feature column, budget column, code and display label."""

    spend: str
    budget: str
    code: str
    label: str


# Ordered to match the model's features.
CHANNELS = (
    MarketingChannel("search_engine", "searchengine", "SEARCHENGINE", "Search engine"),
    MarketingChannel("social_media", "socialmedia", "SOCIALMEDIA", "Social media"),
    MarketingChannel("video", "video", "VIDEO", "Video"),
    MarketingChannel("email", "email", "EMAIL", "Email"),
)

SPEND_COLUMNS = tuple(channel.spend for channel in CHANNELS)
BUDGET_COLUMNS = tuple(channel.budget for channel in CHANNELS)
CHANNEL_CODES = tuple(channel.code for channel in CHANNELS)
