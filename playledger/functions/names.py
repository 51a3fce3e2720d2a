"""Extraction of the game and OS from campaign, ad and platform names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Campaigns are named "OS-Game-Country-Goal" and ads end in " - OS". Only the game must be ASCII.
CAMPAIGN_OS_PATTERN = r"^([\p{L}\p{N}_]++)-"
CAMPAIGN_GAME_PATTERN = r"-([A-Za-z0-9_]++)-"
AD_NAME_OS_PATTERN = r"- ([\p{L}\p{N}_]++)"

# Maps the platforms reported by game servers to OS codes.
PLATFORM_OS = {"android": "gp", "ios": "ios"}

Aliases = Mapping[str, str]


def os_from_campaign(campaign_name: Column) -> Column:
    """Extract the lowercase OS: the leading word of a campaign name, if a hyphen follows it."""
    return _extract_lowercase(campaign_name, CAMPAIGN_OS_PATTERN)


def os_from_ad_name(ad_name: Column) -> Column:
    """Extract the lowercase OS: the first word of an ad name that follows a hyphen and a space."""
    return _extract_lowercase(ad_name, AD_NAME_OS_PATTERN)


def os_from_platform(platform: Column) -> Column:
    """Map a reported platform to its OS code. The match is exact, so ``Android`` returns null."""
    return _look_up(platform, PLATFORM_OS)


def game_from_campaign(campaign_name: Column) -> Column:
    """Extract the lowercase game name: the first word between hyphens in a campaign name."""
    return _extract_lowercase(campaign_name, CAMPAIGN_GAME_PATTERN)


def resolve_game_alias(game_name: Column, aliases: Aliases | None) -> Column:
    """Map the misspellings in ``aliases`` to canonical game names, leaving other names unchanged."""
    return F.coalesce(_look_up(game_name, aliases), game_name) if aliases else game_name


def _extract_lowercase(text: Column, pattern: str) -> Column:
    return F.lower(F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")))


def _look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    entries = [F.lit(text) for entry in mapping.items() for text in entry]
    return F.try_element_at(F.create_map(*entries), key)
