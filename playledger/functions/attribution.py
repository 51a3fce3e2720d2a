"""Install counts for ad reports, based on each ad's attribution setting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.metrics import usable_count

# Ads API identifiers for the install action and the attribution windows.
INSTALL_ACTION = "mobile_app_install"
CLICK_WINDOW = "1d_click"
VIEW_WINDOW = "1d_view"
SKAN_WINDOW = "skan_click"

# Attribution settings for which installs are counted.
VIEW_AND_CLICK_SETTING = "1d_view_1d_click"
CLICK_SETTING = "1d_click"
SKAN_SETTING = "skan"
COUNTED_SETTINGS = [VIEW_AND_CLICK_SETTING, CLICK_SETTING, SKAN_SETTING]


def get_install_action(actions: Column) -> Column:
    """Return the first action whose type contains ``INSTALL_ACTION``, or null if there is none."""
    installs = F.filter(
        actions, lambda action: action["action_type"].contains(INSTALL_ACTION)
    )
    return F.get(installs, 0)


def get_window_conversions(action: Column, window: str) -> Column:
    """Return an action's conversion count for an attribution window, defaulting to 0."""
    return F.coalesce(usable_count(action[window]), F.lit(0))


def attributed_installs(action: Column, setting: Column) -> Column:
    """Compute the staging ``install`` string from an install action and attribution setting.

    Returns ``''`` if no install was reported and ``'0'`` for an uncounted setting.
    Returns null if the report lacks a window the setting requires and so cannot be staged.
    """
    click, view, skan = (
        usable_count(action[w]) for w in (CLICK_WINDOW, VIEW_WINDOW, SKAN_WINDOW)
    )
    view_and_click = F.coalesce(click + view, click, view)
    return (
        F.when(action.isNull(), "")
        .when(setting == VIEW_AND_CLICK_SETTING, view_and_click.cast("string"))
        .when(setting == CLICK_SETTING, F.coalesce(click.cast("string"), F.lit("")))
        .when(setting == SKAN_SETTING, skan.cast("string"))
        .otherwise("0")
    )
