"""Reports and audits over the stored tables, as of any snapshot day."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.audits import ads, snapshots
from playledger.audits.spellings import find_alias_candidates
from playledger.models import regressions
from playledger.models.budget import plan_budget
from playledger.models.forecast import forecast_states
from playledger.operators.activity import players
from playledger.operators.cost import prepare_report_costs
from playledger.operators.registry import users
from playledger.plans.layouts import ADS_COST, ADS_STAGING, USER_ACTIVITY, USER_REGISTRY
from playledger.reports import (
    acquisition,
    campaigns,
    engagement,
    registrations,
    retention,
)
from playledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Stored:
    """Input DataFrames for the reports, read from a warehouse."""

    warehouse: Warehouse
    day: date

    @property
    def staging(self) -> DataFrame:
        """All staged rows."""
        return self.warehouse.table(ADS_STAGING).read()

    @property
    def registry(self) -> DataFrame:
        """All registry snapshots."""
        return self.warehouse.table(USER_REGISTRY).read()

    @property
    def activity(self) -> DataFrame:
        """All activity snapshots."""
        return self.warehouse.table(USER_ACTIVITY).read()

    @property
    def costs(self) -> DataFrame:
        """Cost rows up to and including ``day``."""
        return prepare_report_costs(self.warehouse.table(ADS_COST).read()).filter(
            F.col("day") <= self.day
        )

    @property
    def users(self) -> DataFrame:
        """Users in the registry snapshot for ``day``."""
        return users(self.registry, self.day)

    @property
    def players(self) -> DataFrame:
        """Players in the activity snapshot for ``day``."""
        return players(self.activity, self.day)


REPORTS: dict[str, Callable[[Stored], DataFrame]] = {
    "campaign-kpis": lambda inputs: campaigns.compute_daily_kpis(inputs.costs),
    "audience-costs": lambda inputs: campaigns.build_audience_cube(inputs.costs),
    "rolling-install-cost": lambda inputs: campaigns.compute_rolling_install_cost(
        inputs.costs
    ),
    "unusual-spend": lambda inputs: campaigns.detect_spend_anomalies(inputs.costs),
    "weekly-leaders": lambda inputs: campaigns.get_weekly_top_campaigns(inputs.costs),
    "registration-costs": lambda inputs: acquisition.compute_registration_costs(
        inputs.costs, inputs.users
    ),
    "retained-player-costs": lambda inputs: acquisition.compute_retained_player_costs(
        inputs.costs, inputs.players, inputs.day
    ),
    "organic-registrations": lambda inputs: regressions.estimate_organic_registrations(
        inputs.costs, inputs.users
    ),
    "budget": lambda inputs: plan_budget(inputs.costs, inputs.players, inputs.day),
    "growth": lambda inputs: registrations.compute_daily_growth(inputs.users),
    "game-overlap": lambda inputs: registrations.compute_game_overlap(inputs.users),
    "retention": lambda inputs: retention.compute_cohort_retention(inputs.players),
    "retention-curve": lambda inputs: regressions.fit_retention_power_law(
        inputs.players
    ),
    "survival": lambda inputs: retention.compute_survival_curve(inputs.players),
    "growth-accounting": lambda inputs: retention.compute_growth_accounting(
        inputs.players, inputs.day
    ),
    "active-users": lambda inputs: engagement.compute_rolling_active_users(
        inputs.players, inputs.day
    ),
    "profiles": lambda inputs: engagement.build_activity_profiles(inputs.players),
    "engagement": lambda inputs: engagement.compute_active_days_histogram(
        inputs.players
    ),
    "lapsed-accounts": lambda inputs: engagement.find_lapsed_accounts(
        inputs.players, inputs.day
    ),
    "forecast": lambda inputs: forecast_states(inputs.players, inputs.day),
    "registry-changes": lambda inputs: snapshots.diff_registry_snapshots(
        inputs.registry
    ),
    "registry-vs-activity": lambda inputs: snapshots.reconcile_registry_with_activity(
        inputs.registry, inputs.activity
    ),
    "bitmap-violations": lambda inputs: snapshots.find_bitmap_violations(
        inputs.activity
    ),
    "repeated-staging": lambda inputs: ads.find_duplicate_staging_rows(inputs.staging),
    "unreadable-staging": lambda inputs: ads.find_unparseable_staging_values(
        inputs.staging
    ),
    "misspelt-games": lambda inputs: find_alias_candidates(
        inputs.staging, inputs.registry
    ),
}
