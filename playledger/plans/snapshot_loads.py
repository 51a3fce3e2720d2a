"""Load jobs for the user registry and activity tables. Each returns the table it wrote."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame

from playledger.days import ONE_DAY, REPORTING_ZONE, Day, day_range, run_day
from playledger.operators.activity import (
    build_activity_from_logins,
    build_next_activity_snapshot,
    backfill_activity,
    players,
    validate_bitmaps,
)
from playledger.operators.events import (
    get_first_registrations,
    filter_log_by_date_range,
    parse_events,
    get_valid_events,
)
from playledger.operators.registry import (
    build_next_registry_snapshot,
    backfill_registry,
    filter_by_games,
    to_registry_snapshot,
)
from playledger.operators.screening import filter_rejected
from playledger.plans import layouts
from playledger.plans.load_log import LoadLog
from playledger.schemas import USER_KEYS
from playledger.sources.scratch import cached
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class MissingSnapshotError(RuntimeError):
    """Raised when a required snapshot is missing and continuing would permanently lose users."""


def load_registry_day(
    warehouse: Warehouse,
    register_log: DataFrame,
    day: Day,
    games: Sequence[str] | None = None,
    zone: str = REPORTING_ZONE,
    allow_gap: bool = False,
) -> Table:
    """Overwrite a registry partition with the previous day's users plus new registrations.

    Only users of ``games`` are included.
    """
    day = run_day(day)
    registry = warehouse.table(layouts.USER_REGISTRY)
    previous_snapshot = filter_by_games(
        _read_base_snapshot(registry, day - ONE_DAY, allow_gap), games
    )
    events = parse_events(
        filter_log_by_date_range(filter_by_games(register_log, games), day, day, zone),
        zone,
    )
    with cached(events.select(USER_KEYS)) as registrations:
        # count() materializes the cache, giving Spark size statistics to decide on a broadcast.
        logger.info("%d registrations on %s", registrations.count(), day)
        registry.replace_day(
            build_next_registry_snapshot(previous_snapshot, registrations, day), day
        )
    return registry


def load_activity_day(
    warehouse: Warehouse,
    login_log: DataFrame,
    day: Day,
    games: Sequence[str] | None = None,
    zone: str = REPORTING_ZONE,
    allow_gap: bool = False,
) -> Table:
    """Overwrite the activity partition for ``day``. Requires that day's registry snapshot."""
    day = run_day(day)
    activity = warehouse.table(layouts.USER_ACTIVITY)
    registry = warehouse.table(layouts.USER_REGISTRY)
    previous_snapshot = filter_by_games(
        _read_base_snapshot(activity, day - ONE_DAY, allow_gap), games
    )
    registered_users = filter_by_games(
        _read_base_snapshot(registry, day, allow_gap), games
    )
    logins = _get_events_between(filter_by_games(login_log, games), day, day, zone)
    activity.replace_day(
        build_next_activity_snapshot(previous_snapshot, logins, registered_users, day),
        day,
    )
    return activity


def load_registry_days(
    warehouse: Warehouse,
    register_log: DataFrame,
    base: Day,
    last: Day,
    games: Sequence[str] | None = None,
    zone: str = REPORTING_ZONE,
    days_per_step: int = 7,
    allow_gap: bool = False,
) -> Table:
    """Backfill registry snapshots after ``base`` through ``last``, each with one row per user.

    As in the daily load, the new partitions contain only users of ``games``.
    """
    base, last = run_day(base), run_day(last)
    register_log = filter_by_games(register_log, games)
    load_log = LoadLog(
        warehouse, layouts.USER_REGISTRY, _backfill_job_name(base, games)
    )

    def build_batch(start_date: date, end_date: date) -> DataFrame:
        previous_snapshot = filter_by_games(
            _read_base_snapshot(load_log.table, start_date - ONE_DAY, allow_gap), games
        )
        return backfill_registry(
            previous_snapshot,
            _get_events_between(register_log, start_date, end_date, zone),
            start_date,
            end_date,
        )

    return _resume_backfill(load_log, base, last, days_per_step, build_batch)


def load_activity_days(
    warehouse: Warehouse,
    register_log: DataFrame,
    login_log: DataFrame,
    base: Day,
    last: Day,
    games: Sequence[str] | None = None,
    zone: str = REPORTING_ZONE,
    days_per_step: int = 7,
    allow_gap: bool = False,
) -> Table:
    """Backfill activity snapshots after ``base`` through ``last``, each with one row per player.

    Rows in ``base`` with a missing uid or an invalid bitmap are quarantined, not carried forward.
    Users already in that day's registry are not treated as new if they register again.
    As in the daily load, the new partitions contain only players of ``games``.
    """
    base, last = run_day(base), run_day(last)
    register_log, login_log = filter_by_games(register_log, games), filter_by_games(
        login_log, games
    )
    load_log = LoadLog(
        warehouse, layouts.USER_ACTIVITY, _backfill_job_name(base, games)
    )
    registered_users = _read_base_snapshot(
        warehouse.table(layouts.USER_REGISTRY), base, allow_gap
    )

    def build_batch(start_date: date, end_date: date) -> DataFrame:
        previous_snapshot = filter_by_games(
            _read_base_snapshot(load_log.table, start_date - ONE_DAY, allow_gap), games
        )
        if start_date - ONE_DAY == base:
            quarantine = warehouse.table(layouts.REJECTED_ACTIVITY)
            quarantine.replace_day(
                filter_rejected(validate_bitmaps(previous_snapshot)), base
            )
        return backfill_activity(
            players(previous_snapshot, start_date - ONE_DAY),
            registered_users,
            _get_events_between(register_log, start_date, end_date, zone),
            _get_events_between(login_log, start_date, end_date, zone),
            start_date,
            end_date,
        )

    return _resume_backfill(load_log, base, last, days_per_step, build_batch)


def rebuild_from_logs(
    warehouse: Warehouse,
    register_log: DataFrame,
    login_log: DataFrame,
    day: Day,
    zone: str = REPORTING_ZONE,
) -> Table:
    """Rebuild both snapshots for ``day`` from the full logs alone; return the activity table."""
    day = run_day(day)
    registry = warehouse.table(layouts.USER_REGISTRY)
    first_registrations = get_first_registrations(
        _get_events_between(register_log, None, day, zone)
    )
    registry.replace_day(to_registry_snapshot(first_registrations, day), day)
    activity = warehouse.table(layouts.USER_ACTIVITY)
    logins = _get_events_between(login_log, None, day, zone)
    activity.replace_day(
        build_activity_from_logins(registry.read_day(day), logins, day), day
    )
    return activity


def _backfill_job_name(base: date, games: Sequence[str] | None) -> str:
    """Build a job name that scopes backfill progress to one base snapshot and set of games."""
    return f"catch-up from {base}" + ("" if games is None else f" for {sorted(games)}")


def _get_events_between(
    event_log: DataFrame, first: date | None, last: date, zone: str
) -> DataFrame:
    return get_valid_events(
        filter_log_by_date_range(event_log, first, last, zone), zone
    )


def _read_base_snapshot(table: Table, day: date, allow_gap: bool) -> DataFrame:
    """Read the base snapshot for an incremental load.

    Unless ``allow_gap`` is set, it may be missing only on a first run, when no older one exists.
    """
    if not allow_gap:
        stored_days = table.days()
        if stored_days and stored_days[0] < day and day not in stored_days:
            raise MissingSnapshotError(
                f"{table.name} has older days but not {day}; build or restore that day first"
            )
    return table.read_day(day)


def _resume_backfill(
    load_log: LoadLog,
    base: date,
    last: date,
    days_per_step: int,
    build_batch: Callable[[date, date], DataFrame],
) -> Table:
    """Backfill in batches from the first incomplete day, recording progress after each write."""
    requested_days = day_range(base + ONE_DAY, last)
    completed_days = load_log.complete(requested_days)
    pending_days = list(dropwhile(lambda day: day in completed_days, requested_days))
    load_log.forget(pending_days)
    for offset in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[offset : offset + days_per_step]
        load_log.table.replace_days(
            build_batch(batch_days[0], batch_days[-1]), batch_days
        )
        load_log.record(batch_days)
    return load_log.table
