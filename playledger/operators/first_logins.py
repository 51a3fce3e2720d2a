"""Match registrations to subsequent logins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import seconds_between, time_slot
from playledger.operators.joins import salted_join
from playledger.schemas import ACCOUNT_KEYS
from playledger.sources.scratch import materialize


def get_first_and_return_logins(
    registrations: DataFrame, logins: DataFrame
) -> DataFrame:
    """Return each account's earliest registration, first login since, and first login on a later day.

    The salted join makes an extra pass to count keys, so logins are materialized to parse them once.
    """
    time = F.col("time")
    parsed_logins = materialize(
        logins.select(*ACCOUNT_KEYS, "time", "day"), "parsed-logins"
    )
    accounts = registrations.groupBy(ACCOUNT_KEYS).agg(
        F.min(time).alias("registered_at"), F.min("day").alias("reg_date")
    )
    first_logins = (
        salted_join(parsed_logins, accounts, ACCOUNT_KEYS, "inner")
        .filter(time >= F.col("registered_at"))
        .groupBy(ACCOUNT_KEYS)
        .agg(
            F.min(time).alias("first_login"),
            F.min(F.when(F.col("day") > F.col("reg_date"), time)).alias("first_return"),
        )
    )
    return (
        accounts.drop("reg_date")
        .join(first_logins, ACCOUNT_KEYS, "left")
        .withColumn(
            "delay_seconds",
            seconds_between(F.col("registered_at"), F.col("first_login")),
        )
    )


def get_logins_near_registration(
    registrations: DataFrame, logins: DataFrame, seconds: int
) -> DataFrame:
    """Return the distinct logins in a time slot in which their account registered, or the next slot.

    Slots are ``seconds`` long, so no other login can follow a registration within ``seconds``. Uses
    an inner join because Spark would repeat a semi join for each branch of a union of logins.
    """
    slot = time_slot(F.col("time"), max(seconds, 1))
    registration_slots = registrations.select(
        *ACCOUNT_KEYS, slot.alias("slot")
    ).distinct()
    candidate_slots = registration_slots.withColumn(
        "slot", F.explode(F.array("slot", F.col("slot") + 1))
    )
    login_slots = logins.select(*ACCOUNT_KEYS, "time", slot.alias("slot"))
    matched = salted_join(
        login_slots, candidate_slots, [*ACCOUNT_KEYS, "slot"], "inner"
    )
    return matched.select(*ACCOUNT_KEYS, "time").distinct()


def next_login_within(
    registrations: DataFrame, logins: DataFrame, seconds: int
) -> DataFrame:
    """Match each registration to its account's first login 0 to ``seconds`` seconds later, or null.

    This is a forward as-of join. A range join would pair every registration of a hot account with
    every login, and a window per account would sort all its logins in one task. Instead, events are
    sorted only within each second, and each second with a registration gets a lookahead row with
    the first login after that second. The lookahead covers the current time slot and the next, each
    ``seconds`` long.

    Both inputs are read twice, so prefilter a large log with ``get_logins_near_registration`` and
    cache the result first.
    """
    events = (
        logins.select(*ACCOUNT_KEYS, "time")
        .withColumn("login", F.col("time"))
        .unionByName(
            registrations.select(*ACCOUNT_KEYS, "time"), allowMissingColumns=True
        )
        .withColumn("second", F.unix_seconds("time"))
    )
    is_registration = F.col("login").isNull()
    slot = F.floor(F.col("second") / max(seconds, 1))
    slot_window = Window.partitionBy(*ACCOUNT_KEYS, "slot").orderBy(F.desc("second"))
    lookahead_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    lookahead_logins = (
        events.groupBy(*ACCOUNT_KEYS, "second")
        .agg(F.min("login").alias("first"), F.bool_or(is_registration).alias("wanted"))
        .withColumn("slot", F.explode(F.array(slot, slot - 1)))
        .withColumn("login", F.min("first").over(lookahead_window))
        .filter(F.col("wanted") & (F.col("slot") == slot) & F.col("login").isNotNull())
        .select(*ACCOUNT_KEYS, "second", "login", F.col("login").alias("time"))
    )
    per_second_window = Window.partitionBy(*ACCOUNT_KEYS, "second").orderBy(
        F.desc("time")
    )
    within_tolerance = seconds_between(F.col("time"), F.col("next")) <= seconds
    return (
        events.unionByName(lookahead_logins)
        .withColumn("next", F.min("login").over(per_second_window))
        .filter(is_registration)
        .select(
            *ACCOUNT_KEYS,
            "time",
            F.when(within_tolerance, F.col("next")).alias("first_login")
        )
    )
