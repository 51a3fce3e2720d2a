"""Track the hours a micro-batch affects, to limit the data it reads and recomputes."""

from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import local_day
from playledger.sources.tables import Table

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24


@dataclass(frozen=True)
class Hours:
    """A set of epoch hours, for tables partitioned by local date in the time zone ``zone``.

    Hours are selected with timestamp range predicates that are pushed down to the scan, so reads
    of a table sorted by time skip the other hours of a day.
    """

    numbers: frozenset[int]
    zone: str

    @classmethod
    def of(cls, events_df: DataFrame, zone: str) -> "Hours":
        """Return the distinct hours in the ``time`` column, collected as one bitmask per day."""
        epoch_hour = F.floor(F.unix_seconds("time") / SECONDS_PER_HOUR)
        hour_of_day = F.pmod(epoch_hour, F.lit(HOURS_PER_DAY)).cast("int")
        masks = (
            events_df.groupBy(epoch_hour - hour_of_day)
            .agg(F.bit_or(F.pow(2, hour_of_day).cast("int")))
            .collect()
        )
        hours = (
            start + n
            for start, mask in masks
            for n in range(HOURS_PER_DAY)
            if mask >> n & 1
        )
        return cls(frozenset(hours), zone)

    def union(self, other: "Hours") -> "Hours":
        """Return the union of these hours and ``other``."""
        return Hours(self.numbers | other.numbers, self.zone)

    def with_previous(self) -> "Hours":
        """Return these hours plus the hour before each."""
        return Hours(self.numbers | {hour - 1 for hour in self.numbers}, self.zone)

    def with_next(self) -> "Hours":
        """Return these hours plus the hour after each."""
        return Hours(self.numbers | {hour + 1 for hour in self.numbers}, self.zone)

    def read(self, table: Table, timestamp_col: str = "time") -> DataFrame:
        """Read the rows whose ``timestamp_col`` falls within these hours."""
        return table.read_days(self._days()).filter(self._contain(timestamp_col))

    def replace(self, table: Table, df: DataFrame, timestamp_col: str) -> None:
        """Overwrite these hours in ``table`` with the rows of ``df`` that fall within them."""
        retained_df = table.read_days(self._days()).filter(
            ~self._contain(timestamp_col)
        )
        replacement_df = df.filter(self._contain(timestamp_col))
        dated_df = replacement_df.withColumn(
            "day", local_day(F.col(timestamp_col), self.zone)
        )
        table.replace_days(retained_df.unionByName(dated_df), self._days())

    def _contain(self, timestamp_col: str) -> Column:
        starts = sorted(hour for hour in self.numbers if hour - 1 not in self.numbers)
        ends = sorted(hour + 1 for hour in self.numbers if hour + 1 not in self.numbers)
        predicates = [
            f"{timestamp_col} >= timestamp_seconds({start * SECONDS_PER_HOUR})"
            f" AND {timestamp_col} < timestamp_seconds({end * SECONDS_PER_HOUR})"
            for start, end in zip(starts, ends)
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def _days(self) -> set[date]:
        """Return the local dates covered. An hour can span two if the UTC offset is fractional."""
        starts = [hour * SECONDS_PER_HOUR for hour in self.numbers]
        boundaries = starts + [start + SECONDS_PER_HOUR - 1 for start in starts]
        return {
            datetime.fromtimestamp(ts, ZoneInfo(self.zone)).date() for ts in boundaries
        }
