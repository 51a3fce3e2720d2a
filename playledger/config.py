"""Named configurations that define a run's games and data locations."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from zoneinfo import available_timezones

from pyspark.sql import SparkSession

from playledger.days import REPORTING_ZONE
from playledger.functions.names import Aliases
from playledger.sources.inputs import Inputs, Source
from playledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Config:
    """Studio or project settings. Each ``database`` maps to exactly one ``warehouse`` directory."""

    games: Sequence[str]
    inputs: Inputs
    warehouse: str
    database: str
    game_aliases: Aliases = field(default_factory=dict)
    zone: str = REPORTING_ZONE

    def __post_init__(self) -> None:
        if isinstance(self.games, str) or not self.games:
            raise ValueError("a configuration needs a list of at least one game")
        if self.zone != REPORTING_ZONE and self.zone not in available_timezones():
            raise ValueError(f"unknown time zone {self.zone!r}")

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the configured warehouse."""
        return Warehouse(spark, self.warehouse, self.database)


def read_configs(path: str) -> dict[str, Config]:
    """Read configurations from a TOML file, one per top-level table."""
    with open(path, "rb") as file:
        return {
            name: _parse_config(name, settings)
            for name, settings in tomllib.load(file).items()
        }


def get_config(configs: Mapping[str, Config], name: str) -> Config:
    """Look up a configuration by name, raising ``ValueError`` if it is unknown."""
    if name not in configs:
        raise ValueError(f"unknown configuration {name!r}; there are {sorted(configs)}")
    return configs[name]


def _parse_config(name: str, settings: dict) -> Config:
    try:
        sources = {
            input_name: [Source(**source) for source in source_configs]
            for input_name, source_configs in settings.pop("sources", {}).items()
        }
        return Config(inputs=Inputs(settings.pop("inputs"), sources), **settings)
    except (KeyError, TypeError) as error:
        raise ValueError(
            f"configuration {name!r} has a missing or unknown key: {error}"
        ) from error
