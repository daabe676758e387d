"""Table locations, either under a data directory or configured in a TOML file.

The file defines database connections and configures each required table in one of these forms::

    [databases.switch]
    platform = "mysql"                  # or a plain JDBC url = "..."
    host = "switch.example.com"
    name = "switching"
    user = "reader"
    password_env = "SWITCH_PASSWORD"    # the environment variable that holds the password

    [tables]
    atm_transaction = { database = "switch", table = "atm_transaction" }
    forecast_config = { database = "switch", query = "SELECT ... FROM ..." }
    summary_daily = { parquet = "hdfs:///bank/summary_daily" }
    summary_realtime = { folder = "hdfs:///bank/snapshot" }
"""

from __future__ import annotations

import os
import tomllib
from dataclasses import dataclass

from switchcast.sources.database import Database


@dataclass(frozen=True)
class Location:
    """A table's storage location: either a ``table`` in a ``database``, or Parquet files.

    ``parquet`` is a read-only Parquet path, and ``folder`` is the directory that jobs write to.
    If both are set, ``folder`` starts as a working copy of ``parquet``.
    """

    parquet: str | None = None
    folder: str | None = None
    database: Database | None = None
    table: str | None = None

    def __post_init__(self) -> None:
        in_database = bool(self.database)
        in_files = bool(self.parquet or self.folder)
        if in_database == in_files or in_database != bool(self.table):
            raise ValueError(
                f"give a database and a table, or else a parquet or folder: {self}"
            )


def parse_locations(text: str) -> dict[str, Location]:
    """Parse TOML configuration into locations keyed by table name."""
    config = tomllib.loads(text)
    databases = {
        name: _parse_database(**entry)
        for name, entry in config.get("databases", {}).items()
    }
    locations = {}
    for name, entry in config.get("tables", {}).items():
        if "query" in entry:
            entry["table"] = f"({entry.pop('query')}) {name}"
        if "database" in entry:
            if entry["database"] not in databases:
                raise ValueError(
                    f"table {name} is in the unknown database {entry['database']}"
                )
            entry["database"] = databases[entry["database"]]
        locations[name] = Location(**entry)
    return locations


def _parse_database(password_env: str | None = None, **settings) -> Database:
    if password_env:
        settings["password"] = os.environ[password_env]
    if "url" not in settings:
        return Database.on_server(**settings)
    credentials = {
        key: settings.pop(key) for key in ("user", "password") if key in settings
    }
    return Database(
        properties={**settings.pop("properties", {}), **credentials}, **settings
    )
