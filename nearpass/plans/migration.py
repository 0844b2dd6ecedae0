"""Migrate approach history from an SQL database to the warehouse."""

import logging

from nearpass.days import DayRange
from nearpass.operators.versions import with_load_numbers
from nearpass.scratch import materialize
from nearpass.sources.database import Database
from nearpass.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def import_from_database(
    database: Database, table: str, warehouse: Warehouse, days: DayRange | None = None
) -> int:
    """Append all versions from a database table, optionally filtered to ``days``, and return their count."""
    # Read the table only once, to limit database load and exclude rows inserted during the import.
    versioned_df = materialize(database.read(warehouse.spark, table, days))
    n_versions = warehouse.import_versions(with_load_numbers(versioned_df))
    log.info(
        "imported %d versions from database table %s into %s",
        n_versions,
        table,
        warehouse.name,
    )
    return n_versions
