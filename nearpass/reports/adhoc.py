"""Ad hoc SQL against the warehouse, for analysts and dashboards."""

import logging
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nearpass.sources.warehouse import create_current_view

log = logging.getLogger(__name__)

HISTORY_VIEW = "approach_versions"
CURRENT_VIEW = "current_approaches"

_UTC_TODAY = "date_from_unix_date(int(unix_seconds(current_timestamp()) div 86400))"
_FINAL_AS_ALIAS = re.compile(rf"\b{HISTORY_VIEW}\s+FINAL\b", re.IGNORECASE)


def register_views(spark: SparkSession, table: str) -> None:
    """Offer ``table`` as ``approach_versions`` and ``current_approaches`` in this session, with ``today()``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {HISTORY_VIEW} AS SELECT * FROM {table}"
    )
    create_current_view(spark, CURRENT_VIEW, table, temporary=True)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION today() RETURNS DATE RETURN {_UTC_TODAY}"
    )


def answer(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query, binding its ``:name`` parameters. It is wrapped in parentheses, so commands fail to parse.

    The views' file listings are refreshed first, so the result includes data appended by other applications.
    """
    if _FINAL_AS_ALIAS.search(query):
        log.warning(
            "FINAL is only an alias here and resolves no versions; read %s instead",
            CURRENT_VIEW,
        )
    for view in (HISTORY_VIEW, CURRENT_VIEW):
        spark.catalog.refreshTable(view)
    return spark.sql(
        f"(\n{query.strip().removesuffix(';')}\n)", args=dict(parameters or {})
    )
