"""Queries on the version history of each approach."""

from pyspark.sql import DataFrame, SparkSession

from nearpass.days import epoch_seconds
from nearpass.operators import revisions, versions
from nearpass.queries import dataset, sql
from nearpass.queries.dataset import AS_OF_TIME
from nearpass.reports.adhoc import CURRENT_VIEW
from nearpass.schemas import HISTORY_SCHEMA
from nearpass.sources.warehouse import create_current_view


def current_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every approach, which SQL in this session can read as ``current_approaches``."""
    create_current_view(
        spark,
        CURRENT_VIEW,
        dataset.sql_table_identifier(data_dir, dataset.HISTORY),
        temporary=True,
    )
    return spark.table(CURRENT_VIEW).select(*HISTORY_SCHEMA.names)


CURRENT_APPROACHES_SQL = f"SELECT {sql.STAMPED_LIST}, _seq FROM {sql.CURRENT}"


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the warehouse as of ``AS_OF_TIME``."""
    return versions.get_state_as_of(
        dataset.read_approach_history(spark, data_dir), AS_OF_TIME
    )


STATE_AS_OF_SQL = f"""
SELECT {sql.STAMPED_LIST}, last_version > {epoch_seconds(AS_OF_TIME)} AS superseded_later
FROM {sql.current_as_of(AS_OF_TIME)}
JOIN (SELECT {sql.KEY_LIST}, max(_version) AS last_version FROM approach_history GROUP BY ALL) USING ({sql.KEY_LIST})
"""


def version_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approach's history as validity intervals (SCD Type 2)."""
    return revisions.validity_intervals(dataset.read_approach_history(spark, data_dir))


VERSION_VALIDITY_INTERVALS_SQL = f"""
WITH winners AS (
    SELECT * FROM approach_history QUALIFY row_number() OVER (PARTITION BY {sql.KEY_LIST}, _version ORDER BY _seq DESC) = 1),
starts AS (
    SELECT *, row_number() OVER by_version AS place, count(*) OVER (PARTITION BY {sql.KEY_LIST}) AS n FROM winners
    WINDOW by_version AS (PARTITION BY {sql.KEY_LIST} ORDER BY _version)
    QUALIFY lag(({sql.VALUE_LIST})) OVER by_version IS DISTINCT FROM ({sql.VALUE_LIST}))
SELECT {sql.BUSINESS_LIST}, row_number() OVER by_version AS state_no, _version AS valid_from,
       lead(_version) OVER by_version AS valid_to, coalesce(lead(place) OVER by_version, n + 1) - place AS n_versions
FROM starts WINDOW by_version AS (PARTITION BY {sql.KEY_LIST} ORDER BY _version)
"""


def revision_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns changed in each reload of an approach."""
    return revisions.change_log(dataset.read_approach_history(spark, data_dir))


REVISION_CHANGE_LOG_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {sql.KEY_LIST} ORDER BY _version, _seq) AS place
    FROM (SELECT DISTINCT * FROM approach_history))
SELECT {sql.KEY_LIST}, b._seq, b._version, a._seq AS previous_seq, {sql.changed_column_names("a", "b")} AS changed_columns,
       a.miss_distance_km AS old_miss_km, b.miss_distance_km AS new_miss_km
FROM (SELECT * REPLACE (place + 1 AS place) FROM numbered) a JOIN numbered b USING ({sql.KEY_LIST}, place)
WHERE changed_columns != ''
"""


def load_effect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged, stale and duplicate rows in each past load."""
    return revisions.load_effects(dataset.read_approach_history(spark, data_dir))


LOAD_EFFECT_AUDIT_SQL = f"""
WITH copies AS (SELECT *, count(*) AS n FROM approach_history GROUP BY ALL),
arrivals AS (
    SELECT *, (max([_version, _seq]) OVER (
        PARTITION BY {sql.KEY_LIST} ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))[2] AS prior_seq
    FROM copies),
judged AS (
    SELECT b._seq, b.n, CASE WHEN a._seq IS NULL THEN 'new' WHEN b._version < a._version THEN 'stale'
                             WHEN {sql.changed_column_names("a", "b")} != '' THEN 'changed' ELSE 'unchanged' END AS effect
    FROM arrivals b LEFT JOIN (SELECT *, _seq AS prior_seq FROM copies) a USING ({sql.KEY_LIST}, prior_seq))
SELECT _seq, sum(n)::BIGINT AS n_rows, sum(n - 1)::BIGINT AS n_repeats, count(*) FILTER (effect = 'new') AS n_new,
       count(*) FILTER (effect = 'stale') AS n_stale, count(*) FILTER (effect = 'changed') AS n_changed,
       count(*) FILTER (effect = 'unchanged') AS n_unchanged
FROM judged GROUP BY ALL
"""
