"""Approximate distinct object counts per month or month range, from small stored HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
)
from pyspark.sql.types import BinaryType, IntegerType

from nearpass.functions.dates import month_key
from nearpass.schemas import MONTH, build_schema
from nearpass.sources.partitioned import PartitionedTable

# 2^15 registers: at most 32 KB per month, and a standard error of about 0.6%.
_LOG2_REGISTERS = 15
_YEAR = "approach_year"
_SCHEMA = build_schema(
    approach_month=IntegerType(), sketch=BinaryType(), approach_year=IntegerType()
)


class ObjectSketches:
    """A table at ``path`` with one sketch of the non-empty object IDs per approach month."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _SCHEMA, _YEAR)

    def add(self, history: DataFrame) -> None:
        """Merge rows into the monthly sketches. This is idempotent, since each object is counted once."""
        sketch = hll_sketch_agg(nullif("neo_id", lit("")), _LOG2_REGISTERS)
        sketches_df = history.groupBy(month_key().alias(MONTH)).agg(
            sketch.alias("sketch")
        )
        self._table.merge(
            sketches_df.withColumn(_YEAR, expr(f"int({MONTH} DIV 100)")),
            _merge_sketches_by_month,
        )

    def estimate(self, first_month: int, last_month: int) -> int:
        """Estimate the distinct object count for an inclusive range of months."""
        sketches_df = self._table.snapshot().filter(
            col(MONTH).between(first_month, last_month)
        )
        return sketches_df.agg(hll_sketch_estimate(hll_union_agg("sketch"))).first()[0]

    def monthly_estimates(self) -> DataFrame:
        """Estimate the monthly and cumulative distinct object counts."""
        sketches_df = self._table.snapshot()
        years = lit(self._table.partitions_of(sketches_df)).cast("array<int>")
        # Seed each year's window with the merged sketches of prior years, using a null month so they sort first.
        prior_years_df = (
            sketches_df.groupBy(_YEAR)
            .agg(hll_union_agg("sketch").alias("sketch"))
            .withColumn(_YEAR, explode(F.filter(years, lambda year: year > col(_YEAR))))
        )
        cumulative_sketch = hll_union_agg("sketch").over(
            Window.partitionBy(_YEAR).orderBy(asc_nulls_first(MONTH))
        )
        return (
            sketches_df.unionByName(prior_years_df, allowMissingColumns=True)
            .select(
                MONTH,
                hll_sketch_estimate("sketch").alias("est_objects"),
                hll_sketch_estimate(cumulative_sketch).alias("est_objects_to_date"),
            )
            .filter(col(MONTH).isNotNull())
        )


def _merge_sketches_by_month(stored: DataFrame, added: DataFrame) -> DataFrame:
    return (
        stored.unionByName(added)
        .groupBy(_YEAR, MONTH)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
