"""Commands that train a model once and use it to score later loads."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from nearpass.cli.options import (
    read_selected_approaches,
    get_day_range,
    open_warehouse,
    command,
)
from nearpass.models.clusters import ClusterModel, fit_clusters
from nearpass.models.forecast import forecast_counts
from nearpass.models.hazard import HazardModel, fit_hazard_model
from nearpass.models.points import to_points
from nearpass.scratch import materialize

_FITTERS = {"clusters": fit_clusters, "hazard": fit_hazard_model}


@command(
    "--table", "--model", optional=["--start", "--end", "--warehouse"], names=_FITTERS
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a clustering model or hazard classifier on the current rows and save it."""
    _FITTERS[args.name](
        materialize(to_points(read_selected_approaches(spark, args)))
    ).save(spark, args.model)


@command(
    "--table",
    "--model",
    optional=["--start", "--end", "--warehouse", "--output"],
    names=_FITTERS,
)
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the current rows with a saved model."""
    points = to_points(read_selected_approaches(spark, args))
    if args.name == "clusters":
        return ClusterModel.load(spark, args.model).assign(points)
    return HazardModel.load(spark, args.model).score(points)


@command("--table", "--start", "--end", optional=["--warehouse", "--output"])
def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare daily approach counts with a forecast based on the days before the date range."""
    return forecast_counts(open_warehouse(spark, args).read(), get_day_range(args))
