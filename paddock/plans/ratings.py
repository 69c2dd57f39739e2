"""Driver ratings with the strength of the cars taken out.

The score of a start is modelled as ``m + a(driver) + b(car)``, where a car is a
team in one season.  ``m``, ``a`` and ``b`` minimise the squared errors plus a
penalty on the size of all ``a`` and ``b``, which makes the solution unique and
holds back ratings that rest on a few starts.

For given cars the best drivers and ``m`` follow directly, so only the cars are
left to be found.  That is a linear system, solved by conjugate gradients: every
step sends the cars' values to the drivers they were driven by and back, which
are two joins and two aggregations over the (driver, car) pairs.  The driver
program holds a few sums and no values of drivers or cars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import rescored_points
from ..operators.sinks import stored
from ..sources.archive import latest_drop, read_archive
from .analytics import current_results_with_races

PENALTY = 10.0
TOP = 10

#: The residual, as a share of the first one, at which the search ends, and the steps after which it ends in any case.
TOLERANCE = 1e-7
MOST_STEPS = 200


def _sums(df: DataFrame, **columns: Column) -> list[float]:
    return [x or 0.0 for x in df.agg(*(F.sum(c).alias(name) for name, c in columns.items())).first()]


def crossed_effects(starts: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``driver``, ``entries`` and ``rating`` (``m + a``) of every driver.

    ``starts`` has ``driver``, ``car`` and ``score``, none of them null; an empty
    table gives an empty result.  Starts are added up per driver and car first, and
    a driver has few cars, so one who starts everywhere is no burden.
    """
    pairs = starts.groupBy("driver", "car").agg(F.count("*").cast("double").alias("n"), F.sum(F.col("score").cast("double")).alias("total"))
    pairs = stored(pairs, "pairs")
    drivers = pairs.groupBy("driver").agg(F.sum("n").alias("starts"), F.sum("total").alias("scored"))
    pairs = stored(pairs.join(drivers, "driver").withColumn("w", 1 / (F.col("starts") + penalty)), "pairs")

    # Of each car: what its drivers explain of its scores, and how much of m reaches it through them.
    cars = pairs.groupBy("car").agg(
        F.sum("n").alias("size"),
        F.sum(F.col("total") - F.col("n") * F.col("w") * F.col("scored")).alias("open"),
        F.sum(F.col("n") * F.col("w") * penalty).alias("g"),
    )
    cars = stored(cars, "cars")
    whole, scored = _sums(cars, g=F.col("g"), s=F.lit(0.0))[0], _sums(pairs, s=F.col("total") * F.col("w") * penalty)[0]
    if not whole:
        return starts.groupBy("driver").agg(F.count("*").alias("entries"), F.lit(None).cast("double").alias("rating"))

    def applied(state: DataFrame, column: str) -> DataFrame:
        """``state`` with ``q``: the system's matrix times a column of values per car."""
        shift = _sums(state, s=F.col(column) * F.col("g"))[0] / whole
        of_driver = pairs.join(state.select("car", column), "car").groupBy("driver").agg(F.sum(F.col("n") * F.col(column)).alias("sent"))
        back = pairs.join(of_driver, "driver").groupBy("car").agg(F.sum(F.col("n") * F.col("w") * F.col("sent")).alias("back"))
        q = (F.col("size") + penalty) * F.col(column) - F.col("back") - F.lit(shift) * F.col("g")
        return state.join(back, "car").withColumn("q", q).drop("back")

    z = F.col("r") / (F.col("size") + penalty)
    state = cars.withColumn("b", F.lit(0.0)).withColumn("r", F.col("open") - F.lit(scored / whole) * F.col("g")).withColumn("p", z)
    left = first = _sums(state, s=F.col("r") * z)[0]
    for _ in range(MOST_STEPS):
        if left <= first * TOLERANCE**2:
            break
        state = stored(applied(state, "p"), "step")
        length = left / _sums(state, s=F.col("p") * F.col("q"))[0]
        moved = state.withColumn("b", F.col("b") + length * F.col("p")).withColumn("r", F.col("r") - length * F.col("q"))
        before, left = left, _sums(moved, s=F.col("r") * z)[0]
        state = moved.withColumn("p", z + left / before * F.col("p")).drop("q")

    explained = pairs.join(state.select("car", "b"), "car").groupBy("driver").agg(
        F.sum("n").alias("entries"), F.sum(F.col("total") - F.col("n") * F.col("b")).alias("own")
    )
    m = (scored - _sums(state, s=F.col("b") * F.col("g"))[0]) / whole
    a = (F.col("own") - F.col("entries") * m) / (F.col("entries") + penalty)
    return explained.select("driver", F.col("entries").cast("bigint").alias("entries"), (F.lit(m) + a).alias("rating"))


def driver_ratings(results: DataFrame, races_latest: DataFrame) -> DataFrame:
    """Every driver's expected score in an average car: top-ten finishes score ``11 - position``, all others nothing."""
    starts = current_results_with_races(results, races_latest).where(
        "driver_id IS NOT NULL AND constructor_id IS NOT NULL AND race_year IS NOT NULL"
    )
    score = F.when(F.col("position") <= TOP, rescored_points("position", TOP)).otherwise(0)
    rated = crossed_effects(starts.select(F.col("driver_id").alias("driver"), F.struct("constructor_id", "race_year").alias("car"), score.alias("score")))
    return rated.select(F.col("driver").alias("driver_id"), "entries", "rating")


def driver_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_ratings(read_archive(spark, root, "results"), latest_drop(spark, root, "races"))
