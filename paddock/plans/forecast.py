"""Chances of a podium before the race, learned from earlier seasons.

A forecast rests on what is known before the start: the grid slot, and how often
the driver and the team reached the podium in earlier seasons.  Drivers' and
teams' records are kept in steps, so the entries of a season fall into a bounded
number of cells however many there are.  Spark counts the cells; the model of a
season is then fitted in one task, on cells of earlier seasons alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sinks import stored
from ..sources.archive import latest_drop, read_archive
from .analytics import current_results_with_races

FIRST_SEASON = 2014
PODIUM = 3

#: A record starts out as this many starts with this share of podiums.
PRIOR_STARTS, PRIOR_SHARE = 10.0, 0.2
#: Records are log odds, in steps of this size and at most this far from even.
STEP, MOST = 0.25, 5.0
#: How strongly the effect of a single grid slot is drawn towards the trend over all slots.
PENALTY = 1.0

CELL = ("grid", "driver_record", "team_record")


def podium_entries(results: DataFrame, races_latest: DataFrame) -> DataFrame:
    """One row per driver and race with a known season: ``grid`` (the best slot), ``team`` and ``podium`` (0 or 1)."""
    known = current_results_with_races(results, races_latest).where("driver_id IS NOT NULL AND race_year IS NOT NULL")
    return known.groupBy("race_id", "driver_id", "race_year").agg(
        F.min("grid").alias("grid"),
        F.min("constructor_id").alias("team"),
        F.max(F.coalesce(F.col("position").between(1, PODIUM), F.lit(False)).cast("int")).alias("podium"),
    )


def _records(entries: DataFrame, who: str, name: str) -> DataFrame:
    """Of every driver or team and season: its record over all earlier seasons."""
    seasons = entries.groupBy(who, "race_year").agg(F.count("*").alias("starts"), F.sum("podium").alias("podiums"))
    earlier = Window.partitionBy(who).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    reached = before("podiums") + PRIOR_STARTS * PRIOR_SHARE
    missed = before("starts") - before("podiums") + PRIOR_STARTS * (1 - PRIOR_SHARE)
    odds = F.greatest(F.lit(-MOST), F.least(F.lit(MOST), F.log(reached / missed)))
    return seasons.select(F.col(who).alias(f"of_{who}"), F.col("race_year").alias(f"of_{who}_year"), (F.round(odds / STEP) * STEP).alias(name))


def _design(cells: pd.DataFrame, slots: np.ndarray) -> np.ndarray:
    """Columns of the model: level, trend over the grid, both records, and one column per known slot."""
    grid = cells.grid.fillna(-1).to_numpy(float)
    # Starts from the pit lane or an unknown slot have no place in the trend.
    trend = np.where(grid > 0, np.log(np.maximum(grid, 1)), 0.0)
    return np.column_stack([np.ones(len(cells)), trend, cells.driver_record, cells.team_record, grid[:, None] == slots]).astype(float)


def forecast_season(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit a logistic regression to the cells of earlier seasons and return the probability of each cell of this one."""
    past, now = cells[cells.race_year < cells.season], cells[cells.race_year == cells.season]
    if past.empty or now.empty:
        return pd.DataFrame({c: [] for c in ("season", *CELL, "probability")})
    slots = np.unique(past.grid.fillna(-1))
    x, n, reached = _design(past, slots), past.starts.to_numpy(float), past.podiums.to_numpy(float)
    penalty = np.array([1e-3] * 4 + [PENALTY] * len(slots))

    def loss(w: np.ndarray) -> float:
        score = x @ w
        return float((n * np.logaddexp(0, score) - reached * score).sum() + (penalty * w * w).sum() / 2)

    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (reached - n * p) - penalty * weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        # Newton's step, halved while it would overshoot.
        before = loss(weights)
        while loss(weights + step) > before + 1e-9 and np.abs(step).max() > 1e-10:
            step = step / 2
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    chance = 1 / (1 + np.exp(-(_design(now, slots) @ weights)))
    return now[["season", *CELL]].assign(probability=chance)


def podium_forecast(results: DataFrame, races_latest: DataFrame, first_season: int = FIRST_SEASON) -> DataFrame:
    """The chance of a podium of every entry from ``first_season`` on, beside what happened (``podium``).

    How a season's races ended changes no forecast for that season or an earlier
    one.  The first season of all has nothing to learn from and is left out.
    """
    entries = stored(podium_entries(results, races_latest), "entries")
    for who, name in (("driver_id", "driver_record"), ("team", "team_record")):
        records = _records(entries, who, name)
        same = F.col(who).eqNullSafe(F.col(f"of_{who}")) & (F.col("race_year") == F.col(f"of_{who}_year"))
        entries = entries.join(records, same).drop(f"of_{who}", f"of_{who}_year")
    entries = stored(entries, "entries")
    cells = entries.groupBy("race_year", *CELL).agg(F.count("*").alias("starts"), F.sum("podium").alias("podiums"))
    seasons = sorted(r.race_year for r in entries.select("race_year").distinct().collect())
    wanted = F.array(*(F.lit(s) for s in seasons if s >= first_season)).cast("array<int>")
    taught = cells.withColumn("season", F.explode(F.filter(wanted, lambda s: s >= F.col("race_year"))))
    schema = "season INT, grid INT, driver_record DOUBLE, team_record DOUBLE, probability DOUBLE"
    chances = taught.groupBy("season").applyInPandas(forecast_season, schema).withColumnRenamed("grid", "slot")
    chances = chances.withColumnsRenamed({"driver_record": "driver_step", "team_record": "team_step"})
    same = (
        (F.col("race_year") == F.col("season"))
        & F.col("grid").eqNullSafe(F.col("slot"))
        & (F.col("driver_record") == F.col("driver_step"))
        & (F.col("team_record") == F.col("team_step"))
    )
    return entries.join(chances, same).select("race_id", "driver_id", "race_year", "podium", "probability")


def podium_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return podium_forecast(read_archive(spark, root, "results"), latest_drop(spark, root, "races"))
