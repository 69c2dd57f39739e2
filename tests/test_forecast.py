"""Podium forecasts on made-up seasons in which strong drivers do better than their grid slot says."""

import random

import pytest

from paddock.plans import forecast
from paddock.sources.feeds import feed

SEASONS = range(2011, 2018)


def _tables(spark, seed=4, altered=None):
    """Results and races; the races of the season ``altered`` end in reverse order."""
    draw = random.Random(seed)
    races, results = [], []
    for year in SEASONS:
        for _ in range(15):
            race = len(races)
            races.append((race, year))
            grid = sorted(range(12), key=lambda d: d / 3 + draw.gauss(0, 3))
            finish = sorted(range(12), key=lambda d: grid.index(d) / 2 + d / 2 + draw.gauss(0, 1.5))
            if year == altered:
                finish.reverse()
            for d in range(12):
                slot = draw.choice([None, 0] + [grid.index(d) + 1] * 20)
                place = draw.choice([None] + [finish.index(d) + 1] * 8)
                results += [(len(results), race, draw.choice([d] * 50 + [None]), d // 2, slot, place, "2020-01-01")] * draw.choice([1, 1, 1, 2])
    races.append((len(races), None))
    results.append((len(results), len(races) - 1, 3, 1, 1, 1, "2020-01-01"))

    def like(name, rows, columns):
        known = spark.createDataFrame(rows, columns)
        return known.unionByName(spark.createDataFrame([], f"{feed(name).schema}, file_date STRING"), allowMissingColumns=True)

    return (
        like("results", results, "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, grid INT, position INT, file_date STRING"),
        like("races", races, "raceId BIGINT, year INT"),
    )


@pytest.fixture(scope="module")
def forecasts(spark):
    return forecast.podium_forecast(*_tables(spark)).toPandas()


def test_every_entry_has_one_forecast_better_than_the_grid_alone(spark, forecasts):
    entries = forecast.podium_entries(*_tables(spark)).toPandas()
    wanted = entries[entries.race_year >= forecast.FIRST_SEASON]
    key = ["race_id", "driver_id", "podium"]
    assert sorted(map(tuple, forecasts[key].values)) == sorted(map(tuple, wanted[key].values))
    assert forecasts.probability.between(0, 1).all()
    errors = []
    for year, now in wanted.groupby("race_year"):
        past = entries[entries.race_year < year]
        shares = past.groupby(past.grid.fillna(-1)).podium.mean()
        errors += list((now.podium - now.grid.fillna(-1).map(shares).fillna(past.podium.mean())) ** 2)
    assert len(errors) > 500
    assert ((forecasts.podium - forecasts.probability) ** 2).mean() < 0.97 * sum(errors) / len(errors)


def test_a_season_teaches_only_later_ones(spark, forecasts):
    altered = forecast.podium_forecast(*_tables(spark, altered=2015)).toPandas()
    both = forecasts.merge(altered, on=["race_id", "driver_id", "race_year"])
    same = (both.probability_x - both.probability_y).abs() < 1e-9
    assert len(both) == len(forecasts) and same[both.race_year <= 2015].all() and not same[both.race_year > 2015].any()


def test_without_earlier_seasons_there_is_no_forecast(spark):
    results, races = _tables(spark)
    assert forecast.podium_forecast(results, races.where("year = 2016")).count() == 0
    assert forecast.podium_forecast(results.limit(0), races).count() == 0
