"""Race analyses against reference SQL on made-up laps, and ratings against a dense solution."""

import random
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest

from paddock.plans import contradictions, race_laps, ratings


@pytest.fixture(scope="module")
def tables():
    """Made-up races: cars that miss laps, untimed and repeated laps, stops on any lap, and pairs that one feed alone has."""
    draw = random.Random(8)
    laps, stops, results, qualifying = [], [], [], []
    for race in range(1, 9):
        for car in range(1, 7):
            if race == 5 and car < 4:
                continue
            for lap in range(draw.choice([0, 1, 1, 1]), draw.randint(2, 14)):
                if draw.random() < 0.95:
                    row = (race, car, lap, draw.choice([None, *range(1, 7)]), None, draw.choice([None] + [draw.randint(80000, 99000)] * 12), "d1")
                    laps += [row] * draw.choice([1, 1, 1, 2])
            for n in range(draw.choice([0, 0, 1, 2, 3])):
                if race != 7:
                    stops += [(race, draw.choice([car, car, car, None]), n + 1, draw.choice([None, 1, 3, 5, 5, 8]), "t", "d", draw.choice([None, 20000]), "d1")] * draw.choice([1, 2])
            for d in ("d1", "d2")[: draw.choice([1, 1, 2])]:
                results.append((race * 10 + car, draw.choice([race, race, None]), car + draw.choice([0, 0, 20]), car // 2, draw.randint(0, 9), draw.choice([None, car]), 1.5, d))
                qualifying.append((race * 10 + car, race, draw.choice([car, None]), draw.choice(["1:20.123", "bad", None]), draw.choice(["1:19.5", "1:19.555"]), d))
    return {
        "lap_times": (laps, "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds BIGINT, file_date STRING"),
        "pit_stops": (stops, "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, milliseconds BIGINT, file_date STRING"),
        "results": (
            [(i, r, d, c, 0, g, p, "", 1, pts, 5, "", 1, 1, 1, "1:20.000" if i % 3 else "fast", 1.0, 1, f) for i, r, d, c, g, p, pts, f in results],
            "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, position INT, positionText STRING, "
            "positionOrder INT, points DOUBLE, laps INT, time STRING, milliseconds BIGINT, fastestLap INT, rank INT, fastestLapTime STRING, "
            "fastestLapSpeed DOUBLE, statusId INT, file_date STRING",
        ),
        "qualifying": (
            [(i, r, d, 1, 1, 1, q1, q2, None, f) for i, r, d, q1, q2, f in qualifying],
            "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, position INT, q1 STRING, q2 STRING, q3 STRING, file_date STRING",
        ),
    }


def _plain(rows):
    def value(v):
        return None if v is None or v != v else round(v, 5) if isinstance(v, float) else v

    return Counter(tuple(map(value, r)) for r in rows)


@pytest.mark.parametrize(
    ("query", "inputs", "sql"),
    [
        (race_laps.race_trace, ["lap_times"], race_laps.RACE_TRACE_SQL),
        (race_laps.stint_pace, ["lap_times", "pit_stops"], race_laps.STINT_PACE_SQL),
        (race_laps.overtakes, ["lap_times", "pit_stops"], race_laps.OVERTAKES_SQL),
        (race_laps.race_entry_profile, ["results", "qualifying", "pit_stops", "lap_times"], race_laps.RACE_ENTRY_PROFILE_SQL),
        (contradictions.feed_contradictions, ["results", "lap_times", "pit_stops", "qualifying"], contradictions.FEED_CONTRADICTIONS_SQL),
    ],
)
def test_queries_equal_their_sql(spark, tables, query, inputs, sql):
    con = duckdb.connect()
    for name, (rows, schema) in tables.items():
        columns = schema.replace("BIGINT", "BIGINT").replace("STRING", "VARCHAR")
        con.execute(f"CREATE TABLE {name} ({columns.replace('time ', 'time ')})")
        con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * len(rows[0]))})", rows)
    expected = con.sql(sql)
    found = query(*(spark.createDataFrame(*tables[name]) for name in inputs))
    assert found.columns == expected.columns
    assert _plain(found.collect()) == _plain(expected.fetchall()) and found.count() > 5
    assert query(*(spark.createDataFrame([], tables[name][1]) for name in inputs)).count() == 0


def test_ratings_equal_a_dense_solution(spark):
    draw = random.Random(3)
    # Driver 0 starts everywhere; some drivers share no car with the rest.
    starts = [(d, draw.choice([d // 4, d // 4, draw.randint(0, 11)]) if d < 40 else 90, draw.randint(0, 10)) for d in range(42) for _ in range(draw.randint(1, 25))]
    starts += [(0, car, draw.randint(5, 10)) for car in range(12) for _ in range(15)]
    found = {r.driver: r for r in ratings.crossed_effects(spark.createDataFrame(starts, "driver BIGINT, car INT, score INT")).collect()}
    frame = pd.DataFrame(starts, columns=["driver", "car", "score"])
    design = np.hstack([np.ones((len(frame), 1)), pd.get_dummies(frame.driver).to_numpy(float), pd.get_dummies(frame.car).to_numpy(float)])
    penalty = np.diag([0.0] + [ratings.PENALTY] * (design.shape[1] - 1))
    solved = np.linalg.solve(design.T @ design + penalty, design.T @ frame.score.to_numpy(float))
    for i, driver in enumerate(sorted(frame.driver.unique())):
        assert found[driver].rating == pytest.approx(solved[0] + solved[1 + i], rel=1e-5, abs=1e-6)
        assert found[driver].entries == (frame.driver == driver).sum()
    assert len(found) == 42
    assert ratings.crossed_effects(spark.createDataFrame([], "driver BIGINT, car INT, score INT")).count() == 0
