import random

import pytest
from pyspark.sql import functions as F

from clientlens.operators.asof import latest_before


@pytest.mark.parametrize("busy", [0, 3000])
def test_latest_before_equals_brute_force(spark, busy):
    """One key with most rows spans several parts of the sort; nulls and ties are there too."""
    rng = random.Random(busy)

    def made_up(n, far):
        keys = [rng.choice(["a", "b", "c", None]) for _ in range(n)] + ["busy"] * busy
        return [(i, k, rng.choice([None, *range(far)])) for i, k in enumerate(keys)]

    rows, events = made_up(200, 60), made_up(80, 60 if not busy else 5)
    left = spark.createDataFrame(rows, "id int, key string, time int")
    right = spark.createDataFrame(events, "number int, key string, time int")
    # an event whose own value is null must not be passed over
    value = F.struct(F.when(F.col("number") % 3 > 0, F.col("number")).alias("value"), "time")
    found = latest_before(left, right, "key", "time", value, tie="number").collect()
    assert len(found) == len(rows)
    for row in found:
        earlier = [
            (time, number)
            for number, key, time in events
            if None not in (key, time, row["time"]) and key == row["key"] and time <= row["time"]
        ]
        if not earlier:
            assert row["event"] is None
        else:
            time, number = max(earlier)
            assert tuple(row["event"]) == (number if number % 3 else None, time)
