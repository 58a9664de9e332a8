"""Delay windows of made-up legs that arrive in any order, also with a batch repeated."""

import random
from datetime import datetime, timedelta, timezone

from tarmac.streaming.legs import airport_delay_windows, read_airport_delay_windows, run_airport_delay_windows

LEGS = "leg_id bigint, origin string, sched_dep timestamp, act_dep timestamp, cancelled int"


def test_order_and_restarts_do_not_matter(spark, scratch):
    draw, start = random.Random(2), datetime(2008, 3, 8, 20, tzinfo=timezone.utc)
    legs = []
    for number in range(300):
        due = start + timedelta(minutes=draw.randint(0, 600))
        legs.append((number, draw.choice(["AAA", "BBB", None]), due, draw.choice([None, due + timedelta(minutes=draw.randint(-5, 40))]),
                     draw.choice([0, 0, 0, 1])))
    whole = airport_delay_windows(spark.createDataFrame(legs, LEGS)).collect()
    expected = {(r.airport, r.window_start): (r.departures, r.cancelled_legs, r.late_legs, r.delay_micros and r.delay_micros / r.delays / 6e7)
                for r in whole}
    draw.shuffle(legs)
    for wave in range(3):
        spark.createDataFrame(legs[wave::3], LEGS).write.parquet(f"{scratch}/legs/{wave}")
        arrived = spark.readStream.schema(LEGS).option("maxFilesPerTrigger", "3").parquet(f"{scratch}/legs/*")
        run_airport_delay_windows(arrived, f"{scratch}/windows", f"{scratch}/checkpoint")
    found = read_airport_delay_windows(spark, f"{scratch}/windows").collect()
    assert {(r.airport, r.window_start): tuple(r)[2:] for r in found} == expected
