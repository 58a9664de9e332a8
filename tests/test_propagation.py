"""Delay propagation against a brute-force pass over the same legs in pandas."""

import math

import pandas as pd
import pytest

from tarmac.operators import fleet
from tarmac.sources.registry import ingest_planes
from tarmac.sources.tables import read_table


def _brute_force(flights: pd.DataFrame, registered: set) -> dict:
    legs = flights[flights.tail_num.notna() & (flights.tail_num != "") & (flights.cancelled == 0)
                   & flights.month.notna() & flights.tail_num.isin(registered)]
    cols = ["tail_num", "year", "month", "day_of_month", "crs_dep_time", "dep_time", "dep_delay", "arr_delay",
            "origin", "dest"]
    legs = legs[cols].drop_duplicates()
    legs = legs.sort_values(cols, na_position="first")
    out = {}
    for _, day in legs.groupby(["tail_num", "year", "month", "day_of_month"], sort=False):
        prev = None, None
        for leg in day.itertuples(index=False):
            inbound, landed_at = prev
            prev = leg.arr_delay, leg.dest
            if inbound is None or pd.isna(inbound) or pd.isna(leg.dep_delay):
                continue
            band = next(name for name, lo, hi in fleet.INBOUND_BANDS
                        if (lo is None or inbound >= lo) and (hi is None or inbound < hi))
            connected = pd.notna(landed_at) and landed_at == leg.origin
            acc = out.setdefault((band, connected), {"legs": 0, "inb": 0.0, "dep": 0.0, "late": 0, "carried": []})
            acc["legs"] += 1
            acc["inb"] += inbound
            acc["dep"] += leg.dep_delay
            acc["late"] += leg.dep_delay >= 15
            if inbound >= 15:
                acc["carried"].append(min(max(leg.dep_delay, 0), inbound) / inbound)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    flights = read_table(spark, data_dir, "flights")
    planes = read_table(spark, data_dir, "planes")
    registered = {r.tail_num for r in ingest_planes(planes).collect()}
    want = _brute_force(flights.toPandas(), registered)
    got = {(r.inbound_band, r.connected): r for r in fleet.delay_propagation_by_tail(flights, planes).collect()}
    assert set(got) == set(want)
    for band, acc in want.items():
        row = got[band]
        assert row.legs == acc["legs"]
        assert math.isclose(row.avg_inbound_delay, acc["inb"] / acc["legs"], rel_tol=1e-9)
        assert math.isclose(row.avg_next_dep_delay, acc["dep"] / acc["legs"], rel_tol=1e-9)
        assert math.isclose(row.next_late_share, acc["late"] / acc["legs"], rel_tol=1e-9)
        if acc["carried"]:
            assert math.isclose(row.propagated_share, sum(acc["carried"]) / len(acc["carried"]), rel_tol=1e-9)
        else:
            assert row.propagated_share is None
