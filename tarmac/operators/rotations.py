"""What an aircraft does leg after leg: knock-on delays, time on the ground, impossible overlaps.

A placeholder tail number can stand for a third of all legs.  So the legs of a
tail number are worked on in slices of time, by many tasks; what a slice needs
to know of the ones around it is taken from one summary row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.functions.columns import is_known_tail
from tarmac.operators.timeline import flight_timeline_utc, known_zones, local_date, start_of_date

SLICE_DAYS = 7
# Least minutes an aircraft needs between landing and taking off again.
TURNAROUND_MINUTES = 30
_MINUTE = 60_000_000


def _legs_in_slice() -> WindowSpec:
    return Window.partitionBy("tail_num", "slice").orderBy("sched_dep", "leg_id")


def _slices() -> WindowSpec:
    return Window.partitionBy("tail_num").orderBy("slice")


def _slice(instant: str, days: int) -> Column:
    return F.floor(F.unix_seconds(instant) / (86400 * days)).alias("slice")


def with_previous_leg(legs: DataFrame, slice_days: int = SLICE_DAYS) -> DataFrame:
    """Legs flown by known aircraft, each with the aircraft's leg before it in ``previous``.

    Legs follow each other by scheduled departure and leg_id.  The first leg of
    a slice gets the last one of the aircraft's slice before.
    """
    carried = ["dest", "sched_arr", "act_arr"]
    flown = (legs.where(is_known_tail("tail_num") & (F.col("cancelled") == 0))
             .select("tail_num", _slice("sched_dep", slice_days), "leg_id", "origin", "sched_dep", "act_dep", *carried))
    handed = (flown.groupBy("tail_num", "slice").agg(F.max_by(F.struct(*carried), F.struct("sched_dep", "leg_id")).alias("last"))
              .select("tail_num", "slice", F.lag("last").over(_slices()).alias("handed")))
    return (flown.join(handed, ["tail_num", "slice"])
            .withColumn("previous", F.coalesce(F.lag(F.struct(*carried)).over(_legs_in_slice()), "handed")).drop("handed"))


def aircraft_delay_chains(legs: DataFrame, slice_days: int = SLICE_DAYS) -> DataFrame:
    """(root_leg_id, tail_num, last_leg_id, legs_hit, knock_on_minutes): late aircraft traced through their next legs.

    A leg is hit by the one before if that landed late where this one starts,
    too late for a turnaround before the scheduled departure, and this leg left
    late: the knock-on delay is the least of the three, in full minutes.  A
    chain is a longest run of legs that hit each other, also past midnight.
    Chains are cut at slices and joined again from the slices' outer parts.
    """
    before = F.col("previous")
    lateness = [F.unix_micros("act_dep") - F.unix_micros("sched_dep"),
                F.unix_micros(before["act_arr"]) - F.unix_micros(before["sched_arr"]),
                F.unix_micros(before["act_arr"]) + TURNAROUND_MINUTES * _MINUTE - F.unix_micros("sched_dep")]
    known = lateness[0].isNotNull() & lateness[1].isNotNull() & lateness[2].isNotNull()
    least = F.least(*lateness)
    minutes = F.when(known & (before["dest"] == F.col("origin")) & (least >= _MINUTE), F.floor(least / _MINUTE))
    # Chains begun in the slice so far; at 0, a leg still belongs to the slice before.
    begun = F.sum(F.when(F.col("minutes").isNull(), 1).otherwise(0)).over(_legs_in_slice())
    parts = (with_previous_leg(legs, slice_days).withColumn("minutes", minutes)
             .select("tail_num", "slice", "sched_dep", "leg_id", "minutes", begun.alias("part"),
                     F.lead("leg_id").over(_legs_in_slice()).isNull().alias("ends_slice"))
             .groupBy("tail_num", "slice", "part")
             .agg(F.min_by("leg_id", F.struct("sched_dep", "leg_id")).alias("root_leg_id"),
                  F.max_by("leg_id", F.struct("sched_dep", "leg_id")).alias("last_leg_id"),
                  F.count(F.lit(1)).alias("legs"), F.sum("minutes").alias("minutes"), F.max("ends_slice").alias("ends_slice")))
    outer = F.col("ends_slice") | (F.col("part") == 0)
    place = F.struct("slice", "part")
    chain = F.sum(F.when(F.col("part") > 0, 1).otherwise(0)).over(Window.partitionBy("tail_num").orderBy("slice", "part"))
    joined = (parts.where(outer).withColumn("chain", chain).groupBy("tail_num", "chain")
              .agg(F.min_by("root_leg_id", place).alias("root_leg_id"), F.max_by("last_leg_id", place).alias("last_leg_id"),
                   F.sum("legs").alias("legs"), F.sum("minutes").alias("minutes")))
    return (joined.unionByName(parts.where(~outer), allowMissingColumns=True).where("legs > 1")
            .select("root_leg_id", "tail_num", "last_leg_id", (F.col("legs") - 1).alias("legs_hit"),
                    F.col("minutes").cast("bigint").alias("knock_on_minutes")))


def peak_aircraft_on_ground(legs: DataFrame, time_zones: DataFrame, slice_days: int = SLICE_DAYS) -> DataFrame:
    """(airport, date, peak_aircraft, peak_from, aircraft_hours): aircraft standing at an airport at once on each local date.

    An aircraft stands where it landed until its next leg leaves from there.
    A stay past midnight counts on each date it touches.  ``peak_from`` is the
    first instant of the date with that many aircraft.
    """
    stays = (with_previous_leg(legs, slice_days)
             .where((F.col("previous.dest") == F.col("origin")) & (F.col("act_dep") > F.col("previous.act_arr")))
             .select(F.col("origin").alias("airport"), F.col("previous.act_arr").alias("since"), F.col("act_dep").alias("until"))
             .join(known_zones(time_zones), "airport"))
    zone, last_instant = F.col("time_zone"), F.timestamp_micros(F.unix_micros("until") - 1)
    dated = (stays.withColumn("date", F.explode(F.sequence(local_date(F.col("since"), zone), local_date(last_instant, zone))))
             .select("airport", "date", F.greatest("since", start_of_date(F.col("date"), zone)).alias("since"),
                     F.least("until", start_of_date(F.date_add("date", 1), zone)).alias("until")))
    changes = (dated.select("airport", "date", F.inline(F.array(
        F.struct(F.col("since").alias("instant"), F.lit(1).alias("change"), (-F.unix_micros("since")).alias("micros")),
        F.struct(F.col("until").alias("instant"), F.lit(-1).alias("change"), F.unix_micros("until").alias("micros")))))
        .groupBy("airport", "date", "instant").agg(F.sum("change").alias("change"), F.sum("micros").alias("micros")))
    standing = F.sum("change").over(Window.partitionBy("airport", "date").orderBy("instant"))
    return (changes.withColumn("standing", standing).groupBy("airport", "date")
            .agg(F.max("standing").alias("peak_aircraft"), F.min_by("instant", F.struct(-F.col("standing"), "instant")).alias("peak_from"),
                 (F.sum("micros") / (60.0 * _MINUTE)).alias("aircraft_hours")))


def _row_hash(columns: list[str], seed: int) -> Column:
    """64 bits for a row; hashes skip nulls, so where these are is hashed too."""
    return F.xxhash64(F.lit(seed), F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns]), *columns)


def conflicting_tail_numbers(flights: DataFrame, time_zones: DataFrame, slice_days: int = 4 * SLICE_DAYS) -> DataFrame:
    """(tail_num, flights, conflicting, conflict_share): registrations reported in the air twice at once.

    Equal rows count once; they are told by 128 bits of hashes, so that no task
    holds whole rows.  In order of departure, a flight overlaps another
    one exactly if one before is still under way or the next one leaves before
    it lands; one that leaves as the other lands doesn't.
    """
    flown = flights.where(is_known_tail("tail_num") & (F.col("cancelled") == 0) & (F.col("diverted") == 0))
    flown = flown.withColumns({f"row_{seed}": _row_hash(flights.columns, seed) for seed in (1, 2)})
    spans = (flight_timeline_utc(flown, time_zones, "row_1", "row_2").select("tail_num", "act_dep_utc", "act_arr_utc", "row_1", "row_2")
             .where("act_arr_utc > act_dep_utc").distinct().drop("row_1", "row_2")
             .withColumn("slice", _slice("act_dep_utc", slice_days)))
    around = (spans.groupBy("tail_num", "slice").agg(F.min("act_dep_utc").alias("first"), F.max("act_arr_utc").alias("last"))
              .select("tail_num", "slice", F.lead("first").over(_slices()).alias("first_after"),
                      F.max("last").over(_slices().rowsBetween(Window.unboundedPreceding, -1)).alias("last_before")))
    order = Window.partitionBy("tail_num", "slice").orderBy("act_dep_utc", "act_arr_utc")
    # Before the join, so that it can use the windows' order.
    own = spans.withColumns({"landed": F.max("act_arr_utc").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                             "leaves": F.lead("act_dep_utc").over(order)})
    landed, leaves = F.greatest("landed", "last_before"), F.coalesce("leaves", "first_after")
    overlaps = F.coalesce(landed > F.col("act_dep_utc"), F.lit(False)) | F.coalesce(leaves < F.col("act_arr_utc"), F.lit(False))
    return (own.join(around, ["tail_num", "slice"]).select("tail_num", overlaps.alias("overlaps"))
            .groupBy("tail_num").agg(F.count(F.lit(1)).alias("flights"), F.count_if("overlaps").alias("conflicting"))
            .withColumn("conflict_share", F.col("conflicting") / F.col("flights")))


# DuckDB statements over views named flight_legs, flights and airport_time_zones that state each result independently.
_PREVIOUS = """linked AS (
  SELECT *, lag(dest) OVER w AS from_airport, lag(sched_arr) OVER w AS due, lag(act_arr) OVER w AS landed
  FROM flight_legs WHERE cancelled = 0 AND tail_num <> '' WINDOW w AS (PARTITION BY tail_num ORDER BY sched_dep, leg_id))"""

AIRCRAFT_DELAY_CHAINS_SQL = f"""WITH {_PREVIOUS},
late AS (SELECT *, CASE WHEN from_airport = origin AND act_dep IS NOT NULL AND landed IS NOT NULL
                        THEN least(epoch_us(act_dep) - epoch_us(sched_dep), epoch_us(landed) - epoch_us(due),
                                   epoch_us(landed) + 1800000000 - epoch_us(sched_dep)) // 60000000 END AS minutes FROM linked),
runs AS (SELECT *, count(*) FILTER (WHERE coalesce(minutes, 0) < 1) OVER (PARTITION BY tail_num ORDER BY sched_dep, leg_id) AS run
         FROM late)
SELECT first(leg_id ORDER BY sched_dep, leg_id) AS root_leg_id, tail_num, last(leg_id ORDER BY sched_dep, leg_id) AS last_leg_id,
       count(*) - 1 AS legs_hit, sum(minutes) FILTER (WHERE minutes >= 1)::BIGINT AS knock_on_minutes
FROM runs GROUP BY tail_num, run HAVING count(*) > 1"""

PEAK_AIRCRAFT_ON_GROUND_SQL = f"""WITH {_PREVIOUS},
stays AS (SELECT origin AS airport, time_zone AS zone, landed AS since, act_dep AS until
          FROM linked JOIN airport_time_zones ON iata = origin
          WHERE from_airport = origin AND act_dep > landed AND time_zone IN (SELECT name FROM pg_timezone_names())),
days AS (SELECT airport, zone, since, until, unnest(generate_series(date_trunc('day', since AT TIME ZONE zone),
           date_trunc('day', (until - INTERVAL 1 microsecond) AT TIME ZONE zone), INTERVAL 1 day)) AS day FROM stays),
parts AS (SELECT airport, day::DATE AS date, greatest(since, day AT TIME ZONE zone) AS since,
                 least(until, (day + INTERVAL 1 day) AT TIME ZONE zone) AS until FROM days),
counted AS (SELECT a.airport, a.date, a.since, count(*) AS standing
            FROM (SELECT DISTINCT airport, date, since FROM parts) a
            JOIN parts b ON b.airport = a.airport AND b.date = a.date AND b.since <= a.since AND b.until > a.since GROUP BY 1, 2, 3),
hours AS (SELECT airport, date, sum(epoch_us(until) - epoch_us(since)) / 3600000000.0 AS aircraft_hours FROM parts GROUP BY 1, 2)
SELECT airport, date, max(standing) AS peak_aircraft, first(since ORDER BY standing DESC, since) AS peak_from,
       any_value(aircraft_hours)::DOUBLE AS aircraft_hours
FROM counted JOIN hours USING (airport, date) GROUP BY 1, 2"""
