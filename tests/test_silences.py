"""Alarms of silent vendors against a plain reading of all pickups. All trips are made up."""

import datetime as dt
import random
import tempfile

from clock import ts
from strata.sources import raw
from strata.streaming import silences

HOURS = dt.timedelta(hours=3)


def _record(vendor, pickup, month=None):
    month = month or pickup.strftime("%Y-%m")
    return (vendor, pickup, None, 1.0, 1.5, 1.0, "N", 5, 7, 1, 8.0, 0.5, 0.5, 1.0, 0.0, 0.0, 10.0, 0.0, None, month)


def _plain(records):
    """Silences found by walking through every vendor's sorted pickups."""
    counted = [(r[0], r[1]) for r in records if r[0] is not None and r[1].strftime("%Y-%m") == r[-1]]
    latest, found = max(at for _, at in counted), set()
    for vendor in {v for v, _ in counted}:
        pickups = sorted(at for v, at in counted if v == vendor)
        found |= {(vendor, a, b) for a, b in zip(pickups, pickups[1:]) if b - a > HOURS}
        if latest - pickups[-1] > HOURS:
            found.add((vendor, pickups[-1], None))
    return found


def _stream(spark, waves):
    """Deliver and process one wave of files after the other; the alarms after each, and all changes."""
    landing, out, checkpoint = (tempfile.mkdtemp(prefix=f"{n}-") for n in ("landing", "alarms", "ckpt"))
    for wave in waves:
        spark.createDataFrame(wave, raw.TRIP_SOURCE_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        silences.start_silence_alarms(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
        yield {tuple(r) for r in silences.alarms(spark, out).collect()}, spark.read.parquet(f"{out}/alarms").collect()


def test_final_alarms_do_not_depend_on_the_order_of_files(spark):
    rng, start = random.Random(7), ts("2024-01-30 00:00")
    records = [_record(rng.choice([1, 2, None]), start + dt.timedelta(minutes=30 * rng.randrange(200))) for _ in range(120)]
    records += [_record(2, ts("2024-03-01 10:00"), "2024-01"), _record(6, start)]  # a late record does not count
    for _ in range(2):
        rng.shuffle(records)
        *_, (found, _) = _stream(spark, [records[:60], records[50:]])
        assert found == _plain(records)


def test_alarm_is_raised_once_then_ended_or_withdrawn(spark):
    day = "2024-01-05 "
    waves = [
        [_record(1, ts(day + "08:00")), _record(2, ts(day + "08:00")), _record(2, ts(day + "11:00"))],  # exactly three hours: no silence
        [_record(2, ts(day + "12:00"))],
        [_record(1, ts(day + "13:00"))],
        [_record(1, ts(day + "10:30"))],
    ]
    steps = list(_stream(spark, waves))
    since = ts(day + "08:00")
    assert [found for found, _ in steps] == [set(), {(1, since, None)}, {(1, since, ts(day + "13:00"))}, set()]
    assert [r["change"] for r in sorted(steps[-1][1], key=lambda r: r["batch"])] == ["raised", "ended", "withdrawn"]
