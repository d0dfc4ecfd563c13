"""A few trips of May 2023, made up to have one fault each or none."""

from __future__ import annotations

from clock import ts

BRONZE_SCHEMA = (
    "vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_location_id int, "
    "dropoff_location_id int, passenger_count int, trip_distance double, fare_amount double, total_amount double"
)

OVER_MIDNIGHT = (6, ts("2023-05-11 23:50"), ts("2023-05-12 00:14"), 41, 87, 3, 4.75, 21.0, 27.4)
FIRST_BILL = (7, ts("2023-05-13 06:00"), ts("2023-05-13 06:09"), 203, 41, 1, 0.9, 7.9, 9.15)
CORRECTED_BILL = (*FIRST_BILL[:7], 7.4, 8.65)
ROUND_TRIP = (2, ts("2023-05-14 12:00"), ts("2023-05-14 12:31"), 87, 87, 6, 5.5, 30.0, 38.2)
NO_METER = (6, ts("2023-05-15 01:00"), ts("2023-05-15 01:07"), 41, 41, None, 1.2, 6.0, 8.0)
STILL_DRIVING = (7, ts("2023-05-15 02:00"), None, 41, 203, 1, 1.2, 6.0, 8.0)
BACKWARDS = (2, ts("2023-05-15 03:00"), ts("2023-05-15 03:20"), 203, 87, 2, -1.0, 6.0, 8.0)
FULL_BUS = (2, ts("2023-05-15 04:00"), ts("2023-05-15 04:20"), 203, 87, 11, 3.0, 6.0, 8.0)

#: Eight records: four valid ones of three trips.
BRONZE_ROWS = [OVER_MIDNIGHT, FIRST_BILL, ROUND_TRIP, CORRECTED_BILL, NO_METER, STILL_DRIVING, BACKWARDS, FULL_BUS]

SILVER_SCHEMA = (
    "pickup_location_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, total_amount double, "
    "trip_distance double, _partition_month string"
)

#: Trips of 24, 11 and 6 minutes from zone 41 and one of 9 minutes from zone 203.
SILVER_ROWS = [
    (41, ts("2023-05-11 23:50"), ts("2023-05-12 00:14"), 27.4, 4.75, "2023-05"),
    (203, ts("2023-05-13 06:00"), ts("2023-05-13 06:09"), 8.65, 0.9, "2023-05"),
    (41, ts("2023-05-20 17:02"), ts("2023-05-20 17:13"), 13.33, 2.5, "2023-05"),
    (41, ts("2023-05-21 08:00"), ts("2023-05-21 08:06"), 8.02, 1.0, "2023-05"),
]


def bronze(spark):
    return spark.createDataFrame(BRONZE_ROWS, BRONZE_SCHEMA)


def silver(spark):
    return spark.createDataFrame(SILVER_ROWS, SILVER_SCHEMA)
