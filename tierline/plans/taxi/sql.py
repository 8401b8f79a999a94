"""DuckDB SQL equivalents of the ride queries."""

_AVG_TEMPLATE = """(
    sign(sum({0})) * ((200 * abs(sum({0})) + count({0}))::HUGEINT // (2 * count({0}))) * 0.01
)::DECIMAL(10, 2)"""
_FARE_DESC_ORDER = """
    fare_amount DESC NULLS LAST, id NULLS LAST, pickup_datetime NULLS LAST, trip_distance,
    passenger_count NULLS LAST, pickup_longitude NULLS LAST, pickup_latitude NULLS LAST"""
_OUTSIDE_AREA_FILTER = """(
    (pickup_latitude NOT BETWEEN 40 AND 42 AND NOT isnan(pickup_latitude))
    OR (pickup_longitude NOT BETWEEN -75 AND -72 AND NOT isnan(pickup_longitude)))"""

_RIDE_CTES = f"""
WITH driven AS (
    SELECT * FROM taxi_rides WHERE trip_distance > 0
), dated AS (
    SELECT *, date_trunc('week', pickup_datetime)::TIMESTAMP AS week FROM driven
), flagged AS (
    SELECT *, if(fare_amount > 6 * trip_distance, 'High Fare', 'Invalid Passenger Count')
        AS flag_reason
    FROM dated WHERE fare_amount > 6 * trip_distance OR passenger_count = 0
), weekly AS (
    SELECT week, {_AVG_TEMPLATE.format("fare_amount")} AS avg_fare,
        {_AVG_TEMPLATE.format("trip_distance")} AS avg_distance,
        sum(passenger_count)::BIGINT AS passengers, count(*) AS total_rides
    FROM dated GROUP BY week
), top_rides AS (
    SELECT (row_number() OVER (ORDER BY {_FARE_DESC_ORDER}))::INT AS position, id, week,
        * EXCLUDE (id, week, pickup_datetime, flag_reason)
    FROM flagged LEFT JOIN weekly USING (week) QUALIFY position <= 3
)"""

VALID_RIDES = f"{_RIDE_CTES} SELECT * FROM driven"
FLAGGED_RIDES = f"{_RIDE_CTES} SELECT * FROM flagged"
WEEKLY_STATS = f"{_RIDE_CTES} SELECT * FROM weekly"
TOP_RIDES = f"{_RIDE_CTES} SELECT * FROM top_rides"
OUTSIDE_SERVICE_AREA = f"{_RIDE_CTES} SELECT * FROM driven WHERE {_OUTSIDE_AREA_FILTER}"

WEEKLY_TOP_RIDES = f"""{_RIDE_CTES}
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY {_FARE_DESC_ORDER}))::INT AS position,
    * EXCLUDE (week, pickup_longitude, pickup_latitude)
FROM flagged JOIN weekly USING (week) QUALIFY position <= 3"""

THRESHOLD_OUTLIERS = f"""{_RIDE_CTES}
SELECT 'long_trip' AS rule_name, rank() OVER (ORDER BY trip_distance DESC) AS outlier_rank, *
FROM driven WHERE trip_distance > 9
UNION ALL
SELECT 'high_fare', rank() OVER (ORDER BY fare_amount DESC), * FROM driven WHERE fare_amount > 30"""

VALIDATION_REPORT = f"""{_RIDE_CTES}
SELECT count(*) AS bronze_count,
    (SELECT count(*) FROM flagged) AS flagged_count,
    (SELECT count(*) FROM weekly) AS weekly_rows,
    (SELECT count(*) FROM top_rides) AS gold_rows,
    (SELECT count(*) - count(avg_fare + avg_distance) FROM top_rides) AS gold_unmatched,
    count(*) - count(id) AS null_id,
    count(*) - count(pickup_datetime) AS null_pickup,
    count(*) - count(fare_amount) AS null_fare,
    count(*) - count(trip_distance) AS null_distance,
    count(*) - count(passenger_count) AS null_passengers,
    count(*) FILTER (trip_distance > 9) AS long_trips,
    count(*) FILTER (fare_amount > 30) AS high_fares,
    count(*) FILTER {_OUTSIDE_AREA_FILTER} AS outside_area
FROM driven"""
