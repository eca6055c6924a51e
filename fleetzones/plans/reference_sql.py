"""DuckDB SQL stating what the ready-made queries return, used by the tests.

Each constant is one query over the stored tables registered as views under
their own names, with the same example parameters as the query functions.
The SQL follows the rules directly (range joins, join-backs, DISTINCT),
independent of the grid join and aggregation tricks of the Spark plans.
Timestamps are returned as UTC values without a time zone.
"""

# Leading/trailing characters U+0000..U+0020, and a plain decimal number.
_CTL = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, {_CTL}, '', 'g')"


def _num(c: str) -> str:
    s = _strip(c)
    return f"(CASE WHEN regexp_full_match({s}, {_DEC}) THEN CAST({s} AS DOUBLE) END)"


_START = "TIMESTAMP '2026-03-02 12:00:00'"
_END = "TIMESTAMP '2026-03-02 12:30:00'"
_H = "0.0001500000071246177"

_FEED_COLS = ("id, carno, company, timezone('UTC', pos_time) AS pos_time, "
              f"{_num('pos_lat')} AS pos_lat, {_num('pos_lon')} AS pos_lon, getpos_lat, getpos_lon, "
              "stoppos_lat, stoppos_lon, pos_angle, use_area, pay_amount, name")

PINGS_CTE = f"""pings AS (
  SELECT 'taxigps' AS feed, {_FEED_COLS} FROM taxigps
  UNION ALL
  SELECT 'k_h_taxigps' AS feed, {_FEED_COLS} FROM k_h_taxigps)"""

_USABLE = "(pos_lon IS NOT NULL AND pos_lat IS NOT NULL AND (isfinite(pos_lon) OR isinf(pos_lon)) AND (isfinite(pos_lat) OR isinf(pos_lat)))"

ZONES_CTE = f"""type_row AS (
  SELECT bh, leixin AS raw_type, regin FROM (
    SELECT bh, leixin, regin, row_number() OVER (PARTITION BY bh ORDER BY id) AS rn FROM taxi_region) t
  WHERE rn = 1),
zc AS (
  SELECT z.bh, CAST(z.bh AS BIGINT) AS id_bh,
         CASE WHEN {_strip('t.raw_type')} = '区域' THEN 'area' ELSE 'road' END AS kind,
         t.raw_type, t.regin, z.n_vertices, z.usable_vertices, z.min_lon, z.max_lon, z.min_lat, z.max_lat
  FROM (SELECT bh, count(*) AS n_vertices,
               count(CASE WHEN {_USABLE} THEN 1 END) AS usable_vertices,
               min(CASE WHEN {_USABLE} THEN pos_lon END) AS min_lon,
               max(CASE WHEN {_USABLE} THEN pos_lon END) AS max_lon,
               min(CASE WHEN {_USABLE} THEN pos_lat END) AS min_lat,
               max(CASE WHEN {_USABLE} THEN pos_lat END) AS max_lat
        FROM taxi_region GROUP BY bh) z JOIN type_row t ON z.bh = t.bh),
squares AS (
  SELECT v.bh, v.id, v.pos_lon - {_H} AS min_lon, v.pos_lon + {_H} AS max_lon,
         v.pos_lat - {_H} AS min_lat, v.pos_lat + {_H} AS max_lat
  FROM taxi_region v JOIN zc ON v.bh = zc.bh
  WHERE zc.kind = 'road' AND v.pos_lon IS NOT NULL AND v.pos_lat IS NOT NULL
    AND (isfinite(v.pos_lon) OR isinf(v.pos_lon)) AND (isfinite(v.pos_lat) OR isinf(v.pos_lat)))"""

_INSIDE = ("p.pos_lon > b.min_lon AND p.pos_lon < b.max_lon "
           "AND p.pos_lat > b.min_lat AND p.pos_lat < b.max_lat")

WINDOW_CTE = f"""{PINGS_CTE},
{ZONES_CTE},
wp AS (SELECT * FROM pings WHERE pos_time BETWEEN {_START} AND {_END}),
am AS (SELECT b.bh, p.* FROM wp p JOIN zc b ON b.kind = 'area' AND {_INSIDE}),
dwell AS (SELECT bh, carno, count(*) AS pings FROM am WHERE carno IS NOT NULL
          GROUP BY bh, carno HAVING count(*) > 10),
rm AS (SELECT DISTINCT b.bh, p.id, p.carno, p.company, p.pos_time, p.pos_lat, p.pos_lon, p.getpos_lat,
              p.getpos_lon, p.stoppos_lat, p.stoppos_lon, p.pos_angle, p.use_area, p.pay_amount, p.name
       FROM wp p JOIN squares b ON {_INSIDE}),
hits AS (
  SELECT a.bh, 'area' AS kind, a.id, a.carno, a.company, a.pos_time, a.pos_lat, a.pos_lon FROM am a
  WHERE EXISTS (SELECT 1 FROM dwell d WHERE d.bh = a.bh AND d.carno = a.carno)
  UNION ALL
  SELECT bh, 'road', id, carno, company, pos_time, pos_lat, pos_lon FROM rm),
latest AS (
  SELECT DISTINCT h.bh, h.carno, h.pos_time, h.pos_lat, h.pos_lon FROM hits h
  JOIN (SELECT bh, carno, max(pos_time) AS t FROM hits WHERE carno IS NOT NULL GROUP BY bh, carno) m
    ON h.bh = m.bh AND h.carno = m.carno AND h.pos_time = m.t)"""


def _key(ws: str, we: str, bh: str) -> str:
    return (f"md5(concat_ws('|', CAST(epoch_us({ws}) AS VARCHAR), CAST(epoch_us({we}) AS VARCHAR), {bh}))")


PINGS_UNION = f"WITH {PINGS_CTE} SELECT * FROM pings"

PINGS_TIME_RANGE = (f"WITH {PINGS_CTE} SELECT feed, id, carno, pos_time, pos_lat, pos_lon FROM pings "
                    f"WHERE pos_time BETWEEN {_START} AND {_END}")

PINGS_RELATIVE_WINDOW = (
    f"WITH {PINGS_CTE} SELECT TIMESTAMP '2026-03-02 12:00:00' AS window_start, {_END} AS window_end, "
    f"feed, id, carno, pos_time, pos_lat, pos_lon FROM pings WHERE pos_time BETWEEN {_START} AND {_END}")

PINGS_IN_BOX = (f"WITH {PINGS_CTE} SELECT feed, id, carno, pos_time, pos_lat, pos_lon FROM pings "
                "WHERE pos_lon > 120.05 AND pos_lon < 120.20 AND pos_lat > 30.275 AND pos_lat < 30.40")

ZONE_CATALOG = f"WITH {ZONES_CTE} SELECT bh, id_bh, kind, raw_type, regin, n_vertices FROM zc"

ZONE_BOUNDS = (f"WITH {ZONES_CTE} SELECT bh, kind, min_lon, max_lon, min_lat, max_lat, usable_vertices "
               "FROM zc")

ZONE_VERTICES = "SELECT id, bh, regin, pos_lon, pos_lat, leixin FROM taxi_region WHERE bh = '001'"

ROAD_SQUARES = f"WITH {ZONES_CTE} SELECT bh, id, min_lon, max_lon, min_lat, max_lat FROM squares"

AREA_MATCHES = f"WITH {WINDOW_CTE} SELECT bh, feed, id, carno, pos_time, pos_lat, pos_lon FROM am"

AREA_DWELL = f"WITH {WINDOW_CTE} SELECT bh, carno, pings FROM dwell"

ROAD_MATCHES = f"WITH {WINDOW_CTE} SELECT bh, id, carno, pos_time, pos_lat, pos_lon FROM rm"

ZONE_HITS = f"WITH {WINDOW_CTE} SELECT bh, kind, id, carno, pos_time, pos_lat, pos_lon FROM hits"

LATEST_POSITIONS = f"WITH {WINDOW_CTE} SELECT bh, carno, pos_time, pos_lat, pos_lon FROM latest"

RUN_COUNTS = f"""WITH {WINDOW_CTE}
SELECT zc.bh, (SELECT count(*) FROM wp) AS pings_read, count(h.bh) AS hits
FROM zc LEFT JOIN hits h ON h.bh = zc.bh GROUP BY zc.bh"""

ZONE_OCCUPANCY = f"""WITH {WINDOW_CTE},
cars AS (SELECT DISTINCT bh, carno FROM hits)
SELECT {_key(_START, _END, 'zc.bh')} AS id, {_START} AS window_start, {_END} AS window_end,
       zc.bh, zc.id_bh, CAST(count(cars.bh) AS INTEGER) AS aggregated_quantity,
       {_END} AS compute_time
FROM zc LEFT JOIN cars ON zc.bh = cars.bh GROUP BY zc.bh, zc.id_bh"""

OCCUPANCY_LAST_WINDOW = ZONE_OCCUPANCY

_NUMBER_ID = _key(_START, _END, "l.bh")

OCCUPANCY_DETAIL = f"""WITH {WINDOW_CTE}
SELECT md5(concat_ws('|', {_NUMBER_ID}, l.carno, CAST(epoch_us(l.pos_time) AS VARCHAR),
                     CAST(l.pos_lat AS VARCHAR), CAST(l.pos_lon AS VARCHAR))) AS id,
       {_NUMBER_ID} AS number_id, {_START} AS window_start, {_END} AS window_end,
       l.bh, l.carno, l.pos_time, l.pos_lat, l.pos_lon
FROM latest l"""

_WSTART = "make_timestamp(CAST(floor(epoch_us(pos_time) / 1800000000) * 1800000000 AS BIGINT))"

BY_WINDOW_CTE = f"""{PINGS_CTE},
{ZONES_CTE},
tp AS (SELECT {_WSTART} AS window_start, * FROM pings WHERE pos_time IS NOT NULL),
wins AS (SELECT DISTINCT window_start FROM tp),
wam AS (SELECT p.window_start, b.bh, p.carno, p.pos_time, p.pos_lat, p.pos_lon FROM tp p
        JOIN zc b ON b.kind = 'area' AND {_INSIDE}),
wdwell AS (SELECT window_start, bh, carno FROM wam WHERE carno IS NOT NULL
           GROUP BY window_start, bh, carno HAVING count(*) > 10),
whits AS (
  SELECT a.window_start, a.bh, a.carno, a.pos_time, a.pos_lat, a.pos_lon FROM wam a
  WHERE EXISTS (SELECT 1 FROM wdwell d WHERE d.window_start = a.window_start AND d.bh = a.bh
                AND d.carno = a.carno)
  UNION ALL
  SELECT p.window_start, b.bh, p.carno, p.pos_time, p.pos_lat, p.pos_lon FROM tp p JOIN squares b
    ON {_INSIDE}),
wcars AS (SELECT DISTINCT window_start, bh, carno FROM whits)"""

OCCUPANCY_BY_WINDOW = f"""WITH {BY_WINDOW_CTE}
SELECT w.window_start, w.window_start + INTERVAL 30 MINUTE AS window_end, zc.bh, zc.id_bh,
       CAST(count(c.bh) AS INTEGER) AS aggregated_quantity
FROM wins w CROSS JOIN zc
LEFT JOIN wcars c ON c.window_start = w.window_start AND c.bh = zc.bh
GROUP BY w.window_start, zc.bh, zc.id_bh"""

OCCUPANCY_DETAIL_BY_WINDOW = f"""WITH {BY_WINDOW_CTE},
m AS (SELECT window_start, bh, carno, max(pos_time) AS t FROM whits WHERE carno IS NOT NULL
      GROUP BY window_start, bh, carno)
SELECT DISTINCT h.window_start, h.window_start + INTERVAL 30 MINUTE AS window_end, h.bh, h.carno,
       h.pos_time, h.pos_lat, h.pos_lon
FROM whits h JOIN m ON h.window_start = m.window_start AND h.bh = m.bh AND h.carno = m.carno
  AND h.pos_time = m.t"""

ZONE_PEAK_WINDOWS = f"""WITH occ AS ({OCCUPANCY_BY_WINDOW}),
pk AS (SELECT bh, max(aggregated_quantity) AS peak_quantity FROM occ GROUP BY bh)
SELECT o.bh, pk.peak_quantity, min(o.window_start) AS peak_window_start, count(*) AS windows_at_peak
FROM occ o JOIN pk ON o.bh = pk.bh AND o.aggregated_quantity = pk.peak_quantity
GROUP BY o.bh, pk.peak_quantity"""

TOP_ZONES_PER_WINDOW = f"""WITH occ AS ({OCCUPANCY_BY_WINDOW}),
r AS (SELECT window_start, bh, aggregated_quantity,
             row_number() OVER (PARTITION BY window_start ORDER BY aggregated_quantity DESC, bh) AS rk
      FROM occ WHERE aggregated_quantity > 0)
SELECT window_start, CAST(rk AS INTEGER) AS rank, bh, aggregated_quantity FROM r WHERE rk <= 3"""

ZONE_HOURLY_PROFILE = f"""WITH occ AS ({OCCUPANCY_BY_WINDOW})
SELECT bh, CAST(hour(window_start) AS INTEGER) AS hour_of_day, count(*) AS windows,
       avg(aggregated_quantity) AS mean_quantity
FROM occ WHERE window_start >= TIMESTAMP '2026-03-02 00:00:00' AND window_end <= TIMESTAMP '2026-03-04 00:00:00'
GROUP BY bh, hour(window_start)"""

ZONE_GEOMETRY_ISSUES = f"""WITH {ZONES_CTE},
labels AS (SELECT bh, count(DISTINCT {_strip('leixin')}) + max(CASE WHEN leixin IS NULL THEN 1 ELSE 0 END)
                  AS n FROM taxi_region GROUP BY bh)
SELECT zc.bh, zc.kind, zc.n_vertices - zc.usable_vertices AS unusable_vertices,
       (zc.usable_vertices = 0 OR zc.min_lon = zc.max_lon OR zc.min_lat = zc.max_lat) AS degenerate,
       ({_strip('zc.raw_type')} IS NULL OR {_strip('zc.raw_type')} NOT IN ('区域', '路线')) AS unknown_type,
       (labels.n > 1) AS mixed_types
FROM zc JOIN labels ON zc.bh = labels.bh"""

ZONE_KEY_COLLISIONS = """WITH k AS (SELECT DISTINCT bh, CAST(bh AS BIGINT) AS id_bh FROM taxi_region),
c AS (SELECT id_bh, count(*) AS keys FROM k GROUP BY id_bh HAVING count(*) > 1)
SELECT k.id_bh, k.bh, c.keys FROM k JOIN c ON k.id_bh = c.id_bh"""

ZONE_OVERLAPS = f"""WITH {ZONES_CTE},
rects AS (
  SELECT bh, min_lon, max_lon, min_lat, max_lat FROM zc WHERE kind = 'area'
  UNION ALL SELECT bh, min_lon, max_lon, min_lat, max_lat FROM squares)
SELECT DISTINCT a.bh AS bh_a, b.bh AS bh_b, ka.kind AS kind_a, kb.kind AS kind_b
FROM rects a JOIN rects b ON a.bh < b.bh
  AND greatest(a.min_lon, b.min_lon) < least(a.max_lon, b.max_lon)
  AND greatest(a.min_lat, b.min_lat) < least(a.max_lat, b.max_lat)
JOIN zc ka ON ka.bh = a.bh JOIN zc kb ON kb.bh = b.bh"""

ROAD_VERTEX_LOAD = f"""WITH {PINGS_CTE},
{ZONES_CTE},
tp AS (SELECT {_WSTART} AS window_start, * FROM pings WHERE pos_time IS NOT NULL)
SELECT p.window_start, b.id, b.bh, count(*) AS pings,
       count(DISTINCT p.carno) + max(CASE WHEN p.carno IS NULL THEN 1 ELSE 0 END) AS vehicles
FROM tp p JOIN squares b ON {_INSIDE}
GROUP BY p.window_start, b.id, b.bh"""

DWELL_THRESHOLD_SENSITIVITY = f"""WITH {WINDOW_CTE},
pc AS (SELECT bh, carno, count(*) AS c FROM am WHERE carno IS NOT NULL GROUP BY bh, carno),
t AS (SELECT CAST(range AS INTEGER) AS threshold FROM range(0, 31))
SELECT zc.bh, t.threshold, count(pc.carno) AS vehicles
FROM zc CROSS JOIN t LEFT JOIN pc ON pc.bh = zc.bh AND pc.c > t.threshold
WHERE zc.kind = 'area' GROUP BY zc.bh, t.threshold"""

COMPANY_ZONE_OCCUPANCY = f"""WITH {WINDOW_CTE}
SELECT bh, company, count(*) AS vehicles FROM (SELECT DISTINCT bh, company, carno FROM hits) x
GROUP BY bh, company"""

APPROX_ZONE_OCCUPANCY = f"""WITH occ AS ({OCCUPANCY_BY_WINDOW})
SELECT window_start, bh, CAST(aggregated_quantity AS BIGINT) AS approx_quantity FROM occ"""

GRID_DENSITY = f"""WITH {PINGS_CTE}
SELECT CAST(floor(pos_lon / 0.01) AS BIGINT) AS cell_x, CAST(floor(pos_lat / 0.01) AS BIGINT) AS cell_y,
       date_trunc('hour', pos_time) AS hour, count(*) AS pings, count(DISTINCT carno) AS vehicles
FROM pings WHERE pos_time IS NOT NULL AND pos_lat IS NOT NULL AND pos_lon IS NOT NULL
  AND isfinite(pos_lat) AND isfinite(pos_lon)
GROUP BY 1, 2, 3"""

VEHICLE_DAILY_ACTIVITY = f"""WITH {PINGS_CTE}
SELECT carno, CAST(pos_time AS DATE) AS day, count(*) AS pings,
       count(CASE WHEN pos_lat IS NOT NULL AND pos_lon IS NOT NULL THEN 1 END) AS located,
       min(pos_time) AS first_seen, max(pos_time) AS last_seen
FROM pings WHERE carno IS NOT NULL AND pos_time IS NOT NULL GROUP BY 1, 2"""

VEHICLE_LAST_POSITION = f"""WITH {PINGS_CTE},
u AS (SELECT *, row_number() OVER (PARTITION BY carno
        ORDER BY pos_time DESC, pos_lat, pos_lon, feed, id) AS rn
      FROM pings WHERE carno IS NOT NULL AND pos_time <= {_END}
        AND pos_lat IS NOT NULL AND pos_lon IS NOT NULL)
SELECT carno, pos_time, pos_lat, pos_lon, feed, id FROM u WHERE rn = 1"""

STALE_VEHICLES = f"""WITH last AS ({VEHICLE_LAST_POSITION})
SELECT carno, pos_time AS last_seen,
       CAST(floor((epoch_us({_END}) - epoch_us(pos_time)) / 60000000) AS BIGINT) AS minutes_since
FROM last WHERE pos_time < {_END} - INTERVAL 30 MINUTE"""

_DP = f"""{PINGS_CTE},
dp AS (SELECT DISTINCT carno, pos_time, pos_lat, pos_lon FROM pings
       WHERE carno IS NOT NULL AND pos_time IS NOT NULL AND pos_lat IS NOT NULL AND pos_lon IS NOT NULL),
sq AS (SELECT *, lag(pos_time) OVER w AS prev_time, lag(pos_lat) OVER w AS prev_lat,
              lag(pos_lon) OVER w AS prev_lon
       FROM dp WINDOW w AS (PARTITION BY carno ORDER BY pos_time, pos_lat, pos_lon))"""

VEHICLE_TRIPS = f"""WITH {_DP},
fl AS (SELECT *, sum(CASE WHEN prev_time IS NULL OR epoch(pos_time) - epoch(prev_time) > 600
                          THEN 1 ELSE 0 END)
                 OVER (PARTITION BY carno ORDER BY pos_time, pos_lat, pos_lon) AS trip FROM sq)
SELECT carno, min(pos_time) AS trip_start, max(pos_time) AS trip_end, count(*) AS pings,
       arg_min(pos_lat, (epoch_us(pos_time), pos_lat, pos_lon)) AS start_lat,
       arg_min(pos_lon, (epoch_us(pos_time), pos_lat, pos_lon)) AS start_lon,
       arg_max(pos_lat, (epoch_us(pos_time), pos_lat, pos_lon)) AS end_lat,
       arg_max(pos_lon, (epoch_us(pos_time), pos_lat, pos_lon)) AS end_lon
FROM fl GROUP BY carno, trip"""

GPS_JUMPS = f"""WITH {_DP},
d AS (SELECT carno, pos_time, prev_time,
             2 * 6371008.8 * asin(least(1.0, sqrt(
               power(sin(radians(pos_lat - prev_lat) / 2), 2)
               + cos(radians(prev_lat)) * cos(radians(pos_lat))
                 * power(sin(radians(pos_lon - prev_lon) / 2), 2)))) AS distance_m
      FROM sq WHERE prev_time IS NOT NULL AND pos_time > prev_time)
SELECT carno, pos_time, prev_time, distance_m,
       distance_m / (epoch_us(pos_time) - epoch_us(prev_time)) * 1e6 AS speed_mps
FROM d WHERE distance_m / (epoch_us(pos_time) - epoch_us(prev_time)) * 1e6 > 50"""

_GAPS = f"""{PINGS_CTE},
t AS (SELECT DISTINCT carno, pos_time FROM pings WHERE carno IS NOT NULL AND pos_time IS NOT NULL),
g AS (SELECT carno, epoch(pos_time) - epoch(lag(pos_time) OVER (PARTITION BY carno ORDER BY pos_time))
             AS gap_s FROM t)"""

PING_INTERVAL_STATS = f"""WITH {_GAPS}
SELECT carno, count(gap_s) AS gaps, avg(gap_s) AS mean_gap_s, CAST(max(gap_s) AS BIGINT) AS max_gap_s
FROM g WHERE gap_s IS NOT NULL GROUP BY carno"""

HOT_PLATES = f"""WITH {PINGS_CTE},
c AS (SELECT carno, count(*) AS pings FROM pings WHERE carno IS NOT NULL GROUP BY carno),
r AS (SELECT *, row_number() OVER (ORDER BY pings DESC, carno) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, carno, pings, pings / (SELECT count(*) FROM pings) AS share
FROM r WHERE rk <= 10"""

HEAVY_PLATES_APPROX = f"""WITH {PINGS_CTE}
SELECT carno, count(*) AS approx_pings FROM pings WHERE carno IS NOT NULL GROUP BY carno
HAVING count(*) >= 0.05 * (SELECT count(*) FROM pings)"""

DISTINCT_VEHICLES_APPROX = f"""WITH {PINGS_CTE}
SELECT CAST(pos_time AS DATE) AS day, count(DISTINCT carno) AS approx_vehicles
FROM pings WHERE pos_time IS NOT NULL GROUP BY 1"""

FARE_BY_COMPANY_DAY = f"""WITH {PINGS_CTE},
f AS (SELECT min(company) AS company, carno, pos_time, pay_amount FROM pings
      WHERE pos_time IS NOT NULL AND {_num('pay_amount')} > 0 GROUP BY carno, pos_time, pay_amount)
SELECT company, CAST(pos_time AS DATE) AS day, count(*) AS fares, sum({_num('pay_amount')}) AS total,
       avg({_num('pay_amount')}) AS mean_fare
FROM f GROUP BY 1, 2"""

PICKUPS_BY_ZONE = f"""WITH {PINGS_CTE},
{ZONES_CTE},
pk AS (SELECT carno, getpos_lat, getpos_lon, min(pos_time) AS pos_time FROM pings
       WHERE carno IS NOT NULL AND pos_time IS NOT NULL
         AND {_num('getpos_lat')} IS NOT NULL AND {_num('getpos_lon')} IS NOT NULL
       GROUP BY 1, 2, 3),
p AS (SELECT carno, pos_time, {_num('getpos_lat')} AS pos_lat, {_num('getpos_lon')} AS pos_lon FROM pk)
SELECT b.bh, date_trunc('hour', p.pos_time) AS hour, count(*) AS pickups,
       count(DISTINCT p.carno) AS vehicles
FROM p JOIN zc b ON b.kind = 'area' AND {_INSIDE} GROUP BY 1, 2"""

DROPOFFS_BY_ZONE = f"""WITH {PINGS_CTE},
{ZONES_CTE},
dk AS (SELECT DISTINCT carno, pos_time, stoppos_lat, stoppos_lon FROM pings
       WHERE carno IS NOT NULL AND pos_time IS NOT NULL
         AND {_num('stoppos_lat')} IS NOT NULL AND {_num('stoppos_lon')} IS NOT NULL),
p AS (SELECT carno, pos_time, {_num('stoppos_lat')} AS pos_lat, {_num('stoppos_lon')} AS pos_lon FROM dk)
SELECT b.bh, date_trunc('hour', p.pos_time) AS hour, count(*) AS dropoffs,
       count(DISTINCT p.carno) AS vehicles
FROM p JOIN zc b ON b.kind = 'area' AND {_INSIDE} GROUP BY 1, 2"""

PICKUP_DROPOFF_MATRIX = f"""WITH {PINGS_CTE},
{ZONES_CTE},
t AS (SELECT DISTINCT carno, pos_time, getpos_lat, getpos_lon, stoppos_lat, stoppos_lon FROM pings
      WHERE carno IS NOT NULL AND pos_time IS NOT NULL AND {_num('getpos_lat')} IS NOT NULL
        AND {_num('getpos_lon')} IS NOT NULL AND {_num('stoppos_lat')} IS NOT NULL
        AND {_num('stoppos_lon')} IS NOT NULL),
p AS (SELECT {_num('getpos_lat')} AS glat, {_num('getpos_lon')} AS glon,
             {_num('stoppos_lat')} AS slat, {_num('stoppos_lon')} AS slon FROM t)
SELECT a.bh AS from_bh, b.bh AS to_bh, count(*) AS trips
FROM p JOIN zc a ON a.kind = 'area' AND p.glon > a.min_lon AND p.glon < a.max_lon
                  AND p.glat > a.min_lat AND p.glat < a.max_lat
       JOIN zc b ON b.kind = 'area' AND p.slon > b.min_lon AND p.slon < b.max_lon
                  AND p.slat > b.min_lat AND p.slat < b.max_lat
GROUP BY 1, 2"""

_RAW = """'taxigps' AS feed, id, carno, company, pos_time, pos_lat, pos_lon, getpos_lat, getpos_lon,
  stoppos_lat, stoppos_lon, pos_angle, use_area, pay_amount, name, idcard, sex, telephone, address,
  plate_time, bz"""

PING_QUARANTINE = f"""WITH raw AS (
  SELECT {_RAW} FROM taxigps UNION ALL SELECT {_RAW.replace("'taxigps'", "'k_h_taxigps'")} FROM k_h_taxigps),
r AS (SELECT *, CASE WHEN pos_time IS NULL THEN 'null_time' WHEN {_num('pos_lat')} IS NULL THEN 'bad_lat'
                     WHEN {_num('pos_lon')} IS NULL THEN 'bad_lon' END AS reason FROM raw)
SELECT feed, id, reason, timezone('UTC', pos_time) AS pos_time, pos_lat AS raw_lat, pos_lon AS raw_lon
FROM r WHERE reason IS NOT NULL"""

PING_INGEST = f"""WITH {PINGS_CTE}
SELECT feed, id, carno, company, pos_time, pos_lat, pos_lon, pay_amount, CAST(pos_time AS DATE) AS event_date
FROM pings WHERE pos_time IS NOT NULL AND pos_lat IS NOT NULL AND pos_lon IS NOT NULL"""

PING_QUALITY_REPORT = f"""WITH {PINGS_CTE}
SELECT feed, CAST(pos_time AS DATE) AS event_date, count(*) AS rows,
       count(CASE WHEN carno IS NULL THEN 1 END) AS null_plate,
       count(CASE WHEN carno = '' THEN 1 END) AS empty_plate,
       count(CASE WHEN pos_lat IS NULL THEN 1 END) AS bad_lat,
       count(CASE WHEN pos_lon IS NULL THEN 1 END) AS bad_lon,
       count(CASE WHEN pos_lat = 0 AND pos_lon = 0 THEN 1 END) AS zero_position
FROM pings GROUP BY 1, 2"""

DUPLICATE_PINGS = f"""WITH raw AS (
  SELECT {_RAW} FROM taxigps UNION ALL SELECT {_RAW.replace("'taxigps'", "'k_h_taxigps'")} FROM k_h_taxigps)
SELECT feed, min(id) AS first_id, count(*) AS copies, carno, timezone('UTC', pos_time) AS pos_time
FROM raw GROUP BY feed, carno, company, pos_time, pos_lat, pos_lon, getpos_lat, getpos_lon, stoppos_lat,
  stoppos_lon, pos_angle, use_area, pay_amount, name, idcard, sex, telephone, address, plate_time, bz
HAVING count(*) >= 2"""

FEED_OVERLAP = """SELECT a.id, (a.carno IS NOT DISTINCT FROM b.carno AND a.company IS NOT DISTINCT FROM b.company
  AND a.pos_time IS NOT DISTINCT FROM b.pos_time AND a.pos_lat IS NOT DISTINCT FROM b.pos_lat
  AND a.pos_lon IS NOT DISTINCT FROM b.pos_lon AND a.getpos_lat IS NOT DISTINCT FROM b.getpos_lat
  AND a.getpos_lon IS NOT DISTINCT FROM b.getpos_lon AND a.stoppos_lat IS NOT DISTINCT FROM b.stoppos_lat
  AND a.stoppos_lon IS NOT DISTINCT FROM b.stoppos_lon AND a.pos_angle IS NOT DISTINCT FROM b.pos_angle
  AND a.use_area IS NOT DISTINCT FROM b.use_area AND a.pay_amount IS NOT DISTINCT FROM b.pay_amount
  AND a.name IS NOT DISTINCT FROM b.name AND a.idcard IS NOT DISTINCT FROM b.idcard
  AND a.sex IS NOT DISTINCT FROM b.sex AND a.telephone IS NOT DISTINCT FROM b.telephone
  AND a.address IS NOT DISTINCT FROM b.address AND a.plate_time IS NOT DISTINCT FROM b.plate_time
  AND a.bz IS NOT DISTINCT FROM b.bz) AS identical, timezone('UTC', a.pos_time) AS pos_time
FROM taxigps a JOIN k_h_taxigps b ON a.id = b.id"""

PING_DEDUP_UNION = f"""WITH {PINGS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed DESC) AS rn,
             count(*) OVER (PARTITION BY id) AS n FROM pings)
SELECT id, carno, pos_time, pos_lat, pos_lon, company, pay_amount, n > 1 AS in_both FROM r WHERE rn = 1"""

DETAIL_ORPHANS = """SELECT id, number_id, pos_lat, pos_lon, timezone('UTC', pos_time) AS pos_time, carno
FROM taxidetail d WHERE NOT EXISTS (SELECT 1 FROM taxinumber s WHERE s.id = d.number_id)"""

ROAD_FIT_OLS = f"""WITH {ZONES_CTE},
v AS (SELECT t.bh, t.pos_lat, t.pos_lon FROM taxi_region t JOIN zc ON t.bh = zc.bh
      WHERE zc.kind = 'road' AND t.pos_lon IS NOT NULL AND t.pos_lat IS NOT NULL
        AND (isfinite(t.pos_lon) OR isinf(t.pos_lon)) AND (isfinite(t.pos_lat) OR isinf(t.pos_lat))),
m AS (SELECT bh, count(*) AS n, var_pop(pos_lat) AS vx, covar_pop(pos_lat, pos_lon) AS cxy,
             avg(pos_lat) AS mx, avg(pos_lon) AS my FROM v GROUP BY bh)
SELECT zc.bh, coalesce(m.n, 0) AS n,
       CASE WHEN m.n >= 2 AND m.vx > 0 THEN m.cxy / m.vx END AS slope,
       CASE WHEN m.n >= 2 AND m.vx > 0 THEN m.my - m.cxy / m.vx * m.mx END AS intercept
FROM zc LEFT JOIN m ON zc.bh = m.bh WHERE zc.kind = 'road'"""

LR_SCAN = r"""WITH f AS (
  SELECT line_id, file, list_transform(string_split(line, ','),
         lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS v FROM lr_lines)
SELECT line_id, file, CAST(v[1] AS DOUBLE) AS Population, CAST(v[2] AS DOUBLE) AS Income,
       CAST(v[3] AS DOUBLE) AS Illiteracy, CAST(v[4] AS DOUBLE) AS LifeExp, CAST(v[5] AS DOUBLE) AS Murder,
       CAST(v[6] AS DOUBLE) AS HSGrad, CAST(v[7] AS DOUBLE) AS Frost, CAST(v[8] AS DOUBLE) AS Area
FROM f WHERE len(v) = 8
  AND list_bool_and(list_transform(v, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))"""


ALL = {
    "pings_union": PINGS_UNION,
    "pings_time_range": PINGS_TIME_RANGE,
    "pings_relative_window": PINGS_RELATIVE_WINDOW,
    "pings_in_box": PINGS_IN_BOX,
    "zone_catalog": ZONE_CATALOG,
    "zone_bounds": ZONE_BOUNDS,
    "zone_vertices": ZONE_VERTICES,
    "road_squares": ROAD_SQUARES,
    "area_matches": AREA_MATCHES,
    "area_dwell": AREA_DWELL,
    "road_matches": ROAD_MATCHES,
    "zone_hits": ZONE_HITS,
    "latest_positions": LATEST_POSITIONS,
    "run_counts": RUN_COUNTS,
    "zone_occupancy": ZONE_OCCUPANCY,
    "occupancy_detail": OCCUPANCY_DETAIL,
    "occupancy_by_window": OCCUPANCY_BY_WINDOW,
    "occupancy_detail_by_window": OCCUPANCY_DETAIL_BY_WINDOW,
    "zone_peak_windows": ZONE_PEAK_WINDOWS,
    "top_zones_per_window": TOP_ZONES_PER_WINDOW,
    "zone_hourly_profile": ZONE_HOURLY_PROFILE,
    "zone_geometry_issues": ZONE_GEOMETRY_ISSUES,
    "zone_key_collisions": ZONE_KEY_COLLISIONS,
    "zone_overlaps": ZONE_OVERLAPS,
    "road_vertex_load": ROAD_VERTEX_LOAD,
    "dwell_threshold_sensitivity": DWELL_THRESHOLD_SENSITIVITY,
    "company_zone_occupancy": COMPANY_ZONE_OCCUPANCY,
    "grid_density": GRID_DENSITY,
    "vehicle_daily_activity": VEHICLE_DAILY_ACTIVITY,
    "vehicle_last_position": VEHICLE_LAST_POSITION,
    "stale_vehicles": STALE_VEHICLES,
    "vehicle_trips": VEHICLE_TRIPS,
    "gps_jumps": GPS_JUMPS,
    "ping_interval_stats": PING_INTERVAL_STATS,
    "hot_plates": HOT_PLATES,
    "heavy_plates_approx": HEAVY_PLATES_APPROX,
    "fare_by_company_day": FARE_BY_COMPANY_DAY,
    "pickups_by_zone": PICKUPS_BY_ZONE,
    "dropoffs_by_zone": DROPOFFS_BY_ZONE,
    "pickup_dropoff_matrix": PICKUP_DROPOFF_MATRIX,
    "ping_quarantine": PING_QUARANTINE,
    "ping_ingest": PING_INGEST,
    "ping_quality_report": PING_QUALITY_REPORT,
    "duplicate_pings": DUPLICATE_PINGS,
    "feed_overlap": FEED_OVERLAP,
    "ping_dedup_union": PING_DEDUP_UNION,
    "detail_orphans": DETAIL_ORPHANS,
    "road_fit_ols": ROAD_FIT_OLS,
    "lr_scan": LR_SCAN,
}
