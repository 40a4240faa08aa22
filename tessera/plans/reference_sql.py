"""Reference SQL for some queries, written independently of the DataFrame code.

The statements run on DuckDB over the raw tables registered as views under their
table names.  They parse the text with plain regular expressions and use closed-form
arithmetic, so they share no code with the Spark plans they check.
"""

# A finite number as accepted in WKT text: sign, digits, optional fraction and exponent.
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?"

CURRENT_POIS = rf"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY poi_id ORDER BY updated_at DESC) AS rn FROM pois
), latest AS (
  SELECT poi_id, upper(regexp_replace(wkt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS t
  FROM ranked WHERE rn = 1
), parsed AS (
  SELECT poi_id,
         TRY_CAST(regexp_extract(t, '^POINT *\( *({_NUM}) +({_NUM}) *\)$', 1) AS DOUBLE) AS x,
         TRY_CAST(regexp_extract(t, '^POINT *\( *({_NUM}) +({_NUM}) *\)$', 5) AS DOUBLE) AS y
  FROM latest
  WHERE regexp_matches(t, '^POINT *\( *{_NUM} +{_NUM} *\)$')
)
SELECT * FROM parsed WHERE isfinite(x) AND isfinite(y)
"""

WINDOW_POINTS = f"""
WITH cur AS ({CURRENT_POIS})
SELECT w.window_id,
       (SELECT count(*) FROM cur
         WHERE cur.x BETWEEN w.xmin AND w.xmax AND cur.y BETWEEN w.ymin AND w.ymax) AS n_inside
FROM windows w
"""

ZORDER_CODES = f"""
WITH cur AS ({CURRENT_POIS}),
cells AS (
  SELECT poi_id,
         CAST(floor((x + 180.0) / (360.0 / 65536.0)) AS BIGINT) AS ix,
         CAST(floor((y + 90.0) / (360.0 / 65536.0)) AS BIGINT) AS iy
  FROM cur
)
SELECT poi_id, ix, iy,
       (SELECT sum(((ix >> b) & 1) << (2 * b)) + sum(((iy >> b) & 1) << (2 * b + 1))
          FROM range(0, 16) r(b))::BIGINT AS zcode
FROM cells
"""

POINT_POINT_PAIRS = f"""
WITH cur AS ({CURRENT_POIS})
SELECT a.poi_id AS left_id, b.poi_id AS right_id
FROM cur a JOIN cur b ON a.x = b.x AND a.y = b.y AND a.poi_id < b.poi_id
"""

POI_DISTANCE_PAIRS = f"""
WITH cur AS ({CURRENT_POIS})
SELECT a.poi_id AS left_id, b.poi_id AS right_id, (a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 AS dist2
FROM cur a JOIN cur b ON a.poi_id < b.poi_id
WHERE (a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 <= 0.0005 * 0.0005
"""
