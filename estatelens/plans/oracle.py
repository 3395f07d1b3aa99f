"""Reference SQL (DuckDB dialect) stating what each deterministic job
returns, over the tables registered as views ``deeds``, ``deed_amendments``
and ``projects``. The test suite runs every statement and compares it with
the Spark job; jobs whose values depend on a fitted model, a seeded
choice or a sketch have no statement here.
"""

from __future__ import annotations

DEED_DATE = ("CASE WHEN regexp_full_match(instance_date, "
             "'[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
             "THEN try_strptime(instance_date, '%d-%m-%Y')::DATE END")
IN_WINDOW = "BETWEEN DATE '1990-01-01' AND DATE '2024-12-31'"
NUMBER_RE = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
SPACE_RE = r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$'"

NUMERIC = ("procedure_area", "actual_worth", "meter_sale_price", "rent_value",
           "meter_rent_price")
TEXT = ("property_type_en", "property_usage_en", "reg_type_en", "area_name_en",
        "trans_group_en", "procedure_name_en", "nearest_landmark_en",
        "nearest_metro_en", "nearest_mall_en")
CATEGORICAL = ("property_type_en", "reg_type_en", "area_name_en",
               "trans_group_en", "procedure_name_en")


def _num(c: str, text: bool) -> str:
    if text:
        return (f"CASE WHEN regexp_full_match({c}, {NUMBER_RE}) AND "
                f"isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END")
    return f"CASE WHEN isfinite({c}) THEN {c} END"


def _clean(c: str) -> str:
    return f"coalesce(nullif(regexp_replace({c}, {SPACE_RE}, '', 'g'), ''), 'Unknown')"


def _round(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


_TEXT_NUM = {"procedure_area": False, "actual_worth": False,
             "meter_sale_price": True, "rent_value": True, "meter_rent_price": True}

_COERCE = ", ".join(f"{_num(c, t)} AS {c}" for c, t in _TEXT_NUM.items())

# The preparation as a chain of common table expressions.
PREPARED_CTES = f"""
dated AS (SELECT *, {DEED_DATE} AS deed_date FROM deeds),
kept AS (SELECT * FROM dated WHERE deed_date {IN_WINDOW}),
coerced AS (
  SELECT transaction_id, trans_group_en, procedure_name_en,
         deed_date AS instance_date, property_type_en, property_sub_type_en,
         property_usage_en, reg_type_en, area_name_en, nearest_landmark_en,
         nearest_metro_en, nearest_mall_en, {_COERCE}, received_at,
         CAST(year(deed_date) AS INTEGER) AS year,
         CAST(month(deed_date) AS INTEGER) AS month,
         CAST(quarter(deed_date) AS INTEGER) AS quarter,
         CAST(isodow(deed_date) - 1 AS INTEGER) AS day_of_week
  FROM kept),
priced AS (
  SELECT *, CASE WHEN procedure_area <> 0 THEN actual_worth / procedure_area END
            AS price_per_sqm FROM coerced),
medians AS (
  SELECT property_type_en AS g, {", ".join(f"median({c}) AS m_{c}" for c in NUMERIC)}
  FROM priced WHERE property_type_en IS NOT NULL GROUP BY 1),
imputed AS (
  SELECT p.* REPLACE ({", ".join(f"coalesce(p.{c}, m.m_{c}) AS {c}" for c in NUMERIC)})
  FROM priced p LEFT JOIN medians m ON p.property_type_en = m.g),
flagged AS (
  SELECT *,
    CASE WHEN contains(property_usage_en, 'Residential') THEN 1 ELSE 0 END AS is_residential,
    CASE WHEN contains(property_usage_en, 'Commercial') THEN 1 ELSE 0 END AS is_commercial
  FROM imputed),
cleaned AS (SELECT * REPLACE ({", ".join(f"{_clean(c)} AS {c}" for c in TEXT)}) FROM flagged),
mapping AS (
  SELECT column_name, label,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, label FROM (
    {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS label FROM cleaned" for c in CATEGORICAL)}))),
encoded AS (
  SELECT c.*, {", ".join(f"m_{c}.code AS {c}_encoded" for c in CATEGORICAL)}
  FROM cleaned c {" ".join(f"LEFT JOIN mapping m_{c} ON m_{c}.column_name = '{c}' AND m_{c}.label = c.{c}" for c in CATEGORICAL)}),
filled AS (
  SELECT *,
    last_value(actual_worth IGNORE NULLS) OVER w AS f_aw,
    last_value(price_per_sqm IGNORE NULLS) OVER w AS f_pp,
    avg(actual_worth) OVER w90 AS aw3, avg(actual_worth) OVER w180 AS aw6,
    avg(price_per_sqm) OVER w90 AS pp3, avg(price_per_sqm) OVER w180 AS pp6
  FROM encoded
  WINDOW w AS (PARTITION BY property_type_en ORDER BY @ORDER@
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w90 AS (PARTITION BY property_type_en ORDER BY @ORDER@
                 ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
         w180 AS (PARTITION BY property_type_en ORDER BY @ORDER@
                  ROWS BETWEEN 179 PRECEDING AND CURRENT ROW)),
lagged AS (
  SELECT *,
    lag(f_aw, 365) OVER o AS l_aw, lag(f_pp, 365) OVER o AS l_pp
  FROM filled
  WINDOW o AS (PARTITION BY property_type_en ORDER BY @ORDER@)),
sequenced AS (
  SELECT * EXCLUDE (f_aw, f_pp, l_aw, l_pp, aw3, aw6, pp3, pp6),
    aw3 AS actual_worth_rolling_mean_3m, aw6 AS actual_worth_rolling_mean_6m,
    CASE WHEN l_aw <> 0 THEN f_aw / l_aw - 1 END AS actual_worth_yoy_change,
    pp3 AS price_per_sqm_rolling_mean_3m, pp6 AS price_per_sqm_rolling_mean_6m,
    CASE WHEN l_pp <> 0 THEN f_pp / l_pp - 1 END AS price_per_sqm_yoy_change
  FROM lagged),
prepared AS (
  SELECT *, CASE WHEN avg_area_price <> 0 THEN price_per_sqm / avg_area_price END
            AS price_to_area_avg_ratio
  FROM (SELECT *, avg(price_per_sqm) OVER (PARTITION BY area_name_en) AS avg_area_price
        FROM sequenced))
"""


_SEQUENCE_ORDER = ", ".join(
    f"{c} NULLS FIRST" for c in (
        "instance_date", "transaction_id", "received_at", "actual_worth",
        "price_per_sqm", "trans_group_en", "procedure_name_en", "property_sub_type_en",
        "property_usage_en", "reg_type_en", "area_name_en", "nearest_landmark_en",
        "nearest_metro_en", "nearest_mall_en", "procedure_area", "meter_sale_price",
        "rent_value", "meter_rent_price"))
PREPARED_CTES = PREPARED_CTES.replace("@ORDER@", _SEQUENCE_ORDER)


def with_prepared(tail: str) -> str:
    return f"WITH {PREPARED_CTES.strip()}\n{tail.strip()}"


PARSE_DEED_DATES = f"SELECT transaction_id, instance_date, {DEED_DATE} AS deed_date FROM deeds"

CALENDAR_FEATURES = f"""
SELECT transaction_id, deed_date, CAST(year(deed_date) AS INTEGER) AS year,
       CAST(month(deed_date) AS INTEGER) AS month,
       CAST(quarter(deed_date) AS INTEGER) AS quarter,
       CAST(isodow(deed_date) - 1 AS INTEGER) AS day_of_week
FROM (SELECT transaction_id, {DEED_DATE} AS deed_date FROM deeds)
WHERE deed_date {IN_WINDOW}"""

COERCE_NUMERIC = f"SELECT transaction_id, {_COERCE} FROM deeds"

UNIT_PRICE = f"""
SELECT transaction_id,
       CASE WHEN procedure_area <> 0 THEN actual_worth / procedure_area END AS price_per_sqm
FROM (SELECT transaction_id, {_COERCE} FROM deeds)"""

USAGE_FLAGS = """
SELECT transaction_id, property_usage_en,
  CASE WHEN contains(property_usage_en, 'Residential') THEN 1 ELSE 0 END AS is_residential,
  CASE WHEN contains(property_usage_en, 'Commercial') THEN 1 ELSE 0 END AS is_commercial
FROM deeds"""

CLEAN_TEXT = f"SELECT transaction_id, {', '.join(f'{_clean(c)} AS {c}' for c in TEXT)} FROM deeds"

QUARANTINE_REJECTED_ROWS = f"""
SELECT transaction_id, instance_date,
       CASE WHEN deed_date IS NULL THEN 'invalid_date' ELSE 'out_of_range' END AS reason
FROM (SELECT transaction_id, instance_date, {DEED_DATE} AS deed_date FROM deeds)
WHERE deed_date IS NULL OR NOT (deed_date {IN_WINDOW})"""

IMPUTE_TYPE_MEDIANS = with_prepared(
    f"SELECT transaction_id, property_type_en, {', '.join(NUMERIC)} FROM imputed")

LABEL_MAPPING = with_prepared("SELECT column_name, label, code FROM mapping")

LABEL_ENCODE = with_prepared(
    f"SELECT transaction_id, {', '.join(c + '_encoded' for c in CATEGORICAL)} FROM encoded")

ROLLING_MEAN_3M = with_prepared("""
SELECT transaction_id, property_type_en, actual_worth_rolling_mean_3m,
       price_per_sqm_rolling_mean_3m FROM sequenced""")

ROLLING_MEAN_6M = with_prepared("""
SELECT transaction_id, property_type_en, actual_worth_rolling_mean_6m,
       price_per_sqm_rolling_mean_6m FROM sequenced""")

LAGGED_CHANGE = with_prepared("""
SELECT transaction_id, property_type_en, actual_worth_yoy_change,
       price_per_sqm_yoy_change FROM sequenced""")

AREA_PRICE_FEATURES = with_prepared("""
SELECT transaction_id, area_name_en, avg_area_price, price_to_area_avg_ratio
FROM prepared""")

PREPARED_COLUMNS = (
    "transaction_id", "trans_group_en", "procedure_name_en", "instance_date",
    "property_type_en", "property_sub_type_en", "property_usage_en", "reg_type_en",
    "area_name_en", "nearest_landmark_en", "nearest_metro_en", "nearest_mall_en",
    "procedure_area", "actual_worth", "meter_sale_price", "rent_value",
    "meter_rent_price", "received_at", "year", "month", "quarter", "day_of_week",
    "price_per_sqm", "is_residential", "is_commercial", "property_type_en_encoded",
    "reg_type_en_encoded", "area_name_en_encoded", "trans_group_en_encoded",
    "procedure_name_en_encoded", "actual_worth_rolling_mean_3m",
    "actual_worth_rolling_mean_6m", "actual_worth_yoy_change",
    "price_per_sqm_rolling_mean_3m", "price_per_sqm_rolling_mean_6m",
    "price_per_sqm_yoy_change", "avg_area_price", "price_to_area_avg_ratio")

PREPARE_TRANSACTIONS = with_prepared(f"SELECT {', '.join(PREPARED_COLUMNS)} FROM prepared")

TRAINING_FEATURES = with_prepared("""
SELECT year, month, quarter, day_of_week, procedure_area, price_per_sqm,
       is_residential, is_commercial, property_type_en_encoded, reg_type_en_encoded,
       area_name_en_encoded, trans_group_en_encoded, price_per_sqm_rolling_mean_3m,
       price_per_sqm_rolling_mean_6m, price_per_sqm_yoy_change, avg_area_price,
       price_to_area_avg_ratio FROM prepared""")

SORT_CHRONOLOGICALLY = with_prepared("""
SELECT transaction_id, instance_date,
       CAST(row_number() OVER (ORDER BY instance_date, transaction_id) AS BIGINT) AS position
FROM prepared""")

PRICE_PER_SQFT = with_prepared(
    "SELECT transaction_id, year, price_per_sqm / 10.764 AS price_per_sqft FROM prepared")

YEARLY_AVERAGE_PRICE = with_prepared(f"""
SELECT year, {_round('avg(price_per_sqm / 10.764)')} AS avg_price_per_sqft
FROM prepared GROUP BY year""")

PEAK_YEAR = with_prepared(f"""
SELECT year, avg_price_per_sqft FROM (
  SELECT year, {_round('avg(price_per_sqm / 10.764)')} AS avg_price_per_sqft
  FROM prepared GROUP BY year)
WHERE avg_price_per_sqft IS NOT NULL
ORDER BY avg_price_per_sqft DESC, year LIMIT 1""")


def _yearly_analysis(by: str = "") -> str:
    key = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return with_prepared(f"""
SELECT {key}year, avg_price_per_sqft,
  CASE WHEN prev <> 0 THEN 100 * (filled / prev - 1) END AS pct_change,
  (rn = 1 AND avg_price_per_sqft IS NOT NULL) AS is_peak
FROM (
  SELECT *, lag(filled) OVER ({part}ORDER BY year) AS prev,
         row_number() OVER ({part}ORDER BY avg_price_per_sqft DESC NULLS LAST, year) AS rn
  FROM (
    SELECT *, last_value(avg_price_per_sqft IGNORE NULLS) OVER (
             {part}ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
    FROM (SELECT {key}year, {_round('avg(price_per_sqm / 10.764)')} AS avg_price_per_sqft
          FROM prepared GROUP BY {key}year)))""")


YEARLY_PRICE_ANALYSIS = _yearly_analysis()
SEGMENT_YEARLY_PRICE_ANALYSIS = _yearly_analysis("area_name_en")


def _profile(col: str, modes: tuple[tuple[str, str], ...]) -> str:
    mode_ctes = ",\n".join(f"""
mode_{alias} AS (
  SELECT {col} AS loc, {src} AS {alias} FROM (
    SELECT {col}, {src}, row_number() OVER (PARTITION BY {col}
             ORDER BY count(*) DESC, {src}) AS rn
    FROM rows GROUP BY {col}, {src}) WHERE rn = 1)""" for src, alias in modes)
    joins = " ".join(f"LEFT JOIN mode_{alias} ON mode_{alias}.loc = s.{col}"
                     for _, alias in modes)
    cols = ", ".join(alias for _, alias in modes)
    return with_prepared(f""",
rows AS (SELECT *, price_per_sqm / 10.764 AS p FROM prepared
         WHERE {col} IS NOT NULL AND {col} <> 'Unknown'),
stats AS (
  SELECT {col}, count(p) AS number_of_properties,
         {_round('avg(p)')} AS avg_price_per_sqft,
         {_round('median(p)')} AS median_price_per_sqft,
         {_round('stddev_samp(p)')} AS std_price_per_sqft,
         {_round('avg(actual_worth)')} AS avg_actual_worth
  FROM rows GROUP BY {col}),
{mode_ctes}
SELECT s.*, {cols},
  CAST(row_number() OVER (ORDER BY avg_price_per_sqft DESC NULLS LAST, s.{col}) AS INTEGER)
    AS price_rank
FROM stats s {joins}""".replace("WITH dated", "WITH dated", 1)).replace(
        "FROM sequenced))\n,", "FROM sequenced)),", 1)


MALL_PROFILE = _profile("nearest_mall_en", (
    ("property_type_en", "most_common_property_type"),
    ("property_usage_en", "most_common_usage")))
LANDMARK_PROFILE = _profile("nearest_landmark_en", (
    ("property_type_en", "most_common_property_type"),))

LOCATION_OVERVIEW = with_prepared(" UNION ALL ".join(f"""
SELECT '{kind}' AS location_kind, count(*) AS total_transactions,
       count(DISTINCT {col}) AS distinct_locations,
       avg(price_per_sqm / 10.764) AS avg_price_per_sqft,
       median(price_per_sqm / 10.764) AS median_price_per_sqft
FROM prepared WHERE {col} IS NOT NULL AND {col} <> 'Unknown'"""
    for kind, col in (("mall", "nearest_mall_en"), ("landmark", "nearest_landmark_en"))))


def _rank_cte(kind: str, col: str) -> str:
    return f"""
{kind}_rank AS (
  SELECT {col} AS name, avg_price_per_sqft AS v,
         row_number() OVER (ORDER BY avg_price_per_sqft DESC NULLS LAST, {col}) AS r
  FROM (SELECT {col}, {_round('avg(price_per_sqm / 10.764)')} AS avg_price_per_sqft
        FROM prepared WHERE {col} IS NOT NULL AND {col} <> 'Unknown' GROUP BY {col}))"""


LOCATION_EXTREMES = with_prepared(f""",
{_rank_cte('mall', 'nearest_mall_en')},
{_rank_cte('landmark', 'nearest_landmark_en')}
""" + " UNION ALL ".join(f"""
SELECT '{kind}' AS location_kind, arg_min(name, r) AS most_expensive,
       arg_min(v, r) AS max_avg_price_per_sqft, arg_max(name, r) AS least_expensive,
       arg_max(v, r) AS min_avg_price_per_sqft, arg_min(v, r) - arg_max(v, r) AS price_gap
FROM {kind}_rank WHERE v IS NOT NULL HAVING count(*) > 0""" for kind in ("mall", "landmark"))
).replace("FROM sequenced))\n,", "FROM sequenced)),", 1)


def _counts(col: str) -> str:
    return with_prepared(f"""
SELECT {col}, count(*) AS deeds,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) AS INTEGER) AS count_rank
FROM prepared GROUP BY {col}""")


PROPERTY_TYPE_COUNTS = _counts("property_type_en")
TRANS_GROUP_COUNTS = _counts("trans_group_en")

LOCATION_BREAKDOWN = with_prepared(" UNION ALL ".join(f"""
SELECT '{name}' AS breakdown, {loc} AS location, {cat} AS category, count(*) AS deeds
FROM prepared WHERE {loc} IS NOT NULL AND {loc} <> 'Unknown' GROUP BY {loc}, {cat}"""
    for name, loc, cat in (("mall_type", "nearest_mall_en", "property_type_en"),
                           ("mall_usage", "nearest_mall_en", "property_usage_en"),
                           ("landmark_type", "nearest_landmark_en", "property_type_en"))))

MALL_PRICE_TREND = with_prepared(f"""
SELECT nearest_mall_en, {", ".join(
    _round(f"avg(CASE WHEN year = {y} THEN price_per_sqm / 10.764 END)") + f' AS "{y}"'
    for y in range(1990, 2025))}
FROM prepared WHERE nearest_mall_en IS NOT NULL AND nearest_mall_en <> 'Unknown'
GROUP BY nearest_mall_en""")

DATASET_SPAN = with_prepared("""
SELECT min(instance_date) AS first_date, max(instance_date) AS last_date,
       count(*) AS deeds FROM prepared""")

_STATS = (("count", "CAST(count({c}) AS DOUBLE)"), ("mean", "avg({c})"),
          ("std", "stddev_samp({c})"), ("min", "CAST(min({c}) AS DOUBLE)"),
          ("25%", "quantile_cont({c}, 0.25)"), ("50%", "quantile_cont({c}, 0.5)"),
          ("75%", "quantile_cont({c}, 0.75)"), ("max", "CAST(max({c}) AS DOUBLE)"))

DESCRIBE_NUMERIC = with_prepared(" UNION ALL ".join(
    f"SELECT '{name}' AS statistic, " + ", ".join(
        expr.format(c=c) + f" AS {c}"
        for c in ("price_per_sqm", "procedure_area", "actual_worth")) + " FROM prepared"
    for name, expr in _STATS))

DATASET_SUMMARY = DESCRIBE_NUMERIC

_BOX_GROUPS = """,
groups AS (
  SELECT 'year' AS group_kind, CAST(year AS VARCHAR) AS group_value, transaction_id,
         price_per_sqm / 10.764 AS p FROM prepared WHERE price_per_sqm IS NOT NULL
  UNION ALL
  SELECT 'mall', nearest_mall_en, transaction_id, price_per_sqm / 10.764 FROM prepared
  WHERE price_per_sqm IS NOT NULL AND nearest_mall_en IS NOT NULL AND nearest_mall_en <> 'Unknown'
  UNION ALL
  SELECT 'landmark', nearest_landmark_en, transaction_id, price_per_sqm / 10.764 FROM prepared
  WHERE price_per_sqm IS NOT NULL AND nearest_landmark_en IS NOT NULL
    AND nearest_landmark_en <> 'Unknown'),
quart AS (
  SELECT group_kind, group_value, count(p) AS "values", quantile_cont(p, 0.25) AS q1,
         quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3
  FROM groups GROUP BY group_kind, group_value),
box AS (
  SELECT q.group_kind, q.group_value, q."values", q.q1, q.median, q.q3,
    least(q.q1, min(CASE WHEN g.p >= q.q1 - 1.5 * (q.q3 - q.q1) THEN g.p END)) AS lower_whisker,
    greatest(q.q3, max(CASE WHEN g.p <= q.q3 + 1.5 * (q.q3 - q.q1) THEN g.p END)) AS upper_whisker
  FROM quart q JOIN groups g USING (group_kind, group_value)
  GROUP BY q.group_kind, q.group_value, q."values", q.q1, q.median, q.q3)
"""

PRICE_BOX_SUMMARY = with_prepared(_BOX_GROUPS + "SELECT * FROM box").replace(
    "FROM sequenced))\n,", "FROM sequenced)),", 1)

PRICE_BOX_OUTLIERS = with_prepared(_BOX_GROUPS + """
SELECT g.group_kind, g.group_value, g.transaction_id, g.p AS price_per_sqft
FROM groups g JOIN box b USING (group_kind, group_value)
WHERE g.p < b.lower_whisker OR g.p > b.upper_whisker""").replace(
    "FROM sequenced))\n,", "FROM sequenced)),", 1)

_AUDIT_REMOVED = """(SELECT count(*) FROM (DESCRIBE deeds) WHERE column_name LIKE '%\\_ar' ESCAPE '\\'
  OR column_name IN ('transaction_id', 'procedure_id', 'trans_group_id', 'building_name_en', 'project_number',
  'project_name_en', 'master_project_en', 'rooms_en', 'has_parking'))"""

CLEANING_AUDIT = with_prepared(f"""
SELECT 'input_rows' AS metric, (SELECT count(*) FROM deeds) AS value
UNION ALL SELECT 'input_columns', (SELECT count(*) FROM (DESCRIBE deeds))
UNION ALL SELECT 'columns_removed', {_AUDIT_REMOVED}
UNION ALL SELECT 'invalid_dates', (SELECT count(*) FROM dated WHERE deed_date IS NULL)
UNION ALL SELECT 'out_of_range_dates', (SELECT count(*) FROM dated
  WHERE deed_date IS NOT NULL AND NOT (deed_date {IN_WINDOW}))
UNION ALL SELECT 'rows_kept', (SELECT count(*) FROM kept)
{" ".join(f"UNION ALL SELECT 'filled_{c}', (SELECT count(*) FROM priced p JOIN medians m ON p.property_type_en = m.g WHERE p.{c} IS NULL AND m.m_{c} IS NOT NULL)" for c in NUMERIC)}
{" ".join(f"UNION ALL SELECT 'labels_{c}', (SELECT count(*) FROM mapping WHERE column_name = '{c}')" for c in CATEGORICAL)}
""")

QUARANTINE = QUARANTINE_REJECTED_ROWS

YEARLY_FEATURES = with_prepared("""
SELECT year, price_per_sqft, transaction_count,
  CASE WHEN last_year <> first_year
       THEN 3.25 + 1.75 * (year - first_year) / (last_year - first_year) END
    AS population_projection,
  transaction_count * 100000 / 3250.0 AS housing_supply_factor
FROM (SELECT year, avg(price_per_sqm / 10.764) AS price_per_sqft,
             count(area_name_en) AS transaction_count,
             min(year) OVER () AS first_year, max(year) OVER () AS last_year
      FROM prepared GROUP BY year)""")

SEGMENT_YEARLY_FEATURES = with_prepared("""
SELECT area_name_en, year, price_per_sqft, transaction_count,
  CASE WHEN last_year <> first_year
       THEN 3.25 + 1.75 * (year - first_year) / (last_year - first_year) END
    AS population_projection,
  transaction_count * 100000 / 3250.0 AS housing_supply_factor
FROM (SELECT area_name_en, year, avg(price_per_sqm / 10.764) AS price_per_sqft,
             count(area_name_en) AS transaction_count,
             min(year) OVER (PARTITION BY area_name_en) AS first_year,
             max(year) OVER (PARTITION BY area_name_en) AS last_year
      FROM prepared GROUP BY area_name_en, year)""")

FUTURE_FEATURES = with_prepared("""
SELECT CAST(y AS INTEGER) AS year,
  CASE WHEN last_year <> first_year
       THEN 3.25 + 1.75 * (y - first_year) / (last_year - first_year) END
    AS population_projection,
  100000 / 3250.0 AS housing_supply_factor
FROM (SELECT min(year) AS first_year, max(year) AS last_year FROM prepared),
     range(2025, 2031) t(y)""")

_YEARLY_CTE = """,
yearly AS (
  SELECT year, price_per_sqft,
    CASE WHEN last_year <> first_year
         THEN 3.25 + 1.75 * (year - first_year) / (last_year - first_year) END
      AS population_projection,
    transaction_count * 100000 / 3250.0 AS housing_supply_factor
  FROM (SELECT year, avg(price_per_sqm / 10.764) AS price_per_sqft,
               count(area_name_en) AS transaction_count,
               min(year) OVER () AS first_year, max(year) OVER () AS last_year
        FROM prepared GROUP BY year))
"""

_CORR_COLS = ("price_per_sqft", "population_projection", "housing_supply_factor")

CORRELATION_MATRIX = with_prepared(_YEARLY_CTE + " UNION ALL ".join(f"""
SELECT '{x}' AS x, '{y}' AS y,
  CASE WHEN count(*) >= 2 AND min({x}) < max({x}) AND min({y}) < max({y})
       THEN greatest(-1.0, least(1.0, covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y}))))
  END AS corr
FROM yearly WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x in _CORR_COLS for y in _CORR_COLS)).replace(
    "FROM sequenced))\n,", "FROM sequenced)),", 1)

STANDARDIZED_POLYNOMIAL_TERMS = with_prepared(_YEARLY_CTE + """,
rows AS (SELECT * FROM yearly WHERE price_per_sqft IS NOT NULL AND
         population_projection IS NOT NULL AND housing_supply_factor IS NOT NULL),
z AS (
  SELECT year, price_per_sqft, population_projection, housing_supply_factor,
    CASE WHEN stddev_pop(year) OVER () > 0
         THEN (year - avg(year) OVER ()) / stddev_pop(year) OVER () ELSE 0 END AS a,
    CASE WHEN stddev_pop(population_projection) OVER () > 0
         THEN (population_projection - avg(population_projection) OVER ())
              / stddev_pop(population_projection) OVER () ELSE 0 END AS b,
    CASE WHEN stddev_pop(housing_supply_factor) OVER () > 0
         THEN (housing_supply_factor - avg(housing_supply_factor) OVER ())
              / stddev_pop(housing_supply_factor) OVER () ELSE 0 END AS c
  FROM rows)
SELECT year, price_per_sqft, 1.0 AS t_1, a AS t_a, b AS t_b, c AS t_c, a * a AS t_aa, a * b AS t_ab,
       a * c AS t_ac, b * b AS t_bb, b * c AS t_bc, c * c AS t_cc
FROM z""").replace("FROM sequenced))\n,", "FROM sequenced)),", 1)

_PRICED_RAW = f"""
SELECT *, CASE WHEN procedure_area <> 0 THEN actual_worth / procedure_area END AS ppsqm
FROM (SELECT * REPLACE ({_num('procedure_area', False)} AS procedure_area,
                        {_num('actual_worth', False)} AS actual_worth),
             {DEED_DATE} AS deed_date FROM deeds)
WHERE deed_date {IN_WINDOW}"""

STREAM_YEARLY_PRICES = f"""
SELECT CAST(year(deed_date) AS INTEGER) AS year, count(*) AS deeds,
       {_round('avg(ppsqm / 10.764)')} AS avg_price_per_sqft
FROM ({_PRICED_RAW}) GROUP BY 1"""

STREAM_AREA_PRICE_MEANS = f"""
SELECT {_clean('area_name_en')} AS area_name_en, count(*) AS deeds,
       count(ppsqm) AS priced_deeds, avg(ppsqm) AS avg_price_per_sqm
FROM ({_PRICED_RAW}) GROUP BY 1"""

PROJECT_PRICE_SUMMARY = f"""
SELECT p.project_number, p.project_name_en, p.project_status,
       coalesce(d.deeds, 0) AS deeds, coalesce(d.priced_deeds, 0) AS priced_deeds,
       d.avg_price_per_sqft, d.first_deed_date, d.last_deed_date
FROM projects p LEFT JOIN (
  SELECT project_number, count(*) AS deeds, count(ppsqm) AS priced_deeds,
         avg(ppsqm / 10.764) AS avg_price_per_sqft, min(deed_date) AS first_deed_date,
         max(deed_date) AS last_deed_date
  FROM ({_PRICED_RAW}) WHERE project_number IS NOT NULL GROUP BY project_number) d
USING (project_number)"""

DEDUPLICATE_EXPORT = """
SELECT transaction_id, instance_date, received_at, copies FROM (
  SELECT *, count(*) AS copies FROM deeds GROUP BY ALL)"""

LOAD_TRANSACTIONS_INCREMENTAL = f"SELECT *, {DEED_DATE} AS deed_date FROM deeds"

def _null_first(cols):
    return ", ".join(f"{c} IS NOT NULL, coalesce({c}, {default})"
                     for c, default in cols)


_AMENDABLE_KEY = _null_first((("instance_date", "''"), ("property_type_en", "''"),
                              ("procedure_area", "0"), ("actual_worth", "0")))

_CURRENT_STATE = f"""
start AS (
  SELECT transaction_id, s.instance_date, s.property_type_en, s.procedure_area,
         s.actual_worth
  FROM (SELECT transaction_id,
          arg_max({{'instance_date': instance_date, 'property_type_en': property_type_en,
                   'procedure_area': procedure_area, 'actual_worth': actual_worth}},
                  (received_at, {_AMENDABLE_KEY})) AS s
        FROM deeds GROUP BY transaction_id)),
am AS (
  SELECT *, (amended_at, revision, amendment_id, {_AMENDABLE_KEY}) AS k
  FROM (SELECT DISTINCT * FROM deed_amendments)
  WHERE transaction_id IN (SELECT transaction_id FROM start)),
eff AS (
  SELECT transaction_id,
    arg_max(actual_worth, k)
      FILTER (WHERE change_kind = 'correction' AND actual_worth IS NOT NULL) AS n_aw,
    arg_max(procedure_area, k)
      FILTER (WHERE change_kind = 'correction' AND procedure_area IS NOT NULL) AS n_pa,
    arg_max(property_type_en, k)
      FILTER (WHERE change_kind = 'correction' AND property_type_en IS NOT NULL) AS n_pt,
    arg_max(instance_date, k)
      FILTER (WHERE change_kind = 'correction' AND instance_date IS NOT NULL) AS n_id,
    arg_max(change_kind = 'cancellation', k)
      FILTER (WHERE change_kind IN ('cancellation', 'reinstatement')) AS cancelled,
    count(DISTINCT amendment_id) AS revision_count, max(amended_at) AS last_amended_at
  FROM am GROUP BY transaction_id),
current AS (
  SELECT s.transaction_id, coalesce(e.n_id, s.instance_date) AS instance_date,
    coalesce(e.n_pt, s.property_type_en) AS property_type_en,
    coalesce(e.n_pa, s.procedure_area) AS procedure_area,
    coalesce(e.n_aw, s.actual_worth) AS actual_worth,
    coalesce(e.cancelled, false) AS is_cancelled,
    CAST(coalesce(e.revision_count, 0) AS INTEGER) AS revision_count,
    e.last_amended_at
  FROM start s LEFT JOIN eff e USING (transaction_id))
"""

APPLY_AMENDMENTS = f"WITH {_CURRENT_STATE.strip()}\nSELECT * FROM current"
STREAM_APPLY_AMENDMENTS = APPLY_AMENDMENTS

AMENDED_YEARLY_PRICES = f"""WITH {_CURRENT_STATE.strip()},
live AS (
  SELECT transaction_id, {DEED_DATE} AS deed_date,
    CASE WHEN isfinite(procedure_area) AND procedure_area <> 0 AND isfinite(actual_worth)
         THEN actual_worth / procedure_area END AS ppsqm
  FROM current WHERE NOT is_cancelled)
SELECT CAST(year(deed_date) AS INTEGER) AS year, count(DISTINCT transaction_id) AS deeds,
       {_round('avg(ppsqm / 10.764)')} AS avg_price_per_sqft
FROM live WHERE deed_date {IN_WINDOW} GROUP BY 1"""


LATE_ROW_REPORT = f"""
WITH kept AS (SELECT received_at, {DEED_DATE} AS d FROM deeds WHERE {DEED_DATE} {IN_WINDOW}),
passed AS (
  SELECT CAST(year(d) AS INTEGER) AS year, coalesce(greatest(0, date_diff('day', make_date(year(d), 12, 31),
         max(d) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))), 0)
         AS days
  FROM kept)
SELECT year, count(*) AS deeds, count(*) FILTER (days > 0) AS late_rows, CAST(max(days) AS INTEGER) AS delay_days_needed
FROM passed GROUP BY 1"""

MIX_ADJUSTED_PRICE_INDEX = f"""
WITH {PREPARED_CTES.strip().rstrip(",")},
strata AS (
  SELECT year, area_name_en, property_type_en, count(*) AS n, median(price_per_sqm) AS price
  FROM cleaned WHERE price_per_sqm > 0 GROUP BY ALL),
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS last_year FROM (SELECT DISTINCT year FROM strata)),
matched AS (
  SELECT y.year, count(*) AS matched_strata, sum(b.n * ln(a.price / b.price)) / sum(b.n) AS change
  FROM years y JOIN strata a ON a.year = y.year
  JOIN strata b ON b.year = y.last_year AND a.area_name_en = b.area_name_en AND a.property_type_en = b.property_type_en
  GROUP BY 1)
SELECT year, coalesce(matched_strata, 0) AS matched_strata,
       100 * exp(sum(coalesce(change, 0)) OVER (ORDER BY year)) AS price_index
FROM years LEFT JOIN matched USING (year)"""


def all_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "parse_deed_dates": PARSE_DEED_DATES,
        "calendar_features": CALENDAR_FEATURES,
        "coerce_numeric": COERCE_NUMERIC,
        "unit_price": UNIT_PRICE,
        "usage_flags": USAGE_FLAGS,
        "clean_text": CLEAN_TEXT,
        "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS,
        "impute_type_medians": IMPUTE_TYPE_MEDIANS,
        "label_mapping": LABEL_MAPPING,
        "label_encode": LABEL_ENCODE,
        "cleaning_audit": CLEANING_AUDIT,
        "rolling_mean_3m": ROLLING_MEAN_3M,
        "rolling_mean_6m": ROLLING_MEAN_6M,
        "lagged_change": LAGGED_CHANGE,
        "area_price_features": AREA_PRICE_FEATURES,
        "prepare_transactions": PREPARE_TRANSACTIONS,
        "training_features": TRAINING_FEATURES,
        "sort_chronologically": SORT_CHRONOLOGICALLY,
        "price_per_sqft": PRICE_PER_SQFT,
        "yearly_average_price": YEARLY_AVERAGE_PRICE,
        "peak_year": PEAK_YEAR,
        "yearly_price_analysis": YEARLY_PRICE_ANALYSIS,
        "segment_yearly_price_analysis": SEGMENT_YEARLY_PRICE_ANALYSIS,
        "mall_profile": MALL_PROFILE,
        "mall_analysis": MALL_PROFILE,
        "landmark_profile": LANDMARK_PROFILE,
        "landmark_analysis": LANDMARK_PROFILE,
        "location_overview": LOCATION_OVERVIEW,
        "location_extremes": LOCATION_EXTREMES,
        "property_type_counts": PROPERTY_TYPE_COUNTS,
        "trans_group_counts": TRANS_GROUP_COUNTS,
        "location_breakdown": LOCATION_BREAKDOWN,
        "mall_price_trend": MALL_PRICE_TREND,
        "dataset_span": DATASET_SPAN,
        "describe_numeric": DESCRIBE_NUMERIC,
        "dataset_summary": DATASET_SUMMARY,
        "price_box_summary": PRICE_BOX_SUMMARY,
        "price_box_outliers": PRICE_BOX_OUTLIERS,
        "yearly_features": YEARLY_FEATURES,
        "segment_yearly_features": SEGMENT_YEARLY_FEATURES,
        "future_features": FUTURE_FEATURES,
        "correlation_matrix": CORRELATION_MATRIX,
        "standardized_polynomial_terms": STANDARDIZED_POLYNOMIAL_TERMS,
        "stream_yearly_prices": STREAM_YEARLY_PRICES,
        "stream_area_price_means": STREAM_AREA_PRICE_MEANS,
        "project_price_summary": PROJECT_PRICE_SUMMARY,
        "deduplicate_export": DEDUPLICATE_EXPORT,
        "load_transactions_incremental": LOAD_TRANSACTIONS_INCREMENTAL,
        "apply_amendments": APPLY_AMENDMENTS,
        "stream_apply_amendments": STREAM_APPLY_AMENDMENTS,
        "late_row_report": LATE_ROW_REPORT,
        "mix_adjusted_price_index": MIX_ADJUSTED_PRICE_INDEX,
        "amended_yearly_prices": AMENDED_YEARLY_PRICES,
    }
