"""DuckDB SQL that restates the silver rules independently of Spark.

The query modules build their reference SQL from these pieces; tests run it
in DuckDB over the same Parquet tables (registered as views under their
table names) and compare the results with the Spark plans.
"""

from __future__ import annotations

ISO = (r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})"
       r"(\.([0-9]+))?(Z|([+-])([0-9]{2}):([0-9]{2}))?")
RFC = (r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{1,2} "
       r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) GMT")


def parse_id(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '\\+?[0-9]+') "
            f"THEN coalesce(try_cast({x} AS BIGINT), 0) ELSE 0 END)")


def parse_double(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN coalesce(try_cast({x} AS DOUBLE), CASE WHEN {x} LIKE '-%' THEN '-inf'::DOUBLE "
            f"ELSE 'inf'::DOUBLE END) "
            f"WHEN regexp_full_match({x}, '(?i)[+-]?nan') THEN 'nan'::DOUBLE "
            f"WHEN regexp_full_match({x}, '(?i)\\+?inf(inity)?') THEN 'inf'::DOUBLE "
            f"WHEN regexp_full_match({x}, '(?i)-inf(inity)?') THEN '-inf'::DOUBLE ELSE 0.0 END)")


def _iso_local(x: str) -> str:
    return (f"try_strptime(regexp_extract({x}, '{ISO}', 1) || ' ' || regexp_extract({x}, '{ISO}', 2), "
            f"'%Y-%m-%d %H:%M:%S')")


def _iso_offset(x: str) -> str:
    sign = f"regexp_extract({x}, '{ISO}', 6)"
    hours = f"try_cast(regexp_extract({x}, '{ISO}', 7) AS INTEGER)"
    minutes = f"try_cast(regexp_extract({x}, '{ISO}', 8) AS INTEGER)"
    return (f"(CASE WHEN {sign} = '' THEN INTERVAL 0 SECOND "
            f"WHEN {hours} <= 23 AND {minutes} <= 59 THEN "
            f"to_seconds((CASE WHEN {sign} = '-' THEN -1 ELSE 1 END) * ({hours} * 3600 + {minutes} * 60)) END)")


def parse_timestamp(x: str) -> str:
    compact = (f"try_strptime(substr({x},1,4)||'-'||substr({x},5,2)||'-'||substr({x},7,2)||' '||"
               f"substr({x},9,2)||':'||substr({x},11,2)||':'||substr({x},13,2), '%Y-%m-%d %H:%M:%S')")
    return (
        f"(CASE WHEN regexp_full_match({x}, '{ISO}') THEN {_iso_local(x)} - {_iso_offset(x)} "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime({x}, '%Y/%m/%d') "
        f"WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%d/%m/%Y %H:%M:%S') "
        f"WHEN regexp_full_match({x}, '[0-9]{{14}}') THEN {compact} "
        f"WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try_strptime({x}, '%Y%m%d') "
        f"WHEN regexp_full_match({x}, '[0-9]{{9,10}}') THEN make_timestamp(CAST({x} AS BIGINT) * 1000000) "
        f"WHEN regexp_full_match({x}, '{RFC}') THEN try_strptime(regexp_extract({x}, '{RFC}', 2), "
        f"'%d %b %Y %H:%M:%S') END)::TIMESTAMP")


def parse_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '(?s)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?') "
            f"THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)")


def safe_json(x: str) -> str:
    """The text when it is one JSON object, else an empty object (never throws)."""
    valid = f"(CASE WHEN coalesce(json_valid({x}), false) THEN {x} ELSE 'null' END)"
    return f"(CASE WHEN json_type({valid}) = 'OBJECT' THEN {x} ELSE '{{}}' END)"


def is_json_object(x: str) -> str:
    valid = f"(CASE WHEN coalesce(json_valid({x}), false) THEN {x} ELSE 'null' END)"
    return f"(json_type({valid}) = 'OBJECT')"


def json_string(x: str, key: str) -> str:
    g = safe_json(x)
    return (f"(CASE WHEN json_type({g}, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string({g}, '$.{key}') ELSE '' END)")


def json_number(x: str, key: str) -> str:
    g = safe_json(x)
    value = f"json_extract_string({g}, '$.{key}')"
    return (f"(CASE WHEN json_type({g}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract({g}, '$.{key}') AS DOUBLE) "
            f"WHEN json_type({g}, '$.{key}') = 'VARCHAR' THEN {parse_double(value)} ELSE 0.0 END)")


FCT_EVENTS_CTE = f"""
fe_rows AS (
  SELECT lower(event_id) AS event_id, event_ts, event_name, user_id, session_id, properties, ingest_ts
  FROM event_log),
fe_win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
      ORDER BY ingest_ts DESC, event_ts DESC, event_name DESC, properties DESC) AS rn FROM fe_rows) WHERE rn = 1),
fe_user AS (
  SELECT event_id, user_id FROM (SELECT event_id, user_id, row_number() OVER (PARTITION BY event_id
      ORDER BY ingest_ts DESC, event_ts DESC, event_name DESC, properties DESC, user_id DESC) AS rn
      FROM fe_rows WHERE user_id IS NOT NULL) WHERE rn = 1),
fe_session AS (
  SELECT event_id, session_id FROM (SELECT event_id, session_id, row_number() OVER (PARTITION BY event_id
      ORDER BY ingest_ts DESC, event_ts DESC, event_name DESC, properties DESC, session_id DESC) AS rn
      FROM fe_rows WHERE session_id IS NOT NULL) WHERE rn = 1),
fct_events AS (
  SELECT w.event_id, w.event_ts, w.event_name, u.user_id, s.session_id,
         {json_string('w.properties', 'product_id')} AS product_id,
         {json_string('w.properties', 'page')} AS page_path,
         {json_number('w.properties', 'revenue')} AS revenue,
         w.properties, w.ingest_ts
  FROM fe_win w LEFT JOIN fe_user u USING (event_id) LEFT JOIN fe_session s USING (event_id))"""

DIM_CUSTOMER_CTE = f"""
dim_customer AS (
  SELECT {parse_id('customer_id')} AS customer_id, trim(email, ' ') AS email,
         upper(trim(country_code, ' ')) AS country_code,
         {parse_timestamp('created_at')} AS created_at, {parse_date('signup_date')} AS signup_date
  FROM (SELECT *, row_number() OVER (PARTITION BY {parse_id('customer_id')}
      ORDER BY loaded_at DESC, customer_id DESC, email DESC, country_code DESC, created_at DESC,
               signup_date DESC) AS rn FROM customer_loads) WHERE rn = 1)"""

FCT_ORDERS_CTE = f"""
fct_orders AS (
  SELECT {parse_id('order_id')} AS order_id, {parse_id('customer_id')} AS customer_id,
         {parse_double('order_total')} AS order_total, {parse_timestamp('order_ts')} AS order_ts,
         trim(currency, ' ') AS currency
  FROM (SELECT *, row_number() OVER (PARTITION BY {parse_id('order_id')}
      ORDER BY loaded_at DESC, order_id DESC, customer_id DESC, order_total DESC, order_ts DESC,
               currency DESC) AS rn FROM order_loads) WHERE rn = 1)"""

MART_FUNNEL_CTE = """
mart_funnel_daily AS (
  SELECT CAST(event_ts AS DATE) AS event_date, event_name, count(DISTINCT session_id) AS sessions,
         count(DISTINCT user_id) AS users, count(*) AS event_count
  FROM fct_events GROUP BY 1, 2)"""

MART_SALES_CTE = """
mart_sales_daily AS (
  SELECT CAST(order_ts AS DATE) AS order_date, currency, count(*) AS order_count,
         sum(order_total) AS revenue
  FROM fct_orders GROUP BY 1, 2)"""

MART_PRODUCT_CTE = """
mart_product_popularity AS (
  SELECT coalesce(nullif(product_id, ''), 'unknown') AS product_id,
         CAST(count_if(event_name = 'product_view') AS BIGINT) AS product_views,
         CAST(count_if(event_name = 'purchase') AS BIGINT) AS purchases
  FROM fct_events GROUP BY 1)"""


def with_ctes(*ctes: str, select: str) -> str:
    """Join CTE definitions and a final SELECT into one statement."""
    return "WITH " + ",".join(ctes) + "\n" + select


UUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def iso_event_time(x: str) -> str:
    """ISO time text to a UTC timestamp truncated to milliseconds; NULL otherwise."""
    millis = f"CAST(rpad(substr(regexp_extract({x}, '{ISO}', 4), 1, 3), 3, '0') AS INTEGER)"
    return (f"(CASE WHEN regexp_full_match({x}, '{ISO}') THEN {_iso_local(x)} - {_iso_offset(x)} "
            f"+ to_milliseconds({millis}) END)")


def _text(vb: str, key: str) -> str:
    """A JSON field as text: strings as they are, other values as JSON, NULL if absent or null."""
    return (f"(CASE WHEN json_type({vb}, '$.{key}') = 'VARCHAR' THEN json_extract_string({vb}, '$.{key}') "
            f"WHEN json_type({vb}, '$.{key}') NOT IN ('NULL') THEN CAST(json_extract({vb}, '$.{key}') AS VARCHAR) END)")


DECODED_LINES_CTE = f"""
dl_valid AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS vb FROM event_lines),
dl_fields AS (
  SELECT *, json_type(vb) = 'OBJECT' AS is_obj, {_text('vb', 'event_id')} AS id_s,
         {_text('vb', 'event_ts')} AS ts_s FROM dl_valid),
decoded_lines AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'bad_json'
                 WHEN id_s IS NULL OR id_s = '' THEN 'missing_event_id'
                 WHEN NOT regexp_full_match(id_s, '{UUID}') THEN 'bad_event_id'
                 WHEN ts_s IS NULL OR ts_s = '' THEN 'missing_event_ts'
                 WHEN {iso_event_time('ts_s')} IS NULL THEN 'bad_event_ts' END AS reason
  FROM dl_fields)"""


def accepted_lines_select(ingest_fallback: str, source_default: str) -> str:
    body_ingest = iso_event_time(_text('vb', 'ingest_ts'))
    body_source = f"(CASE WHEN json_type(vb, '$.ingest_source') = 'VARCHAR' THEN json_extract_string(vb, '$.ingest_source') END)"
    return f"""
SELECT lower(id_s) AS event_id, {iso_event_time('ts_s')} AS event_ts,
       coalesce({_text('vb', 'event_name')}, '') AS event_name, {_text('vb', 'user_id')} AS user_id,
       {_text('vb', 'session_id')} AS session_id, coalesce({_text('vb', 'properties')}, '') AS properties,
       coalesce({body_ingest}, {ingest_fallback}) AS ingest_ts,
       CASE WHEN coalesce({body_source}, '') <> '' THEN {body_source} ELSE '{source_default}' END AS ingest_source,
       {_text('vb', '_raw')} AS _raw
FROM decoded_lines WHERE reason IS NULL"""
