"""Profiles of the bronze tables: NULLs and empties, parse failures, property
keys, and the history of snapshot loads (versions and per-load changes)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.functions.parse import (ID_TEXT, is_decimal_text, parse_date, parse_double, parse_id,
                                     parse_timestamp, trim_ascii)
from stratum.operators.dedupe import latest_row
from stratum.operators.quality import profile
from stratum.plans.sql_fragments import is_json_object, parse_date as sql_parse_date
from stratum.plans.sql_fragments import parse_timestamp as sql_parse_timestamp
from stratum.plans.sql_fragments import DIM_CUSTOMER_CTE, with_ctes
from stratum.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from stratum.sources.tables import customer_loads, event_log, order_loads


def null_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and empty strings of every bronze column, one pass per table."""
    return reduce(DataFrame.unionByName, [
        profile(event_log(spark, folder), "event_log"),
        profile(customer_loads(spark, folder), "customer_loads"),
        profile(order_loads(spark, folder), "order_loads")])


def _id_ok(c: str) -> F.Column:
    return F.col(c).rlike(ID_TEXT) & F.col(c).try_cast("bigint").isNotNull()


def _failures(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, ok in rules.items():
        aggs.append(F.count_if(~F.coalesce(ok, F.lit(False))).cast("bigint").alias(f"f_{c}"))
        aggs.append(F.count_if(F.col(c) == "").cast("bigint").alias(f"e_{c}"))
    stack = ", ".join(f"'{c}', `f_{c}`, `e_{c}`" for c in rules)
    return df.agg(*aggs).select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(rules)}, {stack}) AS (column_name, failed, empty)"),
        F.col("_rows").alias("rows")).select("table_name", "column_name", "rows", "failed", "empty")


def unparseable_values_from(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values per typed column that fail their parse rule (so silently
    become 0, 0.0 or NULL in silver), over all rows before deduplication."""
    customers = _failures(customer_loads(spark, folder), "customer_loads", {
        "customer_id": _id_ok("customer_id"),
        "created_at": parse_timestamp("created_at").isNotNull(),
        "signup_date": parse_date("signup_date").isNotNull()})
    orders = _failures(order_loads(spark, folder), "order_loads", {
        "order_id": _id_ok("order_id"), "customer_id": _id_ok("customer_id"),
        "order_total": is_decimal_text("order_total"),
        "order_ts": parse_timestamp("order_ts").isNotNull()})
    events = _failures(event_log(spark, folder), "event_log", {
        "properties": J.is_json_object(F.col("properties"))})
    return customers.unionByName(orders).unionByName(events)


def property_keys_from(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys of the property objects and the JSON kinds of their values."""
    objects = event_log(spark, folder).select(J.json_object(F.col("properties")).alias("v")).where("v IS NOT NULL")
    pairs = objects.select(F.explode(F.variant_get("v", "$", "map<string,variant>")).alias("key_name", "value"))
    k = J.kind(F.col("value"))
    return (pairs.groupBy("key_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(k == "VOID").cast("bigint").alias("null_values"),
                 F.count_if(k == "STRING").cast("bigint").alias("string_values"),
                 F.count_if(J.is_number(F.col("value"))).cast("bigint").alias("number_values"),
                 F.count_if(~((k == "VOID") | (k == "STRING") | J.is_number(F.col("value"))))
                 .cast("bigint").alias("other_values")))


# --- snapshot history -------------------------------------------------------

def _typed_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "load_id", "loaded_at", parse_id("customer_id").alias("key"),
        trim_ascii("email").alias("email"), F.upper(trim_ascii("country_code")).alias("country_code"),
        parse_timestamp("created_at").alias("created_at"), parse_date("signup_date").alias("signup_date"),
        *[F.col(c).alias(f"_raw_{c}") for c in CUSTOMER_FIELDS])


def _typed_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "load_id", "loaded_at", parse_id("order_id").alias("key"),
        parse_id("customer_id").alias("customer_id"), parse_double("order_total").alias("order_total"),
        parse_timestamp("order_ts").alias("order_ts"), trim_ascii("currency").alias("currency"),
        *[F.col(c).alias(f"_raw_{c}") for c in ORDER_FIELDS])


def _per_load(typed: DataFrame, raw_fields) -> DataFrame:
    """The chosen typed row per load and key (ranking of the silver model within one load)."""
    order = [F.col("loaded_at").desc()] + [F.col(f"_raw_{c}").desc() for c in raw_fields]
    return latest_row(typed, ["load_id", "key"], order).drop(*[f"_raw_{c}" for c in raw_fields])


def _with_previous(per_load: DataFrame, values) -> DataFrame:
    """Add the key's previous typed values (struct) in load order; rows per
    key are bounded by the number of loads, so the window stays small."""
    w = Window.partitionBy("key").orderBy("loaded_at", "load_id")
    return (per_load.withColumn("_vals", F.struct(*values))
            .withColumn("_prev", F.lag("_vals").over(w))
            .withColumn("_changed", F.col("_prev").isNull() | ~F.col("_vals").eqNullSafe(F.col("_prev"))))


def customer_history_from(spark: SparkSession, folder: str) -> DataFrame:
    """One row per version of a customer's typed attributes, with its validity interval."""
    values = ["email", "country_code", "created_at", "signup_date"]
    versions = _with_previous(_per_load(_typed_customers(customer_loads(spark, folder)), CUSTOMER_FIELDS), values)
    w = Window.partitionBy("key").orderBy("loaded_at", "load_id")
    starts = versions.where("_changed").withColumn("valid_to", F.lead("loaded_at").over(w))
    return starts.select(F.col("key").alias("customer_id"), F.col("loaded_at").alias("valid_from"), "valid_to",
                         F.col("valid_to").isNull().alias("is_current"), *values)


def _load_changes(raw: DataFrame, typed: DataFrame, raw_fields, values, table: str) -> DataFrame:
    per_load = _with_previous(_per_load(typed, raw_fields), values)
    rows = raw.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"))
    keys = per_load.groupBy("load_id").agg(
        F.first("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_prev").isNull()).cast("bigint").alias("new_keys"),
        F.count_if(F.col("_prev").isNotNull() & F.col("_changed")).cast("bigint").alias("changed_keys"),
        F.count_if(F.col("_prev").isNotNull() & ~F.col("_changed")).cast("bigint").alias("unchanged_keys"))
    return keys.join(rows, "load_id").select(F.lit(table).alias("table_name"), "load_id", "loaded_at", "rows",
                                             "keys", "new_keys", "changed_keys", "unchanged_keys")


def load_changes_from(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot load: keys new, changed or unchanged against earlier loads."""
    customers = customer_loads(spark, folder)
    orders = order_loads(spark, folder)
    return _load_changes(customers, _typed_customers(customers), CUSTOMER_FIELDS,
                         ["email", "country_code", "created_at", "signup_date"], "customers").unionByName(
        _load_changes(orders, _typed_orders(orders), ORDER_FIELDS,
                      ["customer_id", "order_total", "order_ts", "currency"], "orders"))


# --- reference SQL (DuckDB) -------------------------------------------------

def _profile_sql(table: str, columns: dict[str, bool]) -> str:
    parts = []
    for c, is_text in columns.items():
        empty = f"count_if(\"{c}\" = '')" if is_text else "0"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                     f"CAST(count_if(\"{c}\" IS NULL) AS BIGINT) AS null_rows, CAST({empty} AS BIGINT) AS empty_rows "
                     f"FROM {table}")
    return "\nUNION ALL ".join(parts)


_EVENT_COLS = {"event_id": True, "event_ts": False, "event_name": True, "user_id": True, "session_id": True,
               "properties": True, "ingest_ts": False, "ingest_source": True, "_raw": True}
_CUSTOMER_COLS = {"load_id": True, "file_name": True, "loaded_at": False,
                  **{c: True for c in CUSTOMER_FIELDS}}
_ORDER_COLS = {"load_id": True, "file_name": True, "loaded_at": False, **{c: True for c in ORDER_FIELDS}}

NULL_COUNTS_SQL = "\nUNION ALL ".join([_profile_sql("event_log", _EVENT_COLS),
                                        _profile_sql("customer_loads", _CUSTOMER_COLS),
                                        _profile_sql("order_loads", _ORDER_COLS)])


def _sql_id_ok(c: str) -> str:
    return f"(regexp_full_match({c}, '\\+?[0-9]+') AND try_cast({c} AS BIGINT) IS NOT NULL)"


_SQL_DECIMAL = ("(regexp_full_match(order_total, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                "OR regexp_full_match(order_total, '(?i)[+-]?nan') OR regexp_full_match(order_total, "
                "'(?i)[+-]?inf(inity)?'))")


def _failure_sql(table: str, rules: dict[str, str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"CAST(count_if(NOT coalesce({ok}, false)) AS BIGINT) AS failed, CAST(count_if({c} = '') AS BIGINT) AS empty "
        f"FROM {table}" for c, ok in rules.items())


UNPARSEABLE_VALUES_SQL = "\nUNION ALL ".join([
    _failure_sql("customer_loads", {"customer_id": _sql_id_ok("customer_id"),
                                    "created_at": f"{sql_parse_timestamp('created_at')} IS NOT NULL",
                                    "signup_date": f"{sql_parse_date('signup_date')} IS NOT NULL"}),
    _failure_sql("order_loads", {"order_id": _sql_id_ok("order_id"), "customer_id": _sql_id_ok("customer_id"),
                                 "order_total": _SQL_DECIMAL,
                                 "order_ts": f"{sql_parse_timestamp('order_ts')} IS NOT NULL"}),
    _failure_sql("event_log", {"properties": is_json_object("properties")})])

CUSTOMER_HISTORY_SQL = with_ctes(DIM_CUSTOMER_CTE.replace("dim_customer AS", "unused AS"), f"""
typed AS (
  SELECT load_id, loaded_at, {_sql_id_ok('customer_id').replace('AND try_cast(customer_id AS BIGINT) IS NOT NULL', '')}
         AS unused_flag,
         (CASE WHEN regexp_full_match(customer_id, '\\+?[0-9]+') THEN coalesce(try_cast(customer_id AS BIGINT), 0)
               ELSE 0 END) AS customer_id,
         trim(email, ' ') AS email, upper(trim(country_code, ' ')) AS country_code,
         {sql_parse_timestamp('created_at')} AS created_at, {sql_parse_date('signup_date')} AS signup_date,
         row_number() OVER (PARTITION BY load_id, (CASE WHEN regexp_full_match(customer_id, '\\+?[0-9]+')
             THEN coalesce(try_cast(customer_id AS BIGINT), 0) ELSE 0 END)
             ORDER BY customer_id DESC, email DESC, country_code DESC, created_at DESC, signup_date DESC) AS rn
  FROM customer_loads),
per_load AS (SELECT * FROM typed WHERE rn = 1),
marked AS (
  SELECT *, lag((email, country_code, created_at, signup_date)) OVER (PARTITION BY customer_id
             ORDER BY loaded_at, load_id) AS prev FROM per_load),
starts AS (SELECT * FROM marked WHERE prev IS NULL
             OR (email, country_code, created_at, signup_date) IS DISTINCT FROM prev)""", select="""
SELECT customer_id, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at, load_id) AS valid_to,
       lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at, load_id) IS NULL AS is_current,
       email, country_code, created_at, signup_date
FROM starts""")
