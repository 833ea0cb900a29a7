"""Silver events and the event marts kept current from new rows alone.

Every event has a state: its latest version, and the versions that supplied its
user and its session.  States merge by taking the greater version, in any order
and any number of times, so a batch needs the states of its own events and no
other bronze row.  States lie in hash partitions; a batch opens those of its
events and adds to them, and a partition is folded into one load when it has
been added to often.

What a batch changes is a table of signed events: the old row of each changed
event with -1, the new one with +1.  All marts are sums over signed events:

* event counts and product popularity add them up;
* distinct sessions and users come from counts per member of each day and event
  name, since a member joins or leaves when its count leaves or reaches zero.

All tables switch together with one release.  A run that stops earlier leaves
nothing that the next run would see, so a repeated batch never counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum import schemas
from stratum.plans import silver
from stratum.plans.gold import product_label
from stratum.session import shared_root
from stratum.sources.warehouse import Release, Table, Warehouse

PARTITIONS = 32  # of event states, in a new warehouse; one should hold about 100 MB
MAX_LOADS = 8  # a partition of more loads is folded into one
BROADCAST_ROWS = 500_000  # more ids are shuffled instead
ROWS_PER_TASK = 100_000  # of a batch and its stored states

STATES, MEMBERS, PRODUCTS = "silver/event_states", "gold/funnel_members", "gold/product_counts"
EVENTS, FUNNEL, POPULARITY = "silver/fct_events", "gold/mart_funnel_daily", "gold/mart_product_popularity"
STATE_TABLES = (STATES, MEMBERS, PRODUCTS)
EVENT_SORT = ("event_ts", "event_name", "event_id")

_MEMBER_KEYS = ("event_date", "event_name", "kind", "member")
_MEMBER_SCHEMA = schemas.schema("event_date date, event_name string, kind string, member string, n bigint")
_PRODUCT_SCHEMA = schemas.schema("product_id string, events bigint, product_views bigint, purchases bigint")


def day_key(time: str) -> Column:
    """The partition of a row by its day."""
    return F.coalesce(F.to_date(time).cast("string"), F.lit("none"))


# --- states ------------------------------------------------------------------

def _version() -> Column:
    return F.struct(*silver.EVENT_VERSION)


def _supplier(value: str) -> Column:
    return F.when(F.col(value).isNotNull(), F.struct(*silver.EVENT_VERSION, F.col(value).alias("value")))


def states_of(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """(event_id, latest, user, session): one state per event of some bronze rows.

    Rows are shuffled as they are: a state may hold the properties three times.
    """
    rows = _by_event(events.select(F.lower("event_id").alias("event_id"), *silver.EVENT_VERSION, "user_id", "session_id"), tasks)
    return _merged(rows.select("event_id", _version().alias("latest"), _supplier("user_id").alias("user"),
                               _supplier("session_id").alias("session")))


def _by_event(rows: DataFrame, tasks: int | None) -> DataFrame:
    return rows.repartition(tasks, "event_id") if tasks else rows.repartition("event_id")


def _merged(states: DataFrame) -> DataFrame:
    return states.groupBy("event_id").agg(*(F.max(c).alias(c) for c in ("latest", "user", "session")))


def _packed(states: DataFrame) -> DataFrame:
    """States as stored: a supplier that is the latest version itself is left out."""
    def supplier(name: str) -> list[Column]:
        version = F.struct(*(F.col(f"{name}.{c}") for c in silver.EVENT_VERSION))
        return [F.col(f"{name}.value").alias(f"{name}_id"),
                F.when(F.col(name).isNotNull() & ~version.eqNullSafe(F.col("latest")), version).alias(f"{name}_version")]
    return states.select("event_id", F.col("latest").alias("version"), *supplier("user"), *supplier("session"))


def _unpacked(stored: DataFrame) -> DataFrame:
    def supplier(name: str) -> Column:
        version = F.coalesce(f"{name}_version", "version")
        return F.when(F.col(f"{name}_id").isNotNull(), F.struct(
            *(version[c].alias(c) for c in silver.EVENT_VERSION), F.col(f"{name}_id").alias("value"))).alias(name)
    return stored.select("event_id", F.col("version").alias("latest"), supplier("user"), supplier("session"))


def events_of(states: DataFrame) -> DataFrame:
    """The silver rows of some states."""
    return silver.extract_properties(states.select(
        "event_id", "latest.*", F.col("user.value").alias("user_id"), F.col("session.value").alias("session_id")))


def _partition(count: int) -> Column:
    """By the hash that deals rows over tasks, so that a task holds whole partitions or a part of one (``_tasks``)."""
    return F.concat(F.pmod(F.hash("event_id"), F.lit(count)).cast("string"), F.lit(f"-of-{count}"))


def _has_states(current: Release | None, warehouse: Warehouse) -> bool:
    """Whether a release has states in these partitions; earlier ones went by another hash, and had no ``version``."""
    return (current is not None and STATES in current.tables
            and any(field["name"] == "version" for field in warehouse.table(*STATES.split("/")).manifest()["schema"]["fields"]))


def _partition_count(states: Table) -> int:
    """A table that exists keeps its number of partitions."""
    entries = states.partitions()
    return int(entries[0].rsplit("-", 1)[1]) if entries else PARTITIONS


def _tasks(rows: int, count: int) -> int:
    """Enough tasks for so many rows: a divisor or a multiple of the number of partitions."""
    wanted = 1 + rows // ROWS_PER_TASK
    return max(n for n in range(1, wanted + 1) if count % n == 0) if wanted < count else count * -(-wanted // count)


def _keys_of(rows: DataFrame, key: Column) -> list[str]:
    """Distinct partition keys: bounded by the number of partitions, or by the calendar."""
    return sorted(row[0] for row in rows.select(key).distinct().collect())


def _only(rows: DataFrame, ids: DataFrame, how: str, few: bool) -> DataFrame:
    """Rows whose event is among ``ids`` (left_semi) or not (left_anti); few ids travel to the rows."""
    return rows.join(F.broadcast(ids) if few else ids, "event_id", how)


# --- one batch ---------------------------------------------------------------

def _add(table: Table, rows: DataFrame, key: Column, touched: list[str], fold: Callable[[DataFrame], DataFrame]) -> int:
    """Append rows to their partitions, then fold partitions that consist of many loads."""
    version = table.append(rows, uuid.uuid4().hex, partition_by=key, in_place=True)
    spread = [value for value, loads in table.at(version).loads_of(touched).items() if loads > MAX_LOADS]
    if not spread:
        return version
    return table.at(version).replace_partitions(fold(table.at(version).read(partitions=spread)), spread, key)


def state_changes(batch: DataFrame, stored: DataFrame, tasks: int | None = None) -> DataFrame:
    """(event_id, old, latest, user, session): the states that bronze rows change, given the stored states.

    Each row is shuffled once, a stored state as it is stored.
    """
    before = _merged(_unpacked(_by_event(stored, tasks)))
    old = before.select("event_id", F.struct("latest", "user", "session").alias("old"))
    merged = [F.greatest(F.col(c), F.col(f"old.{c}")).alias(c) for c in ("latest", "user", "session")]
    after = states_of(batch, tasks).join(old, "event_id", "left").select("event_id", "old", *merged)
    return after.where(~F.struct("latest", "user", "session").eqNullSafe(F.col("old")))


def _among(stored: DataFrame, ids: DataFrame, rows: int) -> DataFrame:
    """The stored states that ``ids``, of so many rows, may concern; the others need not be shuffled.

    Of many ids only hashes are compared.  Most events of a batch are new, so
    few states are left; if they are many, all are returned.
    """
    if rows <= BROADCAST_ROWS:
        return stored.join(F.broadcast(ids.distinct()), "event_id", "left_semi")
    hashed = F.xxhash64("event_id").alias("hash")
    known = stored.select(hashed).join(ids.select(hashed), "hash", "left_semi").distinct().checkpoint()
    if known.count() > BROADCAST_ROWS:
        return stored
    return stored.join(F.broadcast(known), F.xxhash64("event_id") == F.col("hash"), "left_semi")


def _changes_in(states: Table, batch: DataFrame) -> tuple[DataFrame, list[str], int]:
    """The changes of a batch, the partitions opened, and their number in all."""
    count, ids = _partition_count(states), batch.select(F.lower("event_id").alias("event_id"))
    sizes = dict(ids.groupBy(_partition(count)).count().collect())
    rows, touched = sum(sizes.values()), sorted(sizes)
    stored = states.read(_packed(states_of(batch)).schema, partitions=touched)
    if states.exists():
        stored = _among(stored, ids, rows)
    return state_changes(batch, stored, _tasks(rows, count)).checkpoint(), touched, count


def signed_events(changes: DataFrame) -> DataFrame:
    """Silver rows with ``sign``: -1 for what an event was, +1 for what it is now."""
    was = events_of(changes.where("old IS NOT NULL").select("event_id", "old.*")).withColumn("sign", F.lit(-1))
    return events_of(changes).withColumn("sign", F.lit(1)).unionByName(was)


def member_changes(signed: DataFrame, members: DataFrame) -> DataFrame:
    """By how much the count of each member changes, next to its count so far: (keys, known, change).

    ``members`` are the counts so far on the days concerned.
    """
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(column).alias("member"))
                      for kind, column in (("session", "session_id"), ("user", "user_id"))))
    zero = F.lit(0).cast("bigint")
    changed = (signed.select(F.to_date("event_ts").alias("event_date"), "event_name", F.inline(kinds), zero.alias("known"),
                             F.col("sign").cast("bigint").alias("change")).where("member IS NOT NULL"))
    known = members.select(*_MEMBER_KEYS, F.col("n").alias("known"), zero.alias("change"))
    # Dealt by ranges of days, as the counts are stored.
    return (changed.unionByName(known).repartitionByRange(*_MEMBER_KEYS).groupBy(*_MEMBER_KEYS)
            .agg(F.sum("known").alias("known"), F.sum("change").alias("change")).where("change <> 0"))


def _net_members(members: DataFrame) -> DataFrame:
    return members.groupBy(*_MEMBER_KEYS).agg(F.sum("n").alias("n")).where("n <> 0")


def funnel_changes(signed: DataFrame, changed: DataFrame) -> DataFrame:
    """By how much each day and event name changes in the daily funnel, from ``member_changes``."""
    joined = (F.col("known") + F.col("change") > 0).cast("bigint") - (F.col("known") > 0).cast("bigint")
    zero = F.lit(0).cast("bigint")
    distinct = changed.select("event_date", "event_name", F.when(F.col("kind") == "session", joined).otherwise(zero).alias("sessions"),
                              F.when(F.col("kind") == "user", joined).otherwise(zero).alias("users"), zero.alias("event_count"))
    events = signed.select(F.to_date("event_ts").alias("event_date"), "event_name", zero.alias("sessions"),
                           zero.alias("users"), F.col("sign").cast("bigint").alias("event_count"))
    return distinct.unionByName(events)


def _funnel(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("event_date", "event_name")
            .agg(*(F.sum(c).alias(c) for c in ("sessions", "users", "event_count"))).where("event_count <> 0"))


def product_changes(signed: DataFrame) -> DataFrame:
    """(product_id, events, product_views, purchases) to add to the counts of each product."""
    def count(condition: Column) -> Column:
        return F.when(condition, F.col("sign")).otherwise(0).cast("bigint")
    return signed.select(product_label("product_id").alias("product_id"), F.col("sign").cast("bigint").alias("events"),
                         count(F.col("event_name") == "product_view").alias("product_views"),
                         count(F.col("event_name") == "purchase").alias("purchases"))


def _together(writes: dict[str, Callable[[], int]]) -> dict[str, int]:
    """Run independent writes side by side, so that small ones share the cluster."""
    with ThreadPoolExecutor(len(writes)) as pool:
        running = {name: pool.submit(write) for name, write in writes.items()}
        return {name: write.result() for name, write in running.items()}


def merge_events(warehouse: Warehouse, batch: DataFrame, history: DataFrame | None = None) -> Release:
    """Bring fct_events and the two event marts up to date with a batch of bronze rows, as one release.

    A warehouse without event states takes ``history``, all bronze rows with the
    batch, instead.  A batch without rows, or one merged before, changes nothing.
    """
    shared_root(warehouse.spark)
    current = warehouse.release()
    known = current.tables if _has_states(current, warehouse) else {}
    if not known:
        if current and EVENTS in current.tables and history is None:
            raise ValueError("silver events exist without their states; pass all bronze rows as history")
        batch = batch if history is None else history

    def table(name: str) -> Table:
        return warehouse.table(*name.split("/")).at(known.get(name, 0))

    states = table(STATES)
    changes, touched, count = _changes_in(states, batch)
    signed = signed_events(changes).checkpoint()
    days = _keys_of(signed, day_key("event_ts"))
    if known and not days:
        return current

    new = signed.where("sign = 1").drop("sign")
    # Only events with an old state have a silver row to take out.
    gone = changes.where("old IS NOT NULL").select("event_id")
    few = gone.count() <= BROADCAST_ROWS
    kept = _only(table(EVENTS).read(schemas.FCT_EVENTS, partitions=days), gone, "left_anti", few)
    members = table(MEMBERS)
    changed_members = member_changes(signed, members.read(_MEMBER_SCHEMA, partitions=days)).checkpoint()
    funnel = table(FUNNEL).read(schemas.MART_FUNNEL_DAILY).unionByName(funnel_changes(signed, changed_members))
    products = table(PRODUCTS).read(_PRODUCT_SCHEMA).unionByName(product_changes(signed)).groupBy("product_id").agg(
        *(F.sum(c).alias(c) for c in _PRODUCT_SCHEMA.names[1:])).where("events <> 0")
    # The funnel and the products have a few rows a day and a row a product: they are written whole.
    versions = _together({
        STATES: lambda: _add(states, _packed(changes), _partition(count), touched,
                             lambda stored: _packed(_merged(_unpacked(stored)))),
        EVENTS: lambda: (table(EVENTS).update_partitions(kept, new, days, day_key("event_ts"), EVENT_SORT) if few else
                         table(EVENTS).replace_partitions(kept.unionByName(new), days, day_key("event_ts"), EVENT_SORT)),
        FUNNEL: lambda: table(FUNNEL).replace(_funnel(funnel)),
        MEMBERS: lambda: _add(members, changed_members.select(*_MEMBER_KEYS, F.col("change").alias("n")), day_key("event_date"), days, _net_members),
        PRODUCTS: lambda: table(PRODUCTS).replace(products),
        POPULARITY: lambda: table(POPULARITY).replace(products.drop("events")),
    })
    return warehouse.publish(versions, {"merged_days": days})
