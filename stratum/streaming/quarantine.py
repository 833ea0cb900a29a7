"""Second chance for quarantined event lines that lack nothing but an id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import schemas
from stratum.plans.event_state import merge_events
from stratum.plans.incremental import append_events
from stratum.session import new_run_folder
from stratum.sources.event_lines import BRONZE_EVENT_COLUMNS, recovered_events
from stratum.sources.tables import event_lines
from stratum.sources.warehouse import Warehouse
from stratum.streaming.ingest import land_batch


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Land quarantined lines under an id derived from their body, and bring silver and the marts up to date.

    Returns (line_id, bronze columns) of the recovered lines.  They leave the
    quarantine last, and the load bears the quarantine's version, so a run that
    stopped in between is repeated without doubling a line.
    """
    quarantine, bronze = warehouse.table("bronze", "event_rejects"), warehouse.table("bronze", "events")
    lines = quarantine.read()
    recovered = recovered_events(lines, "nifi_http").checkpoint()
    appended = append_events(bronze, recovered.select(*BRONZE_EVENT_COLUMNS), f"replay-{quarantine.version()}")
    merge_events(warehouse, appended, history=bronze.read(schemas.EVENT_LOG))
    quarantine.replace(lines.join(recovered.select("line_id").distinct(), "line_id", "left_anti").select(*lines.columns))
    return recovered


def replay_quarantine_from(spark: SparkSession, folder: str) -> DataFrame:
    """Land all raw lines of a folder, then replay what was quarantined."""
    warehouse = Warehouse(spark, new_run_folder(spark, "replay"))
    land_batch(event_lines(spark, folder), 0, warehouse)
    return replay_quarantine(warehouse)
