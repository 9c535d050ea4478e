"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps column types stable
across loads and lets Spark prune columns and push filters into the Parquet scan.
Timestamps are wall-clock UTC values without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embudo.sources.logs import read_log_tree

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS, _D = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # broker sales funnel
    "broker_activity": _schema(("broker_id", _L), ("b_mail", _S), ("b_commercial", _S), ("date", _TS),
                               ("type", _S), ("loaded_at", _TS)),
    "team_roster": _schema(("broker", _S), ("team", _S)),
    "broker_leads": _schema(("broker_id", _L), ("nid", _L), ("created_at", _TS), ("updated_at", _TS),
                            ("status", _S)),
    "buyer_closings": _schema(("c_broker", _S), ("c_comercial", _S), ("c_fecha_promesa", _TS),
                              ("c_fecha_carta_intencion", _TS), ("dummie_des_c_fecha_carta_intencion", _L)),
    "agency_closings": _schema(("correo_broker", _S), ("comercial", _S), ("fecha_promesa_compra_venta", _TS),
                               ("fecha_carta_de_intencion", _TS)),
    "broker_followups": _schema(("broker_id", _L), ("fecha_seguimiento", _TS), ("tipo_gestion", _S)),
    "broker_visits": _schema(("id", _L), ("broker_id", _L), ("date", _D), ("status", _S)),
    "broker_contacts": _schema(("broker_id", _S), ("fecha", _TS), ("fecha_seguimiento", _TS), ("tipo_gestion", _S)),
    # job scheduler
    "dag_schedules": _schema(("dag_id", _S), ("schedule", _S), ("start_date", _D), ("end_date", _D),
                             ("catchup", _B), ("max_active_runs", _I), ("param_files", T.ArrayType(_S))),
    "dag_tasks": _schema(("dag_id", _S), ("task_id", _S), ("operator", _S), ("trigger_rule", _S),
                         ("retries", _I), ("retry_delay_s", _I), ("depends_on_past", _B),
                         ("upstream", T.ArrayType(_S)), ("external_dag_id", _S), ("external_task_id", _S)),
    "task_logs": _schema(("path", _S), ("body", _S)),
    "xcom_values": _schema(("dag_id", _S), ("run_id", _S), ("task_id", _S), ("key", _S), ("value", _S),
                           ("created_at", _TS)),
    "sensor_starts": _schema(("dag_id", _S), ("run_id", _S), ("task_id", _S), ("attempt", _I), ("logical_date", _TS),
                             ("external_dag_id", _S), ("external_task_id", _S), ("started_at", _TS)),
    "task_events": _schema(("dag_id", _S), ("task_id", _S), ("run_id", _S), ("logical_date", _TS), ("state", _S),
                           ("event_at", _TS)),
}


def table_path(root, name: str) -> str:
    """``<root>/<name>.parquet``; ``root`` may be a string or a path object."""
    return f"{str(root).rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Source:
    """Where batch jobs find their tables, for use in place of a folder's path.

    Tables come from the catalog schema ``schema`` if it is given, else from ``folder``. With
    ``logs``, the log tree in that folder takes the place of the table ``task_logs``.
    """

    folder: str | None = None
    schema: str | None = None
    logs: str | None = None


def read_table(spark: SparkSession, root, name: str) -> DataFrame:
    """Reads table ``name`` of ``root``, a folder's path or a :class:`Source`, with its declared schema."""
    source = root if isinstance(root, Source) else Source(str(root))
    if name == "task_logs" and source.logs:
        return read_log_tree(spark, source.logs)
    if source.schema:
        return spark.table(f"{source.schema}.{name}").select(
            *[F.col(field.name).cast(field.dataType).alias(field.name) for field in SCHEMAS[name]])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source.folder, name))


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).broker_activity``."""

    def __init__(self, spark: SparkSession, root):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
