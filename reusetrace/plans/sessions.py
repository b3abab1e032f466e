"""Isolated Spark sessions that keep an operator's settings from affecting the caller's queries."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reusetrace.plans.chunks import CHUNK_ROWS_SETTING


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a session on the same cluster with the same configuration, then apply ``overrides``."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(name) or name == CHUNK_ROWS_SETTING:
            session.conf.set(name, value)
    for name, value in overrides.items():
        session.conf.set(name, value)
    return session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same plan that runs with the configuration of ``session``."""
    view_name = f"reusetrace_{uuid.uuid4().hex}"
    # Add a no-op filter, since dropping a view of the DataFrame itself would also uncache it.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
