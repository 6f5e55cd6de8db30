"""Jobs that maintain the user dimension table.

* load: bulk-load raw user rows into a clean dimension (one row per id) and
  a quarantine table of rejected rows with their reason;
* upsert: merge the operators' change log into the dimension.

The dimension is published in versions: a merge that stops midway leaves the
last one in force, and running readers keep the version that they started with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from towerflow.operators.dimension import apply_changes, load_dimension
from towerflow.operators.history import user_versions
from towerflow.plans import inputs
from towerflow.schemas import USER_SCHEMA
from towerflow.session import new_work_dir
from towerflow.sinks.versions import SnapshotTable


def dimension_table(path: str) -> SnapshotTable:
    """The user dimension kept at ``path``."""
    return SnapshotTable(path, USER_SCHEMA)


def load_users(spark: SparkSession, raw_users: DataFrame, dimension_path: str, quarantine_path: str) -> DataFrame:
    """Replace the dimension's content with the clean rows; quarantine the rest."""
    clean, rejected = load_dimension(raw_users)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    dimension_table(dimension_path).replace(clean)
    return dimension_table(dimension_path).read(spark)


def merge_changes(spark: SparkSession, changes: DataFrame, dimension_path: str) -> DataFrame:
    """Apply ``changes`` to the dimension stored at ``dimension_path``.

    Rerunning with the same changes leaves the rows as they are: only the last
    change per id counts, and applying it again sets the same values.
    """
    dimension = dimension_table(dimension_path)
    dimension.replace(apply_changes(dimension.read(spark), changes))
    return dimension.read(spark)


def user_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the user table into a fresh dimension folder and return the dimension."""
    work = new_work_dir(spark, "user-dimension")
    return load_users(spark, inputs.users(spark, root), f"{work}/dimension", f"{work}/quarantine")


def user_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Load the user table, then merge the change log into it; return the current table."""
    work = new_work_dir(spark, "user-dimension")
    dimension = f"{work}/dimension"
    load_users(spark, inputs.users(spark, root), dimension, f"{work}/quarantine")
    return merge_changes(spark, inputs.user_changes(spark, root), dimension)


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Which name, e-mail and quota applied to each device when."""
    loaded, _ = load_dimension(inputs.users(spark, root))
    return user_versions(loaded, inputs.user_changes(spark, root))


# SQL statements of what the jobs above return (see towerflow.plans.sql_common).

_LOADED = """
loaded AS (
  SELECT DISTINCT id, name, email, quota FROM user_metadata
  WHERE id IN (
    SELECT id FROM (SELECT DISTINCT id, name, email, quota FROM user_metadata WHERE id IS NOT NULL)
    GROUP BY id HAVING count(*) = 1)
)"""

USER_DIMENSION_LOAD_SQL = "WITH " + _LOADED + "\nSELECT id, name, email, quota FROM loaded"

USER_DIMENSION_UPSERT_SQL = "WITH " + _LOADED + """,
last AS (
  SELECT * FROM (SELECT DISTINCT * FROM user_updates)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, name, email, quota FROM loaded WHERE id NOT IN (SELECT id FROM last)
UNION ALL
SELECT id, name, email, quota FROM last WHERE op <> 'delete'"""

USER_VERSIONS = _LOADED + """,
steps AS (
  SELECT id, name, email, quota, 'insert' AS op, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM loaded
  UNION ALL
  SELECT id, name, email, quota, op, changed_at FROM (SELECT DISTINCT * FROM user_updates)
  QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
  SELECT id, name, email, quota, valid_from, valid_to
  FROM (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to FROM steps)
  WHERE op <> 'delete'
)"""

USER_HISTORY_SQL = "WITH " + USER_VERSIONS + "\nSELECT * FROM versions"
