"""Hot key detection and salting for skewed data."""

from contextlib import suppress
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.sources.scratch import checkpoint, materialize, observe_metrics

# A key with fewer rows than this is never salted, however small the rest of its table is.
MIN_ROWS_PER_SALT_SETTING = "spark.stratamart.join.minRowsPerSalt"
_DEFAULT_MIN_ROWS_PER_SALT = 10_000
_MIN_SAMPLED_PER_SALT = 50
_SALTS_PER_TASK = 4

ORIGIN_COLUMN = "_origin"
# Logical plan nodes whose output rows each derive from a single row of the first child.
_ORIGIN_PRESERVING_NODES = (
    "Project",
    "Filter",
    "Generate",
    "Window",
    "Join",
    "SubqueryAlias",
    "ResolvedHint",
)


def row_hash(rows: DataFrame) -> Column:
    """Return a hash that distributes rows evenly. It includes the input partition id to spread duplicates too.

    The hash must be deterministic when a task is retried after executor loss, or a shuffle could drop or duplicate
    rows. That rules out random numbers, row positions and floating-point sums.
    """
    stable_cols = [
        name for name, sql_type in rows.dtypes if sql_type not in ("float", "double")
    ]
    return F.xxhash64(F.spark_partition_id(), *stable_cols)


@lru_cache(maxsize=8)
def hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the keys that need more than one salt, with their salt counts, or ``None`` if there are none.

    The whole input needs only a few salts per shuffle partition, which bounds the size of the result. Results are
    cached, so a DataFrame used in several joins is sampled only once.
    """
    conf = rows.sparkSession.conf
    min_rows = int(conf.get(MIN_ROWS_PER_SALT_SETTING, str(_DEFAULT_MIN_ROWS_PER_SALT)))
    total_salts = _SALTS_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _MIN_SAMPLED_PER_SALT / min_rows)
    counts_df = (
        rows.selectExpr(f"`{key}` AS _hot_key")
        .sample(fraction, seed=1)
        .groupBy("_hot_key")
        .count()
    )
    counts_df, observation = observe_metrics(
        counts_df,
        all=F.expr("zeroifnull(sum(count))"),
        most=F.expr("zeroifnull(max(count))"),
    )
    counts_df = checkpoint(counts_df)
    samples_per_salt = max(min_rows * fraction, observation.get["all"] / total_salts)
    if observation.get["most"] <= samples_per_salt:
        return None
    return counts_df.filter(f"count > {samples_per_salt}D").selectExpr(
        "_hot_key", f"ceil(count / {samples_per_salt}D) AS _salts"
    )


def with_origin(rows: DataFrame) -> DataFrame:
    """Add ``ORIGIN_COLUMN``, a hash of each row's source Parquet file path and row index, if those are available.

    It distinguishes duplicate rows and is stable across task retries. Unlike :func:`row_hash`, it reads no data columns
    and allows predicate pushdown. Joining on column names hides the file metadata, so add it before a chain of joins.
    """
    plan_node = rows._jdf.queryExecution().analyzed()
    while (node_name := plan_node.nodeName()) in _ORIGIN_PRESERVING_NODES:
        plan_node = plan_node.children().head()
    if node_name == "LogicalRelation" and ORIGIN_COLUMN not in rows.columns:
        with suppress(AnalysisException):
            metadata = rows.metadataColumn("_metadata")
            return rows.withColumn(
                ORIGIN_COLUMN, F.xxhash64(metadata["file_path"], metadata["row_index"])
            )
    return rows


def assign_salt(
    rows: DataFrame, key: str, hot_keys_df: DataFrame, salt_col: str
) -> DataFrame:
    """Assign each row of a hot key one of that key's salts, numbered from 1. All other rows get salt 0.

    The salt is derived from the row's origin hash. Rows without one, such as aggregates, are materialized to get one.
    """
    origin_df = with_origin(rows)
    if ORIGIN_COLUMN not in origin_df.columns:
        origin_df = with_origin(materialize(rows))
    salt_expr = F.expr(f"coalesce(pmod({ORIGIN_COLUMN}, _salts) + 1, 0)")
    return _with_salt_count(origin_df, key, hot_keys_df).select(
        *rows.columns, salt_expr.alias(salt_col)
    )


def replicate_for_salts(
    rows: DataFrame, key: str, hot_keys_df: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row of a hot key once per salt. All other rows get salt 0."""
    exploded_salts = F.expr("explode(coalesce(sequence(1, _salts), array(0)))")
    return _with_salt_count(rows, key, hot_keys_df).select(
        *rows.columns, exploded_salts.alias(salt_col)
    )


def _with_salt_count(rows: DataFrame, key: str, hot_keys_df: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(hot_keys_df), F.expr(f"`{key}` <=> _hot_key"), "left")
