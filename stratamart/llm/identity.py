"""Deduplication for operators whose results reference rows by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.joins import Lookup


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null id and keep the maximum row for each id, compared column by column.

    Only the id column is scanned to find duplicates. If the duplicate ids are few enough to broadcast, only their rows
    are shuffled.
    """
    df = df.filter(F.isnotnull(key))
    duplicate_ids = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.count() == 0:
        return df
    duplicates, unique = Lookup(duplicate_ids, key, store=True).split(df)
    return unique.union(
        duplicates.groupBy(key)
        .agg(F.max(F.struct(*df.columns)).alias("greatest"))
        .select("greatest.*")
    )
