"""Primary key, foreign key, not-null and string length checks on the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from airshed.functions.values import nan_to_null, all_not_null
from airshed.operators.constraints import Constraints, count_violations, orphans
from airshed.operators.joins import join_dimension
from airshed.operators.reshape import union_by_name
from airshed.operators.sizing import size_based_task_count
from airshed.plans.loads import CONSTRAINTS
from airshed.schemas import MEASURES
from airshed.workspace import materialize

# The relational tables' constraints, applied to their source tables.
SOURCE_RULES = {
    "raw_readings": Constraints(required=["site_id"]),
    "reading_feed": Constraints(required=CONSTRAINTS["readings"].required),
    "station_versions": Constraints(required=["constituency_id"]),
    "stations": Constraints(max_lengths=CONSTRAINTS["stations"].max_lengths),
    "constituencies": Constraints(
        max_lengths=CONSTRAINTS["constituencies"].max_lengths
    ),
    "measure_dictionary": Constraints(max_lengths=CONSTRAINTS["measures"].max_lengths),
}

# (child table, key column, parent table)
FOREIGN_KEYS = (
    ("readings", "site_id", "stations"),
    ("raw_readings", "site_id", "stations"),
    ("reading_feed", "site_id", "stations"),
    ("station_versions", "site_id", "stations"),
    ("station_versions", "constituency_id", "constituencies"),
)


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the checked and violating rows for each constraint in ``SOURCE_RULES``."""
    return union_by_name(
        count_violations(tables[name], rules).select(lit(name).alias("table_name"), "*")
        for name, rules in SOURCE_RULES.items()
    )


def find_orphaned_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orphaned ids for each of ``FOREIGN_KEYS``, with the number of rows an inner join would drop."""
    return union_by_name(
        orphans(tables[child], tables[parent], column).select(
            lit(child).alias("child_table"), lit(column).alias("child_column"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )


def find_key_collisions(readings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the reading ids that would be duplicated if the feed were appended to the readings.

    A ``variant_count`` of 1 means exact duplicates; more means conflicting values. Stored ids are
    already unique, so only stored rows whose id appears in the feed are considered. Collisions are
    detected on the id column alone, and only the colliding rows are compared in full.
    """
    columns = ["reading_id", "site_id", "date_time", *nan_to_null(MEASURES)]
    combined = union_by_name(
        [
            readings.select(*columns, lit(True).alias("stored")),
            feed.select(*columns, lit(False).alias("stored")),
        ]
    ).filter(all_not_null("reading_id"))
    colliding_ids = (
        combined.repartition(size_based_task_count(combined), "reading_id")
        .groupBy("reading_id")
        .agg(expr("count(*) > 1 AND NOT bool_and(stored) AS collides"))
        .filter("collides")
        .select("reading_id")
    )
    return (
        join_dimension(
            combined,
            materialize(colliding_ids, "colliding"),
            ["reading_id"],
            "left_semi",
            few_match=True,
        )
        .groupBy("reading_id", "site_id", "date_time", *MEASURES)
        .agg(
            expr("count_if(stored) AS stored_rows"),
            expr("count_if(NOT stored) AS feed_rows"),
        )
        .groupBy("reading_id")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("feed_rows").alias("feed_rows"),
            count("*").alias("variant_count"),
        )
        .filter("stored_rows + feed_rows > 1")
    )
