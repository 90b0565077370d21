"""Schedulable jobs that take their inputs and outputs as paths.

Input paths ending in ``.parquet`` are read as Parquet tables. Other paths are read in the input's raw
format, CSV or GeoJSON.
"""

from pyspark.sql import DataFrame, SparkSession

from airshed import schemas
from airshed.defaults import (
    DEFAULT_STATION,
    INITIAL_BOUNDARY_EDITION,
    REVISED_BOUNDARY_EDITION,
    REPORT_YEAR,
    RUSH_HOUR,
)
from airshed.operators.reshape import union_by_name
from airshed.plans import (
    assignment,
    cleaning,
    end_to_end,
    intake,
    loads,
    publishing,
    station_updates,
)
from airshed.plans.compaction import FILE_MEGABYTES, TimeOrderedStore
from airshed.plans.monthly_rollup import MonthlyRollup
from airshed.plans.ratification import ratify
from airshed.plans.reading_store import ReadingStore, invalid_reason, upsert_feed
from airshed.plans.reconciliation import reconcile
from airshed.plans.yearly_archive import YearlyArchive, summarise_site_years
from airshed.reports import standard
from airshed.sources import network
from airshed.sources.catalog import Namespace
from airshed.sources.exports import read_exports
from airshed.sources.jdbc import DatabaseTable
from airshed.sources.network import NetworkFiles
from airshed.sources.parquet import read_parquet, read_table, stream_parquet
from airshed.sources.published import PublishedTable
from airshed.streaming.alerts import ThresholdAlerts
from airshed.streaming.dashboards import DailyMeans, LatestBySite, SlidingAreaMeans
from airshed.streaming.ingest import (
    ApplyCorrections,
    IngestReadings,
    EnrichWithStations,
)
from airshed.streaming.landing import LoadExports
from airshed.streaming.sessions import SensorSessions


def parse_exports(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Parse a directory of CSV exports into a table, and quarantine invalid lines."""
    return intake.ingest_exports(read_exports(spark, exports), output)


def parse_boundaries(spark: SparkSession, boundaries: str, output: str) -> DataFrame:
    """Parse GeoJSON files (one subdirectory per edition, e.g. ``2010``) into a single polygon table."""
    return intake.ingest_boundaries(
        network.read_all_boundaries(spark, boundaries), output
    )


def assign(
    spark: SparkSession,
    stations: str,
    constituencies: str,
    boundaries: str,
    output: str,
    edition: int = INITIAL_BOUNDARY_EDITION,
) -> DataFrame:
    """Assign each station to the constituency whose boundary contains it, and write the result."""
    return assignment.write_station_table(
        spark, NetworkFiles(stations, constituencies, boundaries, edition), output
    )


def load(
    spark: SparkSession,
    store: str,
    cleaned: str,
    stations: str,
    constituencies: str,
    boundaries: str,
    measures: str,
    namespace: str,
    location: str,
) -> DataFrame:
    """Rebuild the four tables of a ``relational`` or a ``timeseries`` store from cleaned readings."""
    if store not in loads.LOADERS:
        raise ValueError(
            f"The store is one of {', '.join(loads.LOADERS)}; got {store!r}."
        )
    readings_df = network.read_cleaned_readings(spark, cleaned)
    sources = loads.model_sources(
        spark, readings_df, NetworkFiles(stations, constituencies, boundaries), measures
    )
    return loads.LOADERS[store](sources, Namespace(spark, namespace, location))


def store_reports(
    spark: SparkSession,
    location: str,
    station_name: str = DEFAULT_STATION,
    year: int = REPORT_YEAR,
    hour: int = RUSH_HOUR,
    bucket_size: str = "1M",
) -> DataFrame:
    """Run the five standard reports against the relational or time-series store at ``location``."""
    tables = loads.read_store(spark, location)
    return standard.all_reports(
        tables["readings"], tables["stations"], station_name, year, hour, bucket_size
    )


def reports(
    spark: SparkSession,
    exports: str,
    stations: str,
    constituencies: str,
    boundaries: str,
    station_name: str,
    output: str,
) -> DataFrame:
    """Build the five standard reports from a directory of CSV exports, resuming any incomplete run."""
    network_files = NetworkFiles(stations, constituencies, boundaries)
    return end_to_end.run_reporting_pipeline(
        spark, exports, network_files, output, station_name
    )


def publish(
    spark: SparkSession,
    readings: str,
    url: str,
    table: str = "readings",
    connections: int = 8,
) -> DataFrame:
    """Truncate and reload a database table from a Parquet table of readings."""
    target = DatabaseTable.from_session(spark, table, url, connections)
    return publishing.publish_readings(
        read_parquet(spark, readings, schemas.READINGS), target
    )


def publish_store(
    spark: SparkSession, location: str, url: str, connections: int = 8
) -> DataFrame:
    """Truncate and reload the four database tables from the relational store at ``location``."""
    count_dfs = []
    for table, df in loads.read_store(spark, location).items():
        target = DatabaseTable.from_session(spark, table, url, connections)
        published_df = publishing.publish_table(table, df, target)
        count_dfs.append(
            published_df.selectExpr(
                f"'{table}' AS table_name", "count(*) AS published_rows"
            )
        )
    return union_by_name(count_dfs)


def merge_feed(
    spark: SparkSession, readings: str, feed: str, store: str, quarantine: str
) -> DataFrame:
    """Upsert a batch of feed messages into a store, and incrementally refresh its monthly rollup.

    The first run initialises ``store`` from the Parquet table ``readings``.
    """
    reading_store = ReadingStore(spark, f"{store}/readings")
    rollup = MonthlyRollup(spark, f"{store}/monthly")
    reading_store.load_if_absent(read_parquet(spark, readings, schemas.READINGS))
    rollup.build_if_absent(reading_store.read())
    feed_df = read_parquet(spark, feed, schemas.READING_FEED)
    rollup.refresh(reading_store.look_up(feed_df), reading_store.pending(feed_df))
    return upsert_feed(reading_store, feed_df, quarantine).groupBy("action").count()


def append_feed(spark: SparkSession, readings: str, feed: str, store: str) -> DataFrame:
    """Append a batch's valid messages to a time-ordered store. Not idempotent: submit each batch only once.

    The first run initialises ``store`` from the Parquet table ``readings``.
    """
    ordered_store = TimeOrderedStore(spark, store)
    ordered_store.load_if_absent(read_parquet(spark, readings, schemas.READINGS))
    valid_df = (
        read_parquet(spark, feed, schemas.READING_FEED)
        .filter(invalid_reason().isNull())
        .distinct()
    )
    ordered_store.append(valid_df)
    return valid_df.selectExpr("count(*) AS appended_rows")


def compact(
    spark: SparkSession, store: str, file_megabytes: float = FILE_MEGABYTES
) -> DataFrame:
    """Compact a time-ordered store by sorting in appended rows and merging small files."""
    rewritten_years = TimeOrderedStore(spark, store, file_megabytes).compact()
    return spark.createDataFrame(
        [(year,) for year in rewritten_years], "rewritten_year int"
    )


def ratify_edition(
    spark: SparkSession, readings: str, feed: str, output: str
) -> DataFrame:
    """Publish a validated edition of the readings, and list the exclusions with their reasons."""
    feed_df = read_parquet(spark, feed, schemas.READING_FEED)
    return ratify(read_parquet(spark, readings, schemas.READINGS), feed_df, output)


def reload_year(
    spark: SparkSession, readings: str, export: str, year: int, archive: str
) -> DataFrame:
    """Overwrite one year of an archive from the raw export.

    The first run initialises ``archive`` from the Parquet table ``readings``.
    """
    yearly_archive = YearlyArchive(spark, archive)
    yearly_archive.load_if_absent(read_parquet(spark, readings, schemas.READINGS))
    yearly_archive.reload_year(network.read_raw_export(spark, export), year)
    return summarise_site_years(yearly_archive.read())


def update_stations(
    spark: SparkSession, stations: str, versions: str, table: str
) -> DataFrame:
    """Apply the station change log to the station table.

    The first run initialises ``table`` from ``stations``.
    """
    station_table = PublishedTable(spark, table)
    if not station_table.exists():
        station_table.replace(network.read_station_list(spark, stations))
    return station_updates.apply_station_log(
        station_table, read_parquet(spark, versions, schemas.STATION_VERSIONS)
    )


def redraw(
    spark: SparkSession,
    stations: str,
    constituencies: str,
    boundaries: str,
    redrawn: str,
    table: str,
) -> DataFrame:
    """Reassign stored stations to constituencies using the ``redrawn`` boundaries, and report the changes.

    The first run initialises ``table`` from ``stations`` using ``boundaries``.
    """
    station_table = PublishedTable(spark, table)
    if not station_table.exists():
        network_files = NetworkFiles(stations, constituencies, boundaries)
        station_table.replace(
            station_updates.with_primary_constituency(*network_files.read(spark))
        )
    return station_updates.apply_redrawn_boundaries(
        station_table,
        network.read_constituency_list(spark, constituencies),
        network.read_boundary_edition(spark, redrawn, REVISED_BOUNDARY_EDITION),
    )


def stream_feed(
    spark: SparkSession,
    job: str,
    feed: str,
    data_dir: str,
    folder: str,
    every: str = "",
    files_per_batch: int = 0,
) -> DataFrame:
    """Run a streaming job over a landing directory of Parquet message files.

    ``job`` is one of ingest, corrections, labels, latest, daily, sliding, alerts or sessions. Any other
    tables it needs are read from ``data_dir``. If ``every`` sets a trigger interval (e.g. "1 minute"),
    the job keeps running. Otherwise it stops after processing all available data.
    """
    revised_files = NetworkFiles.in_data_folder(data_dir, REVISED_BOUNDARY_EDITION)
    job_factories = {
        "ingest": lambda: IngestReadings(spark, folder),
        "corrections": lambda: ApplyCorrections(
            spark, folder, read_table(spark, data_dir, "readings")
        ),
        "labels": lambda: EnrichWithStations(
            spark, folder, read_table(spark, data_dir, "station_versions")
        ),
        "latest": lambda: LatestBySite(
            spark, folder, read_table(spark, data_dir, "stations")
        ),
        "daily": lambda: DailyMeans(spark, folder),
        "sliding": lambda: SlidingAreaMeans(
            spark,
            folder,
            assignment.assign_primary_constituencies(*revised_files.read(spark)),
        ),
        "alerts": lambda: ThresholdAlerts(spark, folder),
        "sessions": lambda: SensorSessions(spark, folder),
    }
    if job not in job_factories:
        raise ValueError(f"The job is one of {', '.join(job_factories)}; got {job!r}.")
    return job_factories[job]().run(
        stream_parquet(spark, feed, schemas.READING_FEED, files_per_batch), every
    )


def stream_exports(
    spark: SparkSession,
    exports: str,
    folder: str,
    every: str = "",
    files_per_batch: int = 0,
) -> DataFrame:
    """Load each CSV export from a landing directory exactly once, and record each file in a ledger."""
    return LoadExports(spark, folder, exports).follow(every, files_per_batch)


def superseded(spark: SparkSession, table: str) -> DataFrame:
    """List the directories that a merged or streamed table no longer references, for a retention job to delete."""
    folders = PublishedTable.open(spark, table).superseded_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


COMMANDS = {
    "clean": cleaning.clean_export,
    "parse-exports": parse_exports,
    "parse-boundaries": parse_boundaries,
    "assign": assign,
    "load": load,
    "store-reports": store_reports,
    "reconcile": reconcile,
    "reports": reports,
    "publish": publish,
    "publish-store": publish_store,
    "merge-feed": merge_feed,
    "append-feed": append_feed,
    "compact": compact,
    "ratify": ratify_edition,
    "reload-year": reload_year,
    "update-stations": update_stations,
    "redraw": redraw,
    "stream-feed": stream_feed,
    "stream-exports": stream_exports,
    "superseded": superseded,
}
