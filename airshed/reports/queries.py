"""Entry points that run each report with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airshed.defaults import DEFAULT_STATION, LOCAL_TIMEZONE, REPORT_YEAR, RUSH_HOUR
from airshed.operators.clusters import cluster_by_distance
from airshed.operators.neighbours import find_nearest_neighbours
from airshed.plans.assignment import assign_primary_constituencies
from airshed.reports import (
    areas,
    history,
    hourly,
    neighbourhood,
    periods,
    standard,
    statistics,
    trends,
    views,
)
from airshed.sources.network import NetworkFiles, read_measure_dictionary
from airshed.sources.parquet import read_table, read_tables, table_path, write_parquet
from airshed.workspace import new_scratch_path


def peak_nox_reading(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the timestamp and station of the year's highest NOx value."""
    return standard.peak_reading(
        *read_tables(spark, data_dir, "readings", "stations"), "nox", year
    )


def rush_hour_means(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, hour: int = RUSH_HOUR
) -> DataFrame:
    """Compute mean PM2.5 and volatile PM2.5 per station name during the morning rush hour for one year."""
    return standard.rush_hour_means(
        *read_tables(spark, data_dir, "readings", "stations"), year=year, hour=hour
    )


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 and volatile PM2.5 per station name over all readings."""
    return standard.means_by_station_name(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def monthly_station_means(
    spark: SparkSession, data_dir: str, station_name: str = DEFAULT_STATION
) -> DataFrame:
    """Compute monthly means of NOx, NO2 and NO for one station name."""
    return standard.monthly_station_means(
        *read_tables(spark, data_dir, "readings", "stations"), station_name
    )


def latest_no2_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NO2 value of each station's latest reading."""
    return standard.latest_by_site(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of each site's latest reading, including sites missing from the stations table."""
    return standard.latest_readings(read_table(spark, data_dir, "readings"))


def readings_with_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading that has a matching station, with the station name added."""
    return standard.with_station_names(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def readings_of_station(
    spark: SparkSession, data_dir: str, station_name: str = DEFAULT_STATION
) -> DataFrame:
    """Return all readings from sites with the given station name."""
    return standard.readings_of_station(
        *read_tables(spark, data_dir, "readings", "stations"), station_name
    )


def preview_earliest_readings(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the earliest readings in time order as a post-load check. A limit of -1 returns all rows."""
    return views.earliest_readings(read_table(spark, data_dir, "readings"), limit)


def readings_long_with_units(
    spark: SparkSession, data_dir: str, dictionary: str = ""
) -> DataFrame:
    """Unpivot to one row per measured value with its unit. ``dictionary`` is an optional CSV path for the units."""
    measure_dictionary = read_measure_dictionary(
        spark, dictionary or table_path(data_dir, "measure_dictionary")
    )
    return views.unpivot_with_units(
        read_table(spark, data_dir, "readings"), measure_dictionary
    )


def measure_catalogue(
    spark: SparkSession, data_dir: str, dictionary: str = ""
) -> DataFrame:
    """List each measure with its unit and site count. ``dictionary`` is an optional CSV path."""
    measure_dictionary = read_measure_dictionary(
        spark, dictionary or table_path(data_dir, "measure_dictionary")
    )
    return views.measure_catalogue(
        read_table(spark, data_dir, "readings"), measure_dictionary
    )


def denormalize_readings(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write a denormalized table of readings, stations and constituencies, overwriting ``output``."""
    stations, constituencies, boundary_files = NetworkFiles.in_data_folder(
        data_dir
    ).read(spark)
    primary_constituencies = assign_primary_constituencies(
        stations, constituencies, boundary_files
    )
    denormalized = views.denormalize(
        read_table(spark, data_dir, "readings"), stations, primary_constituencies
    )
    return write_parquet(
        denormalized, output or new_scratch_path(spark, "wide_readings")
    )


def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid value per site and measure, with its staleness."""
    return views.last_known_values(read_table(spark, data_dir, "readings"))


def sample_by_intervals(
    spark: SparkSession, data_dir: str, sizes: str = ",".join(periods.DASHBOARD_BUCKETS)
) -> DataFrame:
    """Compute mean nitrogen oxides per site and time bucket, for each of the comma-separated bucket ``sizes``."""
    return periods.sample_by(read_table(spark, data_dir, "readings"), sizes.split(","))


def yearly_peaks_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's yearly maximum, with its site and timestamp."""
    return periods.yearly_peaks(*read_tables(spark, data_dir, "readings", "stations"))


def worst_sites_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest mean NO2 in each year."""
    return periods.worst_sites_by_year(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's monthly NO2 mean with the same month a year earlier."""
    return periods.year_over_year_change(read_table(spark, data_dir, "readings"))


def annual_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact yearly medians and upper percentiles of NO2, PM10 and PM2.5 per site."""
    return periods.annual_percentiles(read_table(spark, data_dir, "readings"))


def downsample_for_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each site's NO2 series to at most four points a week, preserving the extremes."""
    return periods.downsample_for_charts(read_table(spark, data_dir, "readings"))


def daily_cycle_profile(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Compute each site's mean pollution by local hour of day, separately for weekdays and weekends."""
    return periods.daily_cycle_profile(read_table(spark, data_dir, "readings"), zone)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 8-hour ozone and 24-hour PM2.5 means per site and hour."""
    return hourly.rolling_means(read_table(spark, data_dir, "readings"))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's hourly NO2 series with gaps of up to three hours interpolated."""
    return hourly.fill_short_gaps(read_table(spark, data_dir, "readings"))


def pollution_episodes(
    spark: SparkSession, data_dir: str, threshold: float = 100.0
) -> DataFrame:
    """Find each site's episodes of consecutive hours with NO2 above ``threshold``."""
    return hourly.pollution_episodes(
        read_table(spark, data_dir, "readings"), threshold=threshold
    )


def limit_exceedances(
    spark: SparkSession,
    data_dir: str,
    no2_limit: float = 200.0,
    pm10_limit: float = 50.0,
) -> DataFrame:
    """Build the yearly compliance report per site."""
    return hourly.limit_exceedances(
        read_table(spark, data_dir, "readings"), no2_limit, pm10_limit
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a site reported no readings."""
    return hourly.reporting_gaps(read_table(spark, data_dir, "readings"))


def monthly_data_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month's hours that a site covered, to identify means based on sparse data."""
    return hourly.monthly_data_capture(read_table(spark, data_dir, "readings"))


def station_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the station change log to validity periods."""
    return history.build_validity_periods(
        read_table(spark, data_dir, "station_versions")
    )


def asof_join_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the station version valid at its timestamp."""
    return history.with_station_asof(
        *read_tables(spark, data_dir, "readings", "station_versions")
    )


def asof_constituency_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly means per constituency, using the membership and name as of each reading."""
    tables = read_tables(
        spark, data_dir, "readings", "station_versions", "constituency_versions"
    )
    return history.constituency_means_asof(*tables)


def stations_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each station to its containing areas in all boundary editions, whether known constituencies or not."""
    return areas.stations_in_areas(
        *read_tables(spark, data_dir, "stations", "boundary_files")
    )


def area_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution per area for every boundary edition."""
    return areas.area_means(
        *read_tables(spark, data_dir, "readings", "stations", "boundary_files")
    )


def area_means_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean NO2 per area, using the sensor location and boundaries as of each reading."""
    return areas.area_means_over_time(
        *read_tables(spark, data_dir, "readings", "station_versions", "boundary_files")
    )


def constituency_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up NO2 by constituency, year and month, with subtotals and network totals."""
    primary_constituencies = assign_primary_constituencies(
        *NetworkFiles.in_data_folder(data_dir).read(spark)
    )
    return areas.constituency_time_rollup(
        read_table(spark, data_dir, "readings"), primary_constituencies
    )


def nearest_stations(
    spark: SparkSession, data_dir: str, count: int = 3, radius_km: float = 10.0
) -> DataFrame:
    """Find each station's nearest neighbours, for use as cross-checks or fallbacks."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, "stations"), "site_id", count, radius_km
    )


def station_clusters_by_distance(
    spark: SparkSession, data_dir: str, radius_km: float = 2.0
) -> DataFrame:
    """Cluster nearby stations into connected components, such as local networks and road corridors."""
    return cluster_by_distance(
        read_table(spark, data_dir, "stations"), "site_id", radius_km
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate nearby stations' NO2 series to detect redundant or faulty sensors."""
    return neighbourhood.neighbour_correlation(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def pollution_grid(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Interpolate a year's mean NO2 from nearby stations onto a regular map grid."""
    return neighbourhood.pollution_grid(
        *read_tables(spark, data_dir, "readings", "stations"), year=year
    )


def site_no2_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's long-term NO2 trend."""
    return trends.site_trends(read_table(spark, data_dir, "readings"))


def network_trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network-wide monthly NO2 level, adjusted for sites joining and leaving."""
    return trends.network_trend_index(read_table(spark, data_dir, "readings"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all pollutants and weather measures."""
    return statistics.measure_correlations(read_table(spark, data_dir, "readings"))


def clipped_site_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's background NOx, with outliers removed by sigma clipping."""
    return statistics.clipped_baselines(read_table(spark, data_dir, "readings"))
