"""Plans for reporting congestion by location and time."""

from pyspark.sql import DataFrame, SparkSession

from tailback.analytics import corridors, locations, network, relations, sketches
from tailback.plans.workspace import Workspace
from tailback.sources.dataset import Dataset


def corridor_box_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flagged duplicates that match each corridor's direction and bounding box."""
    dataset = Dataset(spark, data_dir)
    return corridors.corridor_box_duplicates(
        dataset.occurrence_labels, dataset.corridors
    )


def corridor_hour_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly counts and impact for all corridors and return the stored table."""
    table = Workspace(spark, data_dir).table("corridor_summaries")
    table.refresh(
        corridors.corridor_hour_summaries(_load_corridor_traffic(spark, data_dir))
    )
    return table.read()


def go_live_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each corridor's congestion in the eight weeks before and after its lane opened."""
    corridors_df = Dataset(spark, data_dir).corridors
    return corridors.go_live_before_after(
        _load_corridor_traffic(spark, data_dir), corridors_df
    )


def rolling_corridor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each corridor's daily impact with 7- and 28-day rolling averages."""
    return corridors.rolling_corridor_impact(_load_corridor_traffic(spark, data_dir))


def corridor_congested_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily congested time per corridor, counting overlapping intervals once."""
    return corridors.corridor_congested_time(_load_corridor_traffic(spark, data_dir))


def lane_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours of a working day in which each corridor is regularly congested."""
    occurrences_df = Dataset(spark, data_dir).occurrences
    return corridors.lane_opening_hours(
        _load_corridor_traffic(spark, data_dir), occurrences_df
    )


def query_daily_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date-by-hour count and impact matrices from a single stored query."""
    return network.daily_matrix(Dataset(spark, data_dir).wide_facts)


def calendar_hour_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute impact to the calendar hours in which it occurred."""
    return network.calendar_hour_impact(Dataset(spark, data_dir).wide_facts)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical congestion by direction, day of week and hour."""
    return network.weekday_hour_profile(Dataset(spark, data_dir).wide_facts)


def impact_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard subtotals for all grouping sets of month, direction and start hour."""
    return network.impact_subtotals(Dataset(spark, data_dir).wide_facts)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum number of concurrent bottlenecks per day."""
    return network.peak_concurrency(Dataset(spark, data_dir).wide_facts)


def top_bottlenecks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten worst locations with their previous month's rank."""
    return locations.top_bottlenecks_by_month(Dataset(spark, data_dir).wide_facts)


def peak_period_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's three-hour peak period on working days."""
    return locations.peak_period_by_location(Dataset(spark, data_dir).wide_facts)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 50th, 80th and 95th percentiles of duration and length per location."""
    return locations.duration_percentiles(Dataset(spark, data_dir).wide_facts)


def impact_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by impact and compute their cumulative share of the total."""
    return locations.impact_concentration(Dataset(spark, data_dir).wide_facts)


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a location's congestion was far above its baseline."""
    return locations.unusual_days(Dataset(spark, data_dir).wide_facts)


def recurring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive working days with congestion at the same location."""
    return locations.recurring_streaks(Dataset(spark, data_dir).wide_facts)


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with frequent bottlenecks into zones."""
    return locations.hotspot_zones(Dataset(spark, data_dir).wide_facts)


def spillback_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace queues that formed upstream of other queues back to their root bottleneck."""
    return relations.trace_spillback_chains(Dataset(spark, data_dir).occurrences)


def approx_distinct_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct ids and segments per day, month and year."""
    workspace = Workspace(spark, data_dir)
    sketch_table = workspace.table("daily_sketches")
    sketch_table.refresh(sketches.build_daily_sketches(workspace.data.occurrences))
    return sketches.estimate_distinct_by_period(sketch_table.read())


def approx_impact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate impact quantiles for each hour of the day."""
    return sketches.impact_quantiles(Dataset(spark, data_dir).wide_facts)


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intersections most often at the head of a queue, with approximate counts."""
    return sketches.find_frequent_locations(Dataset(spark, data_dir).occurrences)


def _load_corridor_traffic(
    spark: SparkSession, data_dir: str
) -> corridors.CorridorTraffic:
    dataset = Dataset(spark, data_dir)
    return corridors.CorridorTraffic.of(
        dataset.occurrences,
        dataset.occurrence_labels,
        dataset.segment_map,
        dataset.corridors,
    )
