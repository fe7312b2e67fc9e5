"""Entry points for running the reports against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ringtally.config import REPORTING_WINDOW
from ringtally.dates import DateWindow
from ringtally.operators.fact import build_daily_fact
from ringtally.reports import clients, estimates, hot_spots, service, staffing, volumes
from ringtally.sources.folders import new_work_folder, write_new
from ringtally.sources.scans import Tables


def daily_lob_volumes(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Compute daily offered, handled and abandoned calls by line of business from the sources."""
    tables = Tables(spark, data_dir)
    return volumes.daily_lob_volumes(
        build_daily_fact(tables.intervals, tables.attributes, window)
    )


def hierarchy_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly call subtotals at every level of the queue hierarchy."""
    tables = Tables(spark, data_dir)
    return volumes.hierarchy_subtotals(tables.intervals, tables.attributes)


def caller_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, service level and client counts for every combination of caller segments."""
    return volumes.caller_segment_cube(Tables(spark, data_dir).stored_fact)


def client_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume and service metrics by client."""
    return clients.client_monthly_scorecard(Tables(spark, data_dir).stored_fact)


def service_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's streaks of three or more reported days below an 80% service level."""
    return clients.service_breach_streaks(Tables(spark, data_dir).stored_fact)


def client_period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-, quarter- and year-to-date offered calls and abandonment rate by client."""
    return clients.client_period_to_date(Tables(spark, data_dir).stored_fact)


def account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carrier, account and group combinations by total agent time."""
    return clients.account_concentration(Tables(spark, data_dir).stored_fact)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly calls by carrier with the same week of the prior year."""
    return clients.year_over_year(Tables(spark, data_dir).stored_fact)


def rolling_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue's 30-second service level over the trailing 7 and 28 days."""
    return service.rolling_service_level(Tables(spark, data_dir).stored_fact)


def worst_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five queues with the highest abandonment rate per month and line of business."""
    return service.worst_queues(Tables(spark, data_dir).stored_fact)


def transfer_and_hold_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfer, handoff, hold and wait rates by call reason."""
    return service.transfer_and_hold_rates(Tables(spark, data_dir).stored_fact)


def handle_time_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose changes in handle time into within-queue rate effects and call mix effects."""
    return service.handle_time_mix_shift(Tables(spark, data_dir).stored_fact)


def answer_percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer bands containing the p50, p80 and p95 wait times, by month and queue."""
    return service.answer_percentile_bands(Tables(spark, data_dir).intervals)


def abandon_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of up to three call attributes with unusually high abandonment rates."""
    return hot_spots.abandon_hot_spots(Tables(spark, data_dir).intervals)


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue's call arrival pattern by weekday and half hour."""
    return staffing.intraday_profile(Tables(spark, data_dir).intervals)


def busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute period for each queue and day."""
    return staffing.busy_hour(Tables(spark, data_dir).intervals)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each queue's daily volume relative to its weekday baseline."""
    return staffing.volume_anomalies(Tables(spark, data_dir).intervals)


def smoothed_weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed call volume baseline by queue and weekday."""
    return staffing.smoothed_weekday_volume(Tables(spark, data_dir).intervals)


def required_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agents needed per queue and half hour to answer 80% of calls within 20 seconds."""
    return staffing.required_agents(Tables(spark, data_dir).intervals)


def approx_calling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client groups per queue, monthly and overall, from stored sketches."""
    sketches = estimates.calling_group_sketches(Tables(spark, data_dir).intervals)
    stored_sketches = write_new(
        sketches, new_work_folder(spark, "calling-group-sketches")
    )
    return estimates.estimate_calling_groups(stored_sketches)


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the maximum wait per interval, by queue and year."""
    return estimates.approx_wait_quantiles(Tables(spark, data_dir).intervals)


def approx_busiest_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dialled numbers that account for at least 0.2% of all calls."""
    return estimates.busiest_numbers(Tables(spark, data_dir).intervals)
