"""Client, carrier and account reports built from the daily fact table.

All window functions here run on data already aggregated by day. This limits skew: even the largest
client's window partition has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import pooled_rate, ratio, total, totals
from ringtally.functions.periods import month_start
from ringtally.operators.ranking import rank_with_cumulative_share
from ringtally.sources.folders import materialize
from ringtally.sources.schemas import CLIENT_GROUP

# Exactly 52 weeks, so the prior-year week also starts on a Monday.
PRIOR_YEAR_OFFSET_DAYS = 364


def _normalized_client() -> Column:
    return F.lower("ent_client").alias("client")


def client_monthly_scorecard(fact: DataFrame) -> DataFrame:
    """Return monthly volume, service level, answer speed, handle time and abandonment by client."""
    return fact.groupBy(month_start(), _normalized_client()).agg(
        *totals("offered", "handled"),
        F.max("maxocwtime").alias("longest_wait"),
        pooled_rate("acceptable", "offered").alias("service_level"),
        pooled_rate("answerspeed", "handled").alias("answer_seconds"),
        pooled_rate("aht_numerator", "aht_denominator").alias("handle_seconds"),
        pooled_rate("abncalls", "offered_abr_denominator").alias("abandon_rate"),
    )


def service_breach_streaks(
    fact: DataFrame, target_percent: int = 80, min_days: int = 3
) -> DataFrame:
    """Find each client's streaks of consecutive reported days below the service-level target.

    Days with no offered calls neither break nor extend a streak.
    """
    meets_target = F.col("acceptable") * 100 >= F.col("offered") * target_percent
    streak_id = F.count_if(meets_target).over(
        Window.partitionBy("client").orderBy("row_date")
    )
    return (
        fact.dropna(subset=["ent_client", "acceptable"])
        .groupBy(_normalized_client(), "row_date")
        .agg(*totals("acceptable", "offered"))
        .filter(F.col("offered") > 0)
        .withColumn("streak", streak_id)
        .filter(~meets_target)
        .groupBy("client", "streak")
        .agg(
            F.min("row_date").alias("first_day"),
            F.max("row_date").alias("last_day"),
            F.count("*").alias("breach_days"),
            *totals("offered"),
            pooled_rate("acceptable", "offered").alias("service_level"),
        )
        .filter(F.col("breach_days") >= min_days)
        .drop("streak")
    )


def client_period_to_date(fact: DataFrame) -> DataFrame:
    """Return month-, quarter- and year-to-date offered calls and abandonment rate by client."""
    running_totals = fact.groupBy(_normalized_client(), "row_date").agg(
        *totals("offered", "abncalls", "offered_abr_denominator")
    )
    # The periods are nested, so all three windows reuse the shuffle on client and year.
    partition_keys = ["client"]
    for prefix, period in {"ytd": "year", "qtd": "quarter", "mtd": "month"}.items():
        partition_keys.append(period)
        period_window = Window.partitionBy(*partition_keys).orderBy("row_date")
        running_totals = running_totals.withColumn(
            period, F.trunc("row_date", period)
        ).withColumns(
            {
                f"{prefix}_offered": F.sum("offered").over(period_window),
                f"{prefix}_abandon_rate": ratio(
                    F.sum("abncalls").over(period_window),
                    F.sum("offered_abr_denominator").over(period_window),
                ),
            }
        )
    metric_columns = [
        f"{p}_{name}"
        for name in ("offered", "abandon_rate")
        for p in ("mtd", "qtd", "ytd")
    ]
    return running_totals.select("client", "row_date", *metric_columns)


def account_concentration(fact: DataFrame) -> DataFrame:
    """Rank client groups by total agent time and compute their cumulative shares."""
    group_totals = (
        fact.groupBy(*CLIENT_GROUP)
        .agg(total("aht_numerator").alias("work_seconds"))
        .filter(F.col("work_seconds") > 0)
    )
    sort_order = [F.desc("work_seconds"), *CLIENT_GROUP]
    return rank_with_cumulative_share(group_totals, sort_order, "work_seconds")


def year_over_year(fact: DataFrame) -> DataFrame:
    """Compare weekly calls by carrier with the prior year, keeping weeks missing on one side."""
    offset_days = F.col("shift")
    offered = F.col("offered")
    by_week = fact.groupBy("orx_cagcarrier", F.trunc("row_date", "week").alias("week"))
    weekly = materialize(by_week.agg(*totals("offered")))
    return (
        weekly.withColumn("shift", F.explode(F.lit([0, PRIOR_YEAR_OFFSET_DAYS])))
        .groupBy("orx_cagcarrier", F.date_add("week", offset_days).alias("week"))
        .agg(
            total(F.when(offset_days == 0, offered)).alias("offered"),
            total(F.when(offset_days > 0, offered)).alias("prior_offered"),
        )
        .filter(F.col("week") <= weekly.agg(F.max("week")).scalar())
        .withColumn("ratio", ratio("offered", "prior_offered"))
    )
