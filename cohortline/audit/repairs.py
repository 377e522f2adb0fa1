"""Measure how data quality issues affect the reports. Published tables never use these repairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence

from cohortline.functions.measures import money_total
from cohortline.functions.text import normalize_name
from cohortline.model.cohorts import roll_up
from cohortline.model.tables import SIGNUP_COLUMNS, is_signup_row
from cohortline.operators.picks import first_per_key, ascending_nulls_last
from cohortline.operators.rows import union_by_name
from cohortline.operators.series import cumulative_window
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import AD_SPEND, USERS, Source
from cohortline.storage.warehouse import materialize


def repair_inputs(inputs: Inputs) -> Inputs:
    """Repair the data quality issues in `inputs` that have an unambiguous fix.

    Normalizes whitespace and case in channel names, deduplicates spend rows, and falls back to
    the earliest snapshot for users without a signup row.
    """

    def repair_source(source: Source) -> DataFrame:
        df = inputs[source]
        if source is AD_SPEND:
            return df.withColumn("channel", normalize_name("channel")).distinct()
        if source is USERS:
            return _deduplicate_signup_rows(df)
        return df

    return Inputs(repair_source)


def signup_outages(signups: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Find periods of consecutive days with no signups, and the resulting unattributed spend.

    In a busy marketplace these indicate tracking gaps. Covers every day from the first to the
    last with a signup or spend row. Gaps are detected after aggregating to one row per day.
    """
    metric_dfs = [
        signups.select(col("join_date").alias("date"), "user_count"),
        ad_spend.select("date", "spend_amount"),
    ]
    totals = materialize(
        roll_up(union_by_name(metric_dfs).dropna(subset="date"), "date")
    )
    spine = totals.agg(sequence(F.min("date"), F.max("date")).alias("days"))
    daily = roll_up(
        union_by_name([totals, spine.select(explode("days").alias("date"))]), "date"
    )
    cumulative_signups = F.sum("user_count").over(cumulative_window("date"))
    return (
        daily.withColumn("run", cumulative_signups)
        .filter(col("user_count") == 0)
        .groupBy("run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            count("*").alias("day_count"),
            money_total("spend_amount").alias("stranded_spend"),
        )
        .drop("run")
    )


def _deduplicate_signup_rows(user_snapshots: DataFrame) -> DataFrame:
    channel = "acquisition_channel"
    df = user_snapshots.dropna(subset="join_date").withColumn(
        channel, normalize_name(channel)
    )
    signup_rows_first = is_signup_row().eqNullSafe(True).desc()
    order = [
        signup_rows_first,
        *ascending_nulls_last(["snapshot_date", *SIGNUP_COLUMNS]),
    ]
    return first_per_key(df, ["user_id"], order).withColumn(
        "snapshot_date", col("join_date")
    )
