"""Light cleaning of typed input rows. Staging does not drop rows or copy data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cohortline.domain import PAID_CHANNELS, UNPAID_CHANNELS
from cohortline.functions.text import null_if_empty, trim_spaces
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import (
    AD_SPEND,
    LISTINGS,
    PREDICTIONS,
    RESERVATIONS,
    SOURCES,
    USERS,
    Source,
)

STAGING_VIEWS = {
    USERS: "stg_users",
    LISTINGS: "stg_listings",
    PREDICTIONS: "stg_predictions",
    AD_SPEND: "stg_ad_spend",
    RESERVATIONS: "stg_reservations",
}


def stage_source(source: Source, df: DataFrame) -> DataFrame:
    """Apply the staging transformations for `source` to `df`.

    For users, the channel is trimmed and set to null if empty. For ad spend, the free-text campaign
    name is dropped and the channel is deliberately left as is. Other sources pass through
    unchanged.
    """
    if source is USERS:
        return df.withColumn(
            "acquisition_channel", _normalize_channel(col("acquisition_channel"))
        )
    if source is AD_SPEND:
        return df.drop("campaign_name")
    return df


def register_staging_views(inputs: Inputs, sources: Sequence[Source] = SOURCES) -> None:
    """Register the staged inputs as temporary views for `spark.sql`."""
    for source in sources:
        stage_source(source, inputs[source]).createOrReplaceTempView(
            STAGING_VIEWS[source]
        )


def _normalize_channel(channel: Column) -> Column:
    # Skip the regex for known channel values, which cover nearly all rows.
    is_known = channel.isin(*PAID_CHANNELS, *UNPAID_CHANNELS)
    return when(is_known, channel).otherwise(null_if_empty(trim_spaces(channel)))
