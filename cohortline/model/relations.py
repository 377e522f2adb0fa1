"""The model's relations, built from a set of inputs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortline.domain import UNPAID_CHANNELS
from cohortline.model import cohorts, tables
from cohortline.sources.inputs import Inputs, read_inputs


class Model:
    """The model's relations as lazy DataFrames. Nothing runs until one of them is used."""

    def __init__(
        self, inputs: Inputs, unpaid_channels: Sequence[str] = UNPAID_CHANNELS
    ) -> None:
        self.inputs = inputs
        self.unpaid_channels = unpaid_channels

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Model":
        """Create a model from the Parquet inputs in `data_dir`."""
        return cls(read_inputs(spark, data_dir))

    @cached_property
    def dim_users(self) -> DataFrame:
        return tables.dim_users(self.inputs.users, self.unpaid_channels)

    @cached_property
    def fct_listing_ltv(self) -> DataFrame:
        return tables.fct_listing_ltv(self.inputs.listings, self.inputs.predictions)

    @cached_property
    def fct_ad_spend_daily(self) -> DataFrame:
        return tables.fct_ad_spend_daily(self.inputs.ad_spend)

    @property
    def base_tables(self) -> dict[str, DataFrame]:
        """The user dimension and the two fact tables, keyed by table name."""
        return {
            "dim_users": self.dim_users,
            "fct_listing_ltv": self.fct_listing_ltv,
            "fct_ad_spend_daily": self.fct_ad_spend_daily,
        }

    def listing_origins(self, *columns: str) -> DataFrame:
        """Return every listing with its original host and any additional `columns`."""
        return tables.listing_origins(self.inputs.listings, "host_user_id", *columns)

    def listing_values(self, *columns: str) -> DataFrame:
        """Return the `listing_origins` rows that have a prediction, with their `total_ltv`."""
        return cohorts.listing_values(
            self.listing_origins(*columns), self.inputs.predictions
        )

    @cached_property
    def host_values(self) -> DataFrame:
        """Listing count and LTV per host, including hosts missing from `dim_users`."""
        return cohorts.host_values(self.listing_values())

    @cached_property
    def signups(self) -> DataFrame:
        """User count per signup date and channel."""
        return cohorts.signup_cells(self.dim_users)

    @cached_property
    def value_cells(self) -> DataFrame:
        """Users, hosts, listings and LTV per signup date and channel."""
        return cohorts.signup_cells(self.dim_users, self.host_values)

    @cached_property
    def cells(self) -> DataFrame:
        """`value_cells` with attributed spend."""
        return cohorts.attribute_spend(self.value_cells, self.fct_ad_spend_daily)

    @cached_property
    def cost_cells(self) -> DataFrame:
        """`signups` with attributed spend, computed without reading listings."""
        return cohorts.attribute_spend(self.signups, self.fct_ad_spend_daily)

    def cohorts(self, grain: str) -> DataFrame:
        """Return the LTV-to-CAC table at `grain`: daily, weekly, monthly or yearly."""
        return cohorts.build_cohort_table(self.cells, grain)
