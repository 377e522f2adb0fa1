"""Sorted single-file CSV exports for small report tables with one row per calendar period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from cohortline.storage import files


def write_sorted_csv(report_df: DataFrame, path: str, sort_col: str) -> None:
    """Write `report_df` as a single CSV file with a header, sorted ascending by `sort_col`.

    Any existing file at `path` stays intact until the new one is fully written.
    """
    spark = report_df.sparkSession
    sorted_df = report_df.coalesce(1).sortWithinPartitions(sort_col)
    with files.draft_folder(spark, path.rpartition("/")[0]) as staging_dir:
        csv_dir = f"{staging_dir}/lines"
        sorted_df.write.csv(csv_dir, header=True, escape='"', compression="none")
        (part_file,) = (
            name for name in files.list_folder(spark, csv_dir) if name.endswith(".csv")
        )
        files.publish(spark, f"{csv_dir}/{part_file}", path)


def read_numbered_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export, adding a 1-based `line_no` to each data row."""
    # Multiline mode never splits the file, so row IDs are consecutive from 0 in line order.
    export_df = spark.read.schema(schema).csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
    return export_df.select((monotonically_increasing_id() + 1).alias("line_no"), "*")
