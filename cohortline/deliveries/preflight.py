"""Check that deliveries are complete before downstream processing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    sort_array,
    split,
    struct,
    when,
)

from cohortline.functions.measures import count_total
from cohortline.functions.text import null_if_empty
from cohortline.sources.schemas import SOURCES


def check_deliveries(landing: DataFrame) -> DataFrame:
    """Return a status per delivery date and required file, and whether the whole delivery passes.

    Reads only the headers, not the line contents.
    """
    required_files = array(
        *(
            struct(lit(s.file_name).alias("required"), lit(s.columns).alias("needs"))
            for s in SOURCES
        )
    )
    headers = landing.groupBy("delivery_date", "file_name", "header_line").count()
    file_matches = col("file_name") == col("required")
    missing = array_except("needs", split(coalesce("header_line", lit("")), ","))
    all_missing = array_distinct(flatten(collect_set(when(file_matches, missing))))
    per_file = (
        headers.select("*", inline(required_files))
        .groupBy("delivery_date", "required")
        .agg(
            count_total(when(file_matches, col("count"))).alias("line_count"),
            null_if_empty(array_join(sort_array(all_missing), ",")).alias(
                "missing_columns"
            ),
        )
        .withColumnRenamed("required", "file_name")
    )
    status = (
        when(col("line_count") == 0, "missing")
        .when(col("missing_columns").isNotNull(), "bad_header")
        .otherwise("ok")
    )
    all_ok = bool_and(col("status") == "ok").over(Window.partitionBy("delivery_date"))
    return per_file.withColumn("status", status).withColumn("delivery_ok", all_ok)
