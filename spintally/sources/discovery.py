"""Profile the landing folder: infer its schema and find the dates that have data."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    get,
    lead,
    lit,
    make_date,
    posexplode,
    sequence,
    transform,
    when,
)

from spintally.folders import Folder
from spintally.functions.csv_fields import (
    parse_integer,
    parse_number,
    parse_time,
    split_fields,
    unquote,
)
from spintally.sources.landing import (
    DATE_COLUMNS,
    PLAY_FILE_GLOB,
    CsvFiles,
    list_date_folders,
    folder_date,
    scan_lines,
)


def infer_columns(csv: CsvFiles) -> DataFrame:
    """Return one row per header name with the narrowest type that fits all of its values, without sampling.

    Names are case-sensitive. If a name is duplicated within a header, only its first occurrence is used.
    """

    def keep_first_occurrence(name: Column, index: Column) -> Column:
        return when((name != "") & (array_position("names", name) == index + 1), name)

    names = transform("names", keep_first_occurrence)
    headers_df = csv.files.select(
        explode(names).alias("column_name"), lit(None).cast("string").alias("text")
    )
    values_df = (
        csv.records(names.alias("names"))
        .select(
            "names", posexplode(split_fields(col("line"))).alias("position", "field")
        )
        .select(
            get("names", col("position")).alias("column_name"),
            unquote(col("field")).alias("text"),
        )
        .filter(col("text") != "")
    )
    text = col("text")
    counts_df = (
        values_df.unionByName(headers_df)
        .filter(col("column_name").isNotNull())
        .groupBy("column_name")
        .agg(
            count_if(text.isNull()).alias("file_count"),
            count(text).alias("value_count"),
            count(parse_integer(text)).alias("integer_values"),
            count(parse_number(text)).alias("number_values"),
            count(parse_time(text)).alias("timestamp_values"),
        )
    )
    value_count = col("value_count")
    inferred_type = (
        when(value_count == 0, "string")
        .when(col("integer_values") == value_count, "bigint")
        .when(col("number_values") == value_count, "double")
        .when(col("timestamp_values") == value_count, "timestamp")
        .otherwise("string")
    )
    count_columns = ["file_count", "value_count", "integer_values", "timestamp_values"]
    return counts_df.select(
        "column_name", inferred_type.alias("inferred_type"), *count_columns
    )


def build_landing_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per date from the first landed file to the last, flagging whether any records arrived.

    A date with no folder, or with only zero-byte and header-only files, has no data. A missing root yields no rows.
    """
    landing = Folder(spark, root)
    folders = [
        folder for folder in list_date_folders(spark, root) if folder_date(folder)
    ]
    listing = {
        "folder_date": pa.array(map(folder_date, folders), pa.date32()),
        "files": pa.array(
            [landing.count(f"{folder}/{PLAY_FILE_GLOB}") for folder in folders],
            pa.int64(),
        ),
    }
    listing_df = spark.createDataFrame(pa.table(listing)).filter(col("files") > 0)
    date_col = make_date(*DATE_COLUMNS).alias("folder_date")
    nonempty_files_df = CsvFiles.of(scan_lines(spark, root, folders)).files.select(
        date_col, "record_count"
    )

    count_exprs = {
        "file_count": F.sum("files"),
        "zero_byte_files": F.sum("files") - count("record_count"),
        "record_count": coalesce(F.sum("record_count"), lit(0)),
    }
    by_date = listing_df.unionByName(
        nonempty_files_df, allowMissingColumns=True
    ).groupBy("folder_date")
    daily_df = by_date.agg(*(expr.alias(name) for name, expr in count_exprs.items()))

    # Only one row per date remains, so the unpartitioned window is bounded by the number of dates.
    date_window = Window.orderBy("folder_date")
    has_data = col("record_count") > 0
    later_dates_with_data = count_if(has_data).over(
        date_window.rowsBetween(1, Window.unboundedFollowing)
    )
    fill_end_date = coalesce(
        date_sub(lead("folder_date").over(date_window), 1), "folder_date"
    )
    is_folder_date = col("day") == col("folder_date")
    return (
        daily_df.withColumns(
            {
                "until": fill_end_date,
                "is_latest": has_data & (later_dates_with_data == 0),
            }
        )
        .withColumn("day", explode(sequence("folder_date", "until")))
        .select(
            col("day").alias("folder_date"),
            *(
                when(is_folder_date, col(name)).otherwise(0).alias(name)
                for name in count_exprs
            ),
            (is_folder_date & has_data).alias("has_data"),
            (is_folder_date & col("is_latest")).alias("is_latest"),
        )
    )
