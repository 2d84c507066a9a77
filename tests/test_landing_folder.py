"""Reading landed CSV files from a landing folder, in batch and as a stream, gives the
same records as the table of landed files (Spark's file sources skip zero-byte files,
which hold no record anyway)."""

import os

from pyspark.sql import functions as F

from fundscope.sources.feeds import landed_files_from_dir, scan_feed_files
from fundscope.sources.tables import read_table
from fundscope.streaming.ingest import landing_folder_stream
from tests.conftest import tables


def write_landing(spark, folder, target):
    files = read_table(spark, folder, "feed_files").collect()
    for f in files:
        path = os.path.join(target, f.file_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(f.content)
    return files


def _records(df):
    rel = F.regexp_extract("file_path", r"(landing/.*)$", 1)
    return {tuple(r) for r in df.withColumn("file_path", rel).drop("feed_columns").collect()}


def test_landing_folder_batch_and_stream(spark, scratch):
    folder = tables("sf0.001")
    registry = read_table(spark, folder, "fund_registry")
    write_landing(spark, folder, scratch)
    landing = os.path.join(scratch, "landing")
    expected = _records(scan_feed_files(read_table(spark, folder, "feed_files"), registry))

    batch = landed_files_from_dir(spark, landing)
    assert _records(scan_feed_files(batch, registry)) == expected

    query = (
        landing_folder_stream(spark, landing)
        .writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/chk")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    streamed = spark.read.parquet(f"{scratch}/out")
    # Spark's file sources skip zero-byte files, so only non-empty files arrive.
    assert streamed.count() == read_table(spark, folder, "feed_files").filter("length(content) > 0").count()
    assert _records(scan_feed_files(streamed, registry)) == expected
