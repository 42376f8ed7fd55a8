"""Landed statement files as a file stream into the yearly history.

The stream replaces "load the landed files, then empty the folder": the
checkpoint remembers which files were processed, so nothing is deleted and a
restart neither loses nor doubles a file. There is no watermark because a backfill
can land years late; every micro-batch is merged into the yearly store with the
same idempotent merge as the batch load, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundspark.sources.history import merge_into_yearly_store, write_rejects
from fundspark.sources.statements import (FILE_SCHEMA, MIN_FILE_BYTES, raw_from_file_frame,
                                          statement_clean)


def landed_stream(spark: SparkSession, landing: str, glob: str = "ffmm*.txt",
                  encoding: str = "UTF-8", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw statement lines of the usable files landing in ``landing``.

    The header of each file is checked as in the batch scan: swapped or renamed columns fail
    the run, and the file loads on the next run after it is corrected. The name screen is the
    glob (case-sensitive); the size screen drops stubs under
    1,000 bytes using the file size Spark reports for each file.
    """
    reader = (spark.readStream.schema(FILE_SCHEMA)
              .option("sep", ";").option("header", True).option("encoding", encoding)
              .option("enforceSchema", False).option("mode", "FAILFAST")
              .option("pathGlobFilter", glob).option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.csv(landing)
    sized = src.withColumn("_file_size", F.col("_metadata.file_size"))
    usable = sized.where(F.col("_file_size") >= MIN_FILE_BYTES).drop("_file_size")
    return raw_from_file_frame(usable)


def stream_ingest(spark: SparkSession, landing: str, store: str, reject_store: str,
                  checkpoint: str, glob: str = "ffmm*.txt",
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest; it processes every file available now and then stops.

    Run it again (with the same checkpoint) whenever new files land.
    """
    lines = landed_stream(spark, landing, glob, max_files_per_trigger=max_files_per_trigger)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_yearly_store(batch.sparkSession, statement_clean(batch), store)
        write_rejects(batch, reject_store)

    return (lines.writeStream.foreachBatch(load_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
