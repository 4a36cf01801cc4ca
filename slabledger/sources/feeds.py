"""Batch and streaming readers for landed inputs, always using their declared schemas.

Files are read as JSON Lines unless they end in .parquet or .csv.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from slabledger import schemas
from slabledger.sources import files
from slabledger.sources.flat_files import CSV_OPTIONS

_CORRUPT_RECORD_COLUMN = "_damaged_line"


@dataclass(frozen=True)
class Feed:
    """Definition of a landed input.

    If the feed has a `payload` column, a corrupt JSON record does not fail the job: it becomes a
    row with a null `record_id` and the raw line as its payload, and is quarantined downstream.
    Other feeds are hand-edited inputs that control the jobs, so they fail fast on corrupt records.
    """

    name: str
    schema: StructType
    record_id: str | None = None
    payload: str | None = None

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read all files at `location` as a batch."""
        return self._load(spark.read, _detect_format(spark, location), location)

    def read_files(
        self, spark: SparkSession, location: str, paths: Sequence[str]
    ) -> DataFrame:
        """Read only `paths`, a subset of `list_landed_files`, without opening any other file."""
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        reader = spark.read
        if files.is_folder(spark, location):
            reader = reader.option("basePath", location)
        return self._load(reader, _detect_format(spark, location), escaped_paths)

    def stream(
        self, spark: SparkSession, location: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream files as they arrive at `location`, at most `files_per_batch` per micro-batch."""
        # Never drop late files. By default, Spark skips files over a week older than the newest.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._load(reader, _detect_format(spark, location), location)

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        file_format: str,
        location: str | list[str],
    ) -> DataFrame:
        reader = reader.format(file_format).schema(self.schema)
        if file_format == "json" and self.payload:
            raw_df = (
                reader.schema(
                    schemas.columns(
                        self.schema, **{_CORRUPT_RECORD_COLUMN: schemas.TEXT}
                    )
                )
                .option("columnNameOfCorruptRecord", _CORRUPT_RECORD_COLUMN)
                .load(location)
            )
            column_overrides = {
                self.record_id: when(
                    col(_CORRUPT_RECORD_COLUMN).isNull(), col(self.record_id)
                ),
                self.payload: coalesce(_CORRUPT_RECORD_COLUMN, self.payload),
            }
            return raw_df.withColumns(column_overrides).select(*self.schema.names)
        if file_format == "csv":
            reader = reader.options(**CSV_OPTIONS, enforceSchema=False)
        return (
            reader.option("mode", "FAILFAST").load(location).select(*self.schema.names)
        )


def list_landed_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the `path` and `length` of each file at `location` without reading its contents."""
    return spark.read.format("binaryFile").load(location).select("path", "length")


def _detect_format(spark: SparkSession, location: str) -> str:
    has_known_extension = location.endswith((".parquet", ".csv"))
    file_name = (
        location if has_known_extension else files.find_data_file(spark, location) or ""
    )
    return next(
        (fmt for fmt in ("parquet", "csv") if fmt in file_name.split(".")[-2:]), "json"
    )


SEARCH_LIST = Feed("search_list", schemas.SEARCH_LIST)
QUERY_SHEETS = Feed("query_sheets", schemas.QUERY_SHEETS)
SEARCH_PAGES = Feed("search_pages", schemas.SEARCH_PAGES, "fetch_id", "body")
DAILY_PAGES = Feed("daily_pages", schemas.DAILY_PAGES, "fetch_id", "body")
FETCHED_HITS = Feed("fetched_hits", schemas.FETCHED_HITS, "hit_id", "hit")
WRITTEN_DATES = Feed("written_dates", schemas.WRITTEN_DATES, "text_id", "date_text")
POPULATION_RESPONSES = Feed(
    "population_responses", schemas.POPULATION_RESPONSES, "response_id", "body"
)
