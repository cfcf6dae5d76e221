"""File formats with read and write options that preserve values on a round trip."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

# Gzip files are not splittable, so large tables are written as multiple files.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 500_000,
}


@dataclass(frozen=True)
class FileFormat:
    """The Spark data sources and options used to read and write a file format."""

    reader: str
    writer: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def read(self, reader: Reader, schema: StructType) -> Reader:
        """Configure `spark.read` or `spark.readStream` for this format."""
        return reader.format(self.reader).schema(schema).options(**self.read_options)

    def write(self, df: DataFrame) -> DataFrameWriter:
        """Return a DataFrameWriter configured for this format."""
        return df.write.format(self.writer).options(**self.write_options)

    def gzipped(self) -> FileFormat:
        """Return a copy of this text format that writes gzip. It reads both compressed and uncompressed files."""
        return replace(self, write_options={**self.write_options, **_GZIP_OPTIONS})


PARQUET = FileFormat("parquet", "parquet")

# RFC 4180 CSV with a header. Reads fail if a file's header or field count does not match the schema. Values may
# contain line breaks, so files are not splittable; maxRecordsPerFile preserves read parallelism.
CSV = FileFormat(
    "csv",
    "csv",
    read_options={
        "header": True,
        "escape": '"',
        # If unset, this defaults to the NUL character, which the parser then strips from values.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    write_options={
        "header": True,
        "escape": '"',
        "quoteAll": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 500_000,
    },
)

# One JSON object per line. Written as pre-serialized text to preserve fields that are not yet in the schema.
JSON_LINES = FileFormat("json", "text")
