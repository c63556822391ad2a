"""The ``warc`` data source: one row per record in the ``.warc`` and ``.warc.gz`` files under a path.

Files are opened through PyArrow, so a path can be on any file system it supports: a shared disk, HDFS, S3 or GCS.
``read_warc`` and ``write_warc`` resolve paths without a URI scheme the same way as Spark's built-in readers.
"""

import io
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staytrail.llm.warc.records import (
    BLANK_LINE,
    CorruptArchiveError,
    RecordReader,
    encode_record,
    gzip_member,
)
from staytrail.llm.warc.splits import (
    OFFSET_SPACING,
    OFFSETS_SUFFIX,
    Split,
    split_archive,
    bin_pack_splits,
    write_offsets,
)
from staytrail.sources.files import FileSystemClient

# Headers exposed as top-level columns. All others go in the ``headers`` map, keyed by lowercase name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_BASE_SCHEMA = f"path string, offset long, content_length long, {' string, '.join(HEADER_COLUMNS)} string"
HEADERS_SCHEMA = f"{_BASE_SCHEMA}, headers map<string,string>"
SCHEMA = f"{HEADERS_SCHEMA}, http_headers string, payload binary"

_SUFFIXES = (".warc", ".warc.gz")
_PARTITION_BYTES, _FILE_BYTES = 128 * 2**20, 2**30
_BATCH_BYTES, _BATCH_ROWS = 4 * 2**20, 4096

# Some web servers end their header lines with a bare line feed.
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, options: value in options
    or (None if None in options else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    include_payloads: bool = True,
    partition_bytes: int = _PARTITION_BYTES,
) -> DataFrame:
    """Read the WARC records under ``path`` that match ``where``.

    The result uses ``SCHEMA``, or ``HEADERS_SCHEMA`` if ``include_payloads`` is false. Partitions hold roughly
    ``partition_bytes``: small files are combined, and large files are split if they have the sidecar offset index
    written by ``write_warc``.

    Filters on ``path`` prune files. Filters on the other columns before ``headers`` are pushed down and evaluated on
    the record header, so the content blocks of non-matching records are skipped.

    HTTP messages are split into ``http_headers`` and ``payload``, and the payload is not decoded. Missing headers are
    null, a directory with no archives returns no rows, and a corrupt file fails the job with an error naming the file.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").schema(
        SCHEMA if include_payloads else HEADERS_SCHEMA
    )
    records_df = reader.options(partitionBytes=partition_bytes, pushFilters=True).load(
        _qualify_path(spark, path)
    )
    # Spark 4.1 applies the filters last pushed into a Python source to every scan of the same load, even in other
    # queries. The generator blocks pushdown of later filters, so all scans of this load push the same ones.
    return records_df.filter(where).select(inline(array(struct("*"))))


def write_warc(
    records_df: DataFrame,
    path: str,
    compress: bool = True,
    file_bytes: int = _FILE_BYTES,
) -> None:
    """Append records to the directory ``path`` as new files, rolling over once a file reaches ``file_bytes``.

    Accepts the columns in ``SCHEMA`` and ignores any others; ``record_type``, ``record_id`` and ``date`` are required.
    A null payload is written as empty. No shuffle is performed. Files are renamed to their final names only after all
    tasks succeed, so readers never see output from failed or duplicate task attempts.
    """
    _register_data_source(records_df.sparkSession)
    columns = [
        name
        for name in (*HEADER_COLUMNS, "headers", "http_headers", "payload")
        if name in records_df.columns
    ]
    writer = records_df.select(*columns).write.format("warc").mode("append")
    writer.options(compress=compress, fileBytes=file_bytes).save(
        _qualify_path(records_df.sparkSession, path)
    )


def _qualify_path(spark: SparkSession, path: str) -> str:
    # Each task would otherwise resolve an unqualified path against its own local disk and working directory.
    return path if "://" in path else FileSystemClient(spark).qualified(path)


def _register_data_source(spark: SparkSession) -> None:
    # Spark looks up Python data sources in the current thread's active session, and a new thread has none.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", _PARTITION_BYTES))
        if partition_bytes < 1:
            raise ValueError("A partition must have at least one byte.")
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            self.options.get("pushFilters") == "true",
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only ever added to. Write to a new folder instead."
            )
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("fileBytes", _FILE_BYTES)),
        )


class WarcReader(ds.DataSourceReader):
    def __init__(
        self,
        location: str,
        schema: StructType,
        partition_bytes: int,
        push_filters: bool,
    ):
        self.location = location
        self.schema = to_arrow_schema(schema)
        self.partition_bytes = partition_bytes
        self.push_filters = push_filters
        self.tests: list[tuple[str, Callable]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for condition in filters:
            if self.push_filters and (predicate := _build_header_predicate(condition)):
                self.tests.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[ds.InputPartition]:
        filesystem, root = _locate(self.location)
        root_info = filesystem.get_file_info(root)
        selector = (
            [root, root + OFFSETS_SUFFIX]
            if root_info.is_file
            else fs.FileSelector(root, recursive=True)
        )
        files = [file for file in filesystem.get_file_info(selector) if file.is_file]
        archives = (
            [root_info]
            if root_info.is_file
            else [file for file in files if file.path.endswith(_SUFFIXES)]
        )
        matched = [
            file
            for file in archives
            if all(pred(file.path) for column, pred in self.tests if column == "path")
        ]
        splittable = {
            file.path.removesuffix(OFFSETS_SUFFIX)
            for file in files
            if file.path.endswith(OFFSETS_SUFFIX)
        }
        splits = (
            split_archive(
                file, self.partition_bytes if file.path in splittable else file.size
            )
            for file in matched
        )
        split_groups = bin_pack_splits(
            chain.from_iterable(splits), self.partition_bytes
        )
        # Use plain tuples to avoid pickling a copy of the Split class with every partition.
        return [ds.InputPartition(list(map(tuple, group))) for group in split_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(Split(*fields)) for fields in partition.value
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, split: Split) -> Iterator[dict]:
        needs_block = not {"payload", "http_headers"}.isdisjoint(self.schema.names)
        filesystem = _locate(self.location)[0]
        path = split.path
        with io.BufferedReader(filesystem.open_input_file(path), 2**20) as file:
            reader = RecordReader(file, *split.at_records(filesystem))
            try:
                for offset, headers in reader:
                    row = {
                        column: headers.pop(name.lower(), None)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row.update(
                        path=path,
                        offset=offset,
                        content_length=int(headers.pop("content-length")),
                    )
                    if all(pred(row[column]) for column, pred in self.tests):
                        content = (
                            _split_block(reader.block(), row["content_type"])
                            if needs_block
                            else {}
                        )
                        yield {**row, "headers": headers, **content}
            except (CorruptArchiveError, zlib.error) as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, location: str, compress: bool, file_bytes: int):
        self.location = location
        self.compress = compress
        self.file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _locate(self.location)
        filesystem.create_dir(output_dir)
        slices = (
            batch.slice(start, 64)
            for batch in iterator
            for start in range(0, len(batch), 64)
        )
        records = (self._encode(row) for rows in slices for row in rows.to_pylist())
        paths = []
        for first_record in records:
            paths.append(
                f"{output_dir}/{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}"
            )
            self._fill(filesystem, paths[-1], chain([first_record], records))
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _locate(self.location)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(f"{path}.open", path)

    def _fill(
        self, filesystem: fs.FileSystem, path: str, records: Iterator[bytes]
    ) -> None:
        """Write records to one uncommitted file until it reaches the target size, then index its split offsets."""
        offsets, bytes_written = [0], 0
        with filesystem.open_output_stream(
            f"{path}.open", compression=None, buffer_size=2**20
        ) as file:
            for record in records:
                if bytes_written >= offsets[-1] + OFFSET_SPACING:
                    offsets.append(bytes_written)
                bytes_written += file.write(record)
                if bytes_written >= self.file_bytes:
                    break
        if len(offsets) > 1:
            write_offsets(filesystem, path, offsets)

    def _encode(self, row: dict) -> bytes:
        if missing := [
            column
            for column in ("record_type", "record_id", "date")
            if row.get(column) is None
        ]:
            raise ValueError(f"A record needs {', '.join(missing)}.")
        headers = {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        reserved_names = {"content-length", *map(str.lower, headers)}
        extra_headers = {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        }
        headers.update(
            {name: value for name, value in extra_headers.items() if value is not None}
        )
        http_headers = (
            row["http_headers"].encode("latin-1") + BLANK_LINE
            if row.get("http_headers")
            else b""
        )
        record = encode_record(headers, http_headers + (row.get("payload") or b""))
        return gzip_member(record, level=3) if self.compress else record


def _locate(location: str) -> tuple[fs.FileSystem, str]:
    if "://" in location and not location.startswith("file:"):
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), location.removeprefix("file://").removeprefix("file:")


def _split_block(block: bytes, content_type: str | None) -> dict:
    if (content_type or "").lower().startswith("application/http"):
        http_headers, *body = _END_OF_HTTP_HEADERS.split(block, maxsplit=1)
        return {
            "http_headers": http_headers.decode("latin-1"),
            "payload": b"".join(body),
        }
    return {"payload": block}


def _build_header_predicate(condition: ds.Filter) -> tuple[str, Callable] | None:
    """Convert a filter to a ``(column, predicate)`` pair with SQL null semantics. Return None if it is unsupported."""
    if isinstance(condition, ds.Not):
        if not (child := _build_header_predicate(condition.child)):
            return None
        column, predicate = child
        return column, lambda value: (
            None if (result := predicate(value)) is None else not result
        )
    column = ".".join(condition.attribute)
    if column not in ("path", "offset", "content_length", *HEADER_COLUMNS):
        return None
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return column, lambda value: (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return column, lambda value: value == condition.value
    if compare := _COMPARISONS.get(type(condition)):
        return column, lambda value: (
            None if value is None else compare(value, condition.value)
        )
    return None
