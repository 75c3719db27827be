"""Read and write indexed WARC archives.

Writing returns an index with the file, offset, length, URL and digest of every record. Reading
takes any subset of the index rows, sorts them by file and offset, and fetches nearby records in
a single byte-range request, without scanning the rest of the archive.

An archive is a directory with `records/*.warc.gz` and the Parquet table `index`. Each task attempt
writes its own files, and Spark commits the index rows of only one attempt. A lost executor can
therefore leave orphan files, but never an incorrect or duplicate index entry.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    count,
    isnull,
    lpad,
    sha1,
    struct,
    substring,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from haulcast.llm import warc_records
from haulcast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sliced,
    slice_by_size,
    text_or_empty,
)
from haulcast.llm.warc_records import RESPONSE, REVISIT, Record
from haulcast.operators.joins import join_skewed
from haulcast.sources.files import Location
from haulcast.sources.scratch import materialize

# Base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BATCH_BYTES = 8 * 2**20
_LOCATION_COLUMNS = ("file", "offset", "length", "payload_bytes")
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class RangePolicy:
    """Maximum gap and total size, in bytes, for coalescing records into one range request."""

    max_gap: int = 64 * 2**10
    max_request: int = 8 * 2**20


class Span(NamedTuple):
    """The byte range of a record within a file."""

    file: str
    offset: int
    length: int


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new archive at `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is
    stored as a response and the rest as revisits of it. Ties are broken by URL, and null ids sort
    last. Null HTML becomes an empty payload. Duplicate rows each get a record of the same type.

    Returns:
        The archive index, which is empty if the input is empty.
    """
    spark = pages.sparkSession
    if (Location(spark, path) / "index").exists():
        raise FileExistsError(f"{path} already holds an archive")
    (Location(spark, path) / "records").make_folder()
    records_uri = _records_uri(spark, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        file_system, root = FileSystem.from_uri(records_uri)
        batches = sliced(batches, min(_BATCH_BYTES, file_bytes), by="payload")
        for first_batch in batches:
            filename = f"{uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{root}/{filename}", compression=None
            ) as file:
                file.write(
                    warc_records.encode_record(
                        _build_warcinfo_record(filename, date), compression_level
                    )
                )
                for batch in chain([first_batch], batches):
                    entries = []
                    for page in batch.to_pylist():
                        offset = file.tell()
                        record = _build_page_record(page, date, f"{filename}#{offset}")
                        length = file.write(
                            warc_records.encode_record(record, compression_level)
                        )
                        entries.append(
                            page
                            | _build_index_entry(record, Span(filename, offset, length))
                        )
                    yield {
                        key: [entry[key] for entry in entries]
                        for key in _INDEX_SCHEMA.names
                    }
                    if file.tell() >= file_bytes:
                        break

    index = map_batches(
        _with_revisit_targets(pages, min_revisit_bytes), write_partition, _INDEX_SCHEMA
    )
    index.write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's page id, URL, payload digest and size, type, record id and location."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_pages(
    path: str, index_rows: DataFrame, policy: RangePolicy = RangePolicy()
) -> DataFrame:
    """Read the archive record referenced by each row of `index_rows`.

    Returns:
        `url` from the index, plus `page_id`, `record_type`, `refers_to` (a revisit's original
        page) and `payload` from the records. A revisit resolves to the payload of its response,
        even if that response is not in `index_rows`.
    """
    records_uri = _records_uri(index_rows.sparkSession, path)
    is_response = col("record_type") == RESPONSE
    responses = _fetch_records(
        index_rows.where(is_response).select("url", *_LOCATION_COLUMNS),
        records_uri,
        policy,
    )

    revisit_index = index_rows.where(~is_response).select(
        "url", "payload_digest", *_LOCATION_COLUMNS
    )
    response_locations = (
        read_index(index_rows.sparkSession, path)
        .where(is_response)
        .join(
            revisit_index.select("payload_digest").distinct(),
            "payload_digest",
            "left_semi",
        )
        .groupBy("payload_digest")
        .agg(F.min(struct(*_LOCATION_COLUMNS)).alias("response"))
    )
    revisits = join_skewed(
        _fetch_records(revisit_index, records_uri, policy),
        response_locations,
        "payload_digest",
    )
    resolved = revisits.select(
        "url", "page_id", "record_type", "refers_to", "response.*"
    )
    return responses.unionByName(
        _fetch_records(materialize(resolved), records_uri, policy)
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC files."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Every 10 hex digits map to 8 Base32 digits.
        groups = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        digits = concat(*(lpad(group, 8, "0") for group in groups))
        return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)

    # Bind the hash to a lambda variable so it is computed once wherever the expression is inlined.
    return transform(array(sha1(payload)), hex_to_base32)[0]


def coalesce_ranges(spans: Iterable[Span], policy: RangePolicy) -> Iterator[list[Span]]:
    """Group sorted spans so that each group can be fetched in one range request."""
    group: list[Span] = []
    for span in spans:
        if group and (
            span.file != group[0].file
            or span.offset - group[-1].offset - group[-1].length > policy.max_gap
            or span.offset + span.length - group[0].offset > policy.max_request
        ):
            yield group
            group = []
        group.append(span)
    if group:
        yield group


def read_records(
    records_uri: str, spans: Iterable[Span], policy: RangePolicy
) -> Iterator[Record]:
    """Yield the record for each span. Spans must be sorted by file and offset."""
    file_system, root = FileSystem.from_uri(records_uri)
    for filename, requests in groupby(
        coalesce_ranges(spans, policy), lambda group: group[0].file
    ):
        with file_system.open_input_file(f"{root}/{filename}") as file:
            for group in requests:
                start = group[0].offset
                data = file.read_at(group[-1].offset + group[-1].length - start, start)
                for (_, offset, length), occurrences in groupby(group):
                    member = data[offset - start : offset - start + length]
                    record = warc_records.decode_record(member)
                    yield from (record for _ in occurrences)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the payloads, with `original` set to the first page for duplicated payloads."""
    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns(
        {
            "payload_digest": payload_digest("payload"),
            "payload_bytes": F.length("payload").cast("long"),
        }
    )
    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    originals = (
        payloads.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    # Materialize first so Spark knows the size and, if small, broadcasts to avoid shuffling pages.
    return join_skewed(payloads, materialize(originals), "payload_digest", "left")


def _build_page_record(page: dict, date: str, location: str) -> Record:
    original = page["original"] or page
    is_revisit = (original["page_id"], original["url"]) != (
        page["page_id"],
        page["url"],
    )
    response_id = _record_id(
        f"{original['page_id']} {original['url']} {page['payload_digest']}"
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(location) if is_revisit else response_id,
        "WARC-Date": date,
        "WARC-Target-URI": warc_records.target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    block = warc_records.http_headers(page["payload_bytes"])
    if is_revisit:
        fields |= {
            "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": response_id,
            "WARC-Refers-To-Target-URI": warc_records.target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += page["payload"]
    return Record(
        {name: value for name, value in fields.items() if value is not None}, block
    )


def _build_warcinfo_record(filename: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: haulcast\r\nformat: WARC File Format 1.1\r\n")


def _record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _build_index_entry(record: Record, span: Span) -> dict:
    record_type = record.fields["WARC-Type"]
    record_id = record.fields["WARC-Record-ID"]
    return {"record_type": record_type, "record_id": record_id, **span._asdict()}


def _fetch_records(df: DataFrame, records_uri: str, policy: RangePolicy) -> DataFrame:
    """Fetch each row's record, replacing the location columns with any missing page columns."""
    passthrough = to_arrow_schema(df.drop(*_LOCATION_COLUMNS).schema)
    schema = pa.schema(
        [
            *passthrough,
            *(field for field in _PAGE_SCHEMA if field.name not in passthrough.names),
        ]
    )

    def get_int_field(record: Record, field: str) -> int | None:
        return int(record.fields[field]) if field in record.fields else None

    def fetch_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows in slice_by_size(batch["payload_bytes"].to_numpy(), _BATCH_BYTES):
                spans = map(
                    Span, *(batch[name][rows].to_pylist() for name in Span._fields)
                )
                records = list(read_records(records_uri, spans, policy))
                yield {
                    "page_id": [get_int_field(record, "Page-ID") for record in records],
                    "record_type": [record.fields["WARC-Type"] for record in records],
                    "refers_to": [
                        get_int_field(record, "Refers-To-Page-ID") for record in records
                    ],
                    "payload": [record.payload for record in records],
                } | {name: batch[name][rows] for name in passthrough.names}

    # Sorting by the passthrough columns too lets many revisits of one response span partitions.
    return map_batches(
        df.orderBy("file", "offset", *passthrough.names), fetch_partition, schema
    )


def _records_uri(spark: SparkSession, path: str) -> str:
    """Return the records directory URI for Arrow, mapping Hadoop's `s3a://` to `s3://`."""
    file_system, directory = (Location(spark, path) / "records").hadoop_handle()
    return (
        file_system.makeQualified(directory)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
