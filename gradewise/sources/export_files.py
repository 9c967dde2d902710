"""Master exports as raw files: one long CSV becomes many chunks of whole records.

A file is decoded once and cut at line ends that no quoted field holds. Where a quote is open is
carried from chunk to chunk, so a record with line breaks is never torn. The chunks are then spread
over the cluster and parsed there, so one file of several hundred megabytes keeps many tasks busy.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions import csv_text as C
from gradewise.functions.text import strip_unicode
from gradewise.operators.ordering import number_rows
from gradewise.session import stored

# The columns of each kind of export, and the names the build knows them by.
GRADE_COLUMNS = {
    "Academic Year": "academic_year",
    "Course Listing": "course_listing",
    "Professor": "professor",
    "Measure Names": "measure_names",
    "Measure Values": "measure_values",
}
SURVEY_COLUMNS = {
    "Subject + Catalog": "subject_catalog",
    "Course Name": "course_name",
    "Instructor Name": "instructor_name",
    "Excellent": "excellent",
    "Very Good": "very_good",
    "Good": "good",
    "Fair": "fair",
    "Poor": "poor",
}
KINDS = {"grades": GRADE_COLUMNS, "surveys": SURVEY_COLUMNS}
CHUNK_BYTES = 4 << 20
_CHUNKS = ("file_id bigint, path string, kind string, separator string, head string, part bigint, "
           "text string")
# Tried in this order, each with a comma and then with a tab.
_ENCODINGS = ("utf-8", "utf-16", "latin-1")
_PART_BITS, _RECORD_BITS = 16, 24


def _as_utf8(content: bytes, encoding: str) -> bytes | None:
    """The content in UTF-8 without a byte-order mark, or null if it is not in ``encoding``.

    Other encodings are decoded a megabyte at a time. UTF-16 without a mark is little-endian.
    """
    if encoding == "utf-16" and content[:2] not in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        encoding = "utf-16-le"
    decoder, out = codecs.getincrementaldecoder(encoding)(), bytearray()
    view = memoryview(content)
    try:
        for at in range(0, len(content) + 1, 1 << 20):
            text = decoder.decode(view[at:at + (1 << 20)], at + (1 << 20) > len(content))
            if encoding != "utf-8":
                out += text.encode()
    except UnicodeDecodeError:
        return None
    return (content if encoding == "utf-8" else bytes(out)).removeprefix(codecs.BOM_UTF8)


def cut_records(data: bytes, separator: bytes, start: int, size: int) -> Iterator[tuple[int, int]]:
    """Stretches of at least ``size`` bytes that end at a line end outside quotes, or at the end.

    ``start`` must be the beginning of a record.
    """
    opened = re.compile(rb'"(?:(?<=\A")|(?<=[\r\n' + separator + rb']"))[^"]*+(?:""[^"]*+)*+"?+')
    quoted = opened.finditer(data, start)
    field = next(quoted, None)
    while start < len(data):
        stop = start + size
        while True:
            stop = data.find(b"\n", stop) + 1 or len(data)
            while field and field.end() < stop:
                field = next(quoted, None)
            if not field or field.start() >= stop or field.end() == len(data) == stop:
                break
            stop = field.end()
        yield start, stop
        start = stop


def _dialect(content: bytes) -> tuple[bytes, str, int, int] | None:
    """The content in UTF-8, its separator, and where its header starts and ends."""
    for encoding in _ENCODINGS:
        data = _as_utf8(content, encoding)
        if data is None:
            continue
        first = len(data) - len(data.lstrip(b"\r\n"))
        for separator in (",", "\t"):
            _, end = next(cut_records(data, separator.encode(), first, 0), (first, first))
            more = re.compile(b'(?:"(?:[^"]|"")*+"?+)?+[^\r\n' + separator.encode() + b"]*+"
                              + separator.encode())
            if more.match(data, first, end):
                return data, separator, first, end
    return None


def _cut(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file_id", pa.int64()), ("path", pa.string()), ("kind", pa.string()),
                        ("separator", pa.string()), ("head", pa.string()), ("part", pa.int64()),
                        ("text", pa.string())])
    for batch in batches:
        for row in range(batch.num_rows):
            file_id, path, kind = (batch[c][row].as_py() for c in ("file_id", "path", "kind"))
            found = _dialect(batch["content"][row].as_py() or b"")
            data, separator, first, end = found or (b"", None, 0, 0)
            head = data[first:end].decode() if found else None
            parts = cut_records(data, (separator or ",").encode(), end, chunk_bytes)
            # A file without records still has a first chunk, which names its header.
            for part, (start, stop) in enumerate([(end, end), *parts]):
                yield pa.RecordBatch.from_pylist([{
                    "file_id": file_id, "path": path, "kind": kind, "separator": separator,
                    "head": head, "part": part, "text": data[start:stop].decode()}], schema)


class MasterExports:
    """The grade and survey tables held by export files, and the files that had to be left out.

    ``files`` has file_id, path, kind and content. The first two tables are as the build reads
    them, with ``seq`` in the order of files and records. ``left_out`` has file_id, path, kind and
    reason. Kinds other than 'grades' and 'surveys' are left out too.
    """

    def __init__(self, files: DataFrame, chunk_bytes: int = CHUNK_BYTES):
        files = files.select("file_id", "path", "kind", "content")
        chunks = stored(files.mapInArrow(lambda b: _cut(b, chunk_bytes), _CHUNKS)
                        .repartition("file_id", "part"), "export-chunks")
        names = F.transform(C.fields_by(F.get(C.records_by("head", F.col("separator")), 0),
                                        F.col("separator")), strip_unicode)
        self._chunks = chunks.withColumn("names", names)
        heads = self._chunks.where("part = 0").select("file_id", "path", "kind", "names")
        missing = F.lit(None).cast("array<string>")
        for kind, columns in KINDS.items():
            missing = F.when(F.col("kind") == kind, F.array_except(
                F.array(*[F.lit(c) for c in columns]), "names")).otherwise(missing)
        heads = heads.withColumn("missing", missing)
        reason = (F.when(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)), "unknown kind")
                  .when(F.col("names").isNull(), "no table in any known encoding")
                  .when(F.size("missing") > 0,
                        F.concat(F.lit("no column "), F.array_join("missing", ", "))))
        judged = heads.select("file_id", "path", "kind", reason.alias("reason"))
        self.left_out = judged.where(F.col("reason").isNotNull())
        self._order = stored(number_rows(judged.where(F.col("reason").isNull()).select("file_id"),
                                         ["file_id"], "file_number"), "export-order")
        self.grade_measures = self._records("grades")
        self.survey_rows = self._records("surveys")

    def _records(self, kind: str) -> DataFrame:
        """The records of one kind. Those longer than their header are dropped, shorter ones are
        padded, and missing-value tokens are null."""
        rows = (self._chunks.where(F.col("kind") == kind).join(self._order, "file_id")
                .select("file_number", "part", "separator", "names",
                        F.posexplode(C.records_by("text", F.col("separator"))).alias("at", "record"))
                .withColumn("fields", C.fields_by(F.col("record"), F.col("separator")))
                .where(F.size("fields") <= F.size("names")))
        seq = (F.shiftleft("file_number", _PART_BITS + _RECORD_BITS)
               + F.shiftleft("part", _RECORD_BITS) + F.col("at"))

        def field(name: str) -> F.Column:
            place = F.array_position("names", F.lit(name)).cast("int")
            return C.na_field(F.get("fields", place - 1))

        return rows.select(seq.alias("seq"),
                           *[field(name).alias(c) for name, c in KINDS[kind].items()])
