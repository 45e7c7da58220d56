"""Convert legacy ARC web archives to WARC, and read WARC files.

An ARC file opens with a ``filedesc:`` record that names the format version and the
fields of the header lines to follow; each record is such a line and as many bytes as
it declares. ARC has no record ids, types or digests, so they are derived from the
content: the same archive always gives the same WARC records.
"""

import gzip
import io
import re
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.shared import saved

MIN_REVISIT_BYTES = 100     # shorter payloads are stored again rather than referred to
FILE_BYTES = 128 << 20      # a WARC file's usual size

# Header fields by version, for archives whose first record does not list them.
FIELDS = {1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
          2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename",
              "Archive-length"]}
ARC_RECORD = ("archive string, offset long, url string, ip string, date string, content_type string, "
              "http_head binary, payload binary, problem string")
WARC_RECORD = ("record_id string, warc_type string, url string, date string, refers_to string, payload_digest string, "
               "http_head binary, payload binary")

_HEADER = re.compile(rb"^[a-zA-Z][\w+.-]*:[^\n]* \d{14} [^\n]* \d+\r?$", re.M)
_HTTP_END = re.compile(rb"\r?\n\r?\n")


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head of a block with its blank line, and the rest."""
    end = _HTTP_END.search(block) if block.startswith(b"HTTP/") else None
    return (block[:end.end()], block[end.end():]) if end else (b"", block)


def arc_records(name: str, data: bytes):
    """Parse one ARC file, plain or gzipped; yields tuples in the order of ``ARC_RECORD``.

    Where a header line or a declared length is wrong, the bytes up to the next valid
    header line are given as one record with ``problem`` set, so nothing is lost.
    """
    data = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    fields, at = FIELDS[1], 0
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].rstrip(b"\r")
        parts = line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc:"):
            parts = line.decode("utf-8", "replace").rsplit(" ", 4)
        stop = end + 1 + int(parts[-1]) if end >= 0 and _HEADER.match(line) and len(parts) >= 5 else -1
        if stop < 0 or stop > len(data):
            following = _HEADER.search(data, end + 1) if end >= 0 else None
            stop = following.start() if following else len(data)
            yield name, at, None, None, None, None, None, data[at:stop], "bad header line" if len(parts) < 5 or not _HEADER.match(line) else "cut short"
        elif line.startswith(b"filedesc:"):
            about = data[end + 1:stop].decode("utf-8", "replace").splitlines()
            version = int(about[0].split()[0]) if about and about[0][:1].isdigit() else 1
            fields = about[1].split() if len(about) > 1 and about[1].startswith("URL") else FIELDS.get(version, FIELDS[1])
        else:
            row = dict(zip(fields, parts, strict=False))
            head, payload = _split_http(data[end + 1:stop])
            yield (name, at, row.get("URL"), row.get("IP-address"), row.get("Archive-date"), row.get("Content-type"), head, payload, None)
        at = stop


def _parse(parse, layout: str):
    """A function for mapInArrow that applies ``parse(path, content)`` to each file."""
    names = [field.split()[0] for field in layout.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    types = [kinds[field.split()[1]] for field in layout.split(", ")]

    def files(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                for rows in batched(parse(path.as_py(), content.as_py()), 200):
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
    return files


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files, for rows of ``path`` and ``content`` as Spark's ``binaryFile`` source gives them.

    One file is held in memory at a time; ARC files are about 100 MB by convention.
    """
    return files.select("path", "content").mapInArrow(_parse(arc_records, ARC_RECORD), ARC_RECORD)


def with_warc_fields(records: DataFrame) -> DataFrame:
    """Add what WARC requires and ARC lacks: ``record_id``, ``warc_date``, ``payload_digest``, ``warc_type``, ``refers_to``.

    Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` the first captured
    one stays a response, and the others become revisits that refer to it; ties go by
    archive name and offset. Payloads without an HTTP head are resources.
    """
    day = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    seed = F.md5(F.concat_ws("\n", "archive", F.col("offset").cast("string"), "url", "date"))
    named = (records.withColumn("payload_digest", F.sha2("payload", 256)).withColumn("warc_date", day)
             .withColumn("record_id", F.regexp_replace(seed, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "urn:uuid:$1-$2-$3-$4-$5")))
    long_enough = F.octet_length("payload") >= MIN_REVISIT_BYTES
    firsts = (named.filter(long_enough).groupBy("payload_digest")
              .agg(F.min(F.struct("date", "archive", "offset", "record_id")).alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("payload_digest", F.col("first.record_id").alias("first_id")))
    original = F.when(long_enough & (F.col("first_id") != F.col("record_id")), F.col("first_id"))
    plain = F.when(F.octet_length("http_head") > 0, "response").otherwise("resource")
    return (named.join(firsts, "payload_digest", "left").withColumn("refers_to", original).drop("first_id")
            .withColumn("warc_type", F.when(F.col("refers_to").isNotNull(), "revisit").otherwise(plain)))


def _compress(file_bytes: int):
    """A function for mapInArrow that gives each record's gzip member without its last byte, and the number of the task's file for it.

    That byte belongs to the record's size and is 0 below 16 MB; larger records get an empty member after them.
    """
    def members(batches):
        written = 0
        for batch in batches:
            packed, volumes = [], []
            for record in batch.column("record"):
                member = gzip.compress(record.as_py(), 1, mtime=0)
                member += b"" if member.endswith(b"\0") else gzip.compress(b"", mtime=0)
                packed.append(member[:-1])
                volumes.append(written // file_bytes)
                written += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), pa.array(volumes, pa.int32())], names=["member", "volume"])
    return members


def write_warc(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> str:
    """Write records that have WARC fields as WARC 1.1 files below ``path``; the record that fills ``file_bytes`` is a file's last.

    Each record is a gzip member of its own, so readers can start at any record. A revisit
    stores the HTTP head alone. Spark's text writer puts the byte that ends a member after
    each row, so the files can go to any store.
    """
    revisit = F.col("warc_type") == "revisit"
    length = F.octet_length("http_head") + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    kind = F.when(F.col("warc_type") == "resource", F.coalesce("content_type", F.lit("application/octet-stream"))).otherwise(
        "application/http; msgtype=response")
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "warc_type"), F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
             F.concat(F.lit("WARC-Date: "), "warc_date"), F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
             F.concat(F.lit("WARC-Payload-Digest: sha256:"), "payload_digest"), F.concat(F.lit("WARC-Refers-To: <"), "refers_to", F.lit(">")),
             F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
             F.concat(F.lit("Content-Type: "), kind), F.concat(F.lit("Content-Length: "), length.cast("string")), F.lit("\r\n")]
    head = F.concat_ws("\r\n", *lines).cast("binary")        # fields without a value are left out
    record = F.concat(head, "http_head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")), F.lit(b"\r\n\r\n"))
    (records.select(record.alias("record")).mapInArrow(_compress(file_bytes), "member binary, volume int")
     .select(F.col("member").cast("string").alias("value"), "volume")
     .write.partitionBy("volume").option("lineSep", "\0").text(path))
    return path


def warc_records(name: str, data: bytes):
    """Parse one WARC file, plain or gzipped, record by record; yields tuples in the order of ``WARC_RECORD``."""
    file = io.BytesIO(data)
    file = gzip.GzipFile(fileobj=file) if data.startswith(b"\x1f\x8b") else file
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := file.readline().strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        head, payload = _split_http(file.read(int(fields["content-length"])))
        yield (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-date"),
               fields.get("warc-refers-to", "").strip("<>") or None, fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
               head, payload)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files below ``path``; a revisit has no payload of its own."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(_parse(warc_records, WARC_RECORD), WARC_RECORD)


def convert(files: DataFrame, path: str) -> DataFrame:
    """Convert ARC files to WARC below ``path``; returns the records that could not be parsed.

    ``files`` has ``path`` and ``content``. Unparsable stretches keep their bytes in
    ``payload`` and say in ``problem`` what is wrong. The archives are parsed once.
    """
    records = saved(read_arc(files), "arc-records", compression="zstd")
    write_warc(with_warc_fields(records.filter("problem is null")), path)
    return records.filter("problem is not null")


def payload_summary(spark: SparkSession, path: str) -> DataFrame:
    """What each record below ``path`` stands for: its whole payload's size and digest, also for revisits.

    Columns: ``record_id``, ``url``, ``http_head``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and, for revisits, ``original_head``, the HTTP head of the record referred to.
    """
    records = saved(read_warc(spark, path).select(
        "record_id", "url", "http_head", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.col("warc_type").alias("record_type"), "refers_to"), "warc-records")
    originals = records.filter("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("http_head").alias("original_head"), "payload_bytes", "payload_digest")
    revisits = records.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(originals, "refers_to")
    stored = records.filter("record_type <> 'revisit'").withColumn("original_head", F.lit(None).cast("binary"))
    return stored.drop("refers_to").unionByName(revisits.drop("refers_to"))
