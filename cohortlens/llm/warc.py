"""Web archives: writing WARC files, reading them back, and their capture index.

Pages with equal payloads are stored once; the others become revisit records
that refer to it.  Each archive yields a run of index entries, sorted by url
key and time.  The runs are merged into one capture history: they are cut at
common bounds into ranges of keys, and in each range a loser tree merges the
runs block by block, so a task holds one block of each run.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import new_folder, read_table, stored

#: Payload bytes that go into one archive file.
ARCHIVE_BYTES = 32 << 20
BLOCK_ENTRIES = 500
#: Entries that one task merges.
RANGE_ENTRIES = 100_000
#: Block keys that are looked at to set the bounds of a range.
KEYS_PER_RANGE = 50
END = "\r\n\r\n"
RECORD = "urn:page:"
#: Stands for the id of a page that has none while entries are sorted: before all ids, as in Spark.
NO_PAGE = float("-inf")
#: First capture time of pages that carry none; the page id is added as seconds.
CRAWL_START = "2024-01-01T00:00:00Z"

ENTRY = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, offset long"
CAPTURE = f"url_key string, captured string, {ENTRY}"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, 40 bits at a time."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _records(pages: DataFrame, files: int) -> DataFrame:
    """The text of each page's record, without the line ends that close it, in
    ``files`` partitions."""
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", "captured", payload.alias("payload"), base32_sha1(payload).alias("digest"),
                         F.octet_length(payload).cast("long").alias("bytes"))
    # Pages without an id are dealt out by their content, or all would go to one file.
    sized = sized.withColumn("place", F.coalesce("page_id", F.xxhash64("url", "captured", "digest")))
    narrow = sized.select("page_id", "digest", "bytes")
    kept = narrow.groupBy("digest", "bytes").agg(F.max("page_id").alias("kept"))
    revisits = (narrow.join(kept, ["digest", "bytes"]).where("page_id <> kept")
                .groupBy(F.col("page_id").alias("place")).agg(F.collect_set(F.struct("digest", "kept")).alias("copies")))
    status = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.col("bytes"), F.lit(END))
    is_revisit = F.col("kept").isNotNull()
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), F.coalesce(F.concat(F.lit(RECORD), "page_id"), F.concat(F.lit("urn:uuid:"), F.expr("uuid()"))),
        F.lit(">\r\nWARC-Date: "), F.coalesce("captured", F.lit(CRAWL_START)),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", " "),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(is_revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"\r\nWARC-Refers-To: <{RECORD}"), F.col("kept"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(status) + F.when(is_revisit, 0).otherwise(F.col("bytes")), F.lit(END))
    # Payloads move once: the join keeps the partitions that become the files.
    joined = sized.repartition(files, "place").join(revisits, "place", "left").withColumn(
        "kept", F.when(F.col("page_id").isNotNull(), F.get(F.expr("filter(copies, c -> c.digest = digest)"), F.lit(0))["kept"]))
    return joined.select(F.concat(head, status, F.when(is_revisit, "").otherwise(F.col("payload"))).alias("record"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record per row of ``pages`` to gzipped WARC files in ``folder``.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``captured`` (the time as
    written in a record).  A null payload is empty, a null time is CRAWL_START.
    Of equal payloads, the largest page_id is the response, the others are
    revisits.  A page without an id is always a response, under a random id.
    """
    total = pages.agg(F.sum(F.octet_length("html") + 1000)).first()[0] or 0
    # Records end in two line ends, which is what the writer puts between rows.
    (_records(pages, total // ARCHIVE_BYTES + 1)
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


class _Unzipped(io.RawIOBase):
    """Reads gzipped bytes as a stream."""

    def __init__(self, data: bytes):
        self._rest, self._unzip = memoryview(data), zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        out = b""
        while not out and (len(self._rest) or self._unzip.unconsumed_tail):
            source = self._unzip.unconsumed_tail or self._rest[:1 << 16]
            if not self._unzip.unconsumed_tail:
                self._rest = self._rest[1 << 16:]
            out = self._unzip.decompress(source, len(buffer))
        buffer[:len(out)] = out
        return len(out)


def _headers(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, and the bytes that they took."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if line == b"\r\n":
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, size


def url_key(url: str) -> str:
    """Host parts from the last to the first, then the path: urls of a site sort together."""
    host, slash, path = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def _page(value: str) -> int | float:
    name = value.strip("<>")
    return int(name.removeprefix(RECORD)) if name.startswith(RECORD) else NO_PAGE


def _page_or_none(page: int | float) -> int | None:
    return None if page == NO_PAGE else page


def read_archive(name: str, data: bytes) -> Iterator[tuple]:
    """Index entries of one gzipped archive, as in CAPTURE, with NO_PAGE for a null page_id; digests are taken anew."""
    stream, offset = io.BufferedReader(_Unzipped(data), 1 << 16), 0
    while True:
        fields, size = _headers(stream)
        if not size:
            return
        if not fields:
            raise ValueError(f"{name}: a record without a header at byte {offset}")
        length = int(fields["content-length"])
        _, used = _headers(stream)
        payload = stream.read(length - used)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind, refers = fields["warc-type"], None
        if kind == "revisit":
            refers, digest = _page(fields["warc-refers-to"]), fields["warc-payload-digest"].removeprefix("sha1:")
        yield (url_key(fields["warc-target-uri"]), fields["warc-date"], _page(fields["warc-record-id"]), kind, refers,
               None if refers is not None else len(payload), digest, name, offset)
        offset += size + length + len(stream.read(len(END)))


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """A sorted run of entries per archive, in blocks: ``run``, ``first`` (key of the first entry), ``entries``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                name = path.rpartition("/")[2]
                yield _blocks(name, sorted(read_archive(name, data.as_buffer()), key=lambda e: e[:3]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(index, "run string, first string, entries array<string>")


def _blocks(run: str, entries: list[tuple]) -> pa.RecordBatch:
    blocks = [entries[i:i + BLOCK_ENTRIES] for i in range(0, len(entries), BLOCK_ENTRIES)]
    return pa.RecordBatch.from_arrays(
        [pa.array([run] * len(blocks), pa.string()), pa.array([json.dumps(b[0][:3]) for b in blocks], pa.string()),
         pa.array([[json.dumps(e) for e in b] for b in blocks], pa.list_(pa.string()))], ["run", "first", "entries"])


class LoserTree:
    """Merges sorted runs that may get further entries while they are merged.

    A match at each inner node keeps the loser, so taking the least entry
    replays only the path of the run that it came from.
    """

    def __init__(self, runs: int):
        self.size = 1
        while self.size < runs:
            self.size *= 2
        self.heads: list[tuple | None] = [None] * self.size
        self.rest: list[Iterator[tuple]] = [iter(())] * self.size
        self.losers = list(range(self.size))
        self.winner = 0
        self._play_all()

    def _wins(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and x[:3] <= y[:3])

    def _play_all(self) -> None:
        best = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            a, b = best[2 * node], best[2 * node + 1]
            best[node], self.losers[node] = (a, b) if self._wins(a, b) else (b, a)
        self.winner = best[1]

    def add(self, run: int, entries: list[tuple]) -> None:
        """Give a run that has none left its next entries."""
        self.rest[run] = iter(entries)
        self.heads[run] = next(self.rest[run], None)
        self._play_all()

    def least(self) -> tuple | None:
        return self.heads[self.winner]

    def take(self) -> tuple:
        run = self.winner
        entry = self.heads[run]
        self.heads[run] = next(self.rest[run], None)
        node = (run + self.size) // 2
        while node:
            if self._wins(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.winner = run
        return entry


def merge_blocks(blocks: Iterator[tuple[str, list[tuple]]], runs: int) -> Iterator[tuple]:
    """All entries in order, from blocks that come by their first key.  Blocks
    of one run don't overlap, so its last block is used up when the next comes."""
    tree, number = LoserTree(runs), {}
    for run, entries in blocks:
        while tree.least() is not None and tree.least()[:3] <= entries[0][:3]:
            yield tree.take()
        tree.add(number.setdefault(run, len(number)), entries)
    while tree.least() is not None:
        yield tree.take()


def merge_runs(blocks: DataFrame) -> DataFrame:
    """Merge runs into one history, ordered by url key, time and page id over
    all partitions.  Returns the columns of CAPTURE after ``key_range``."""
    total, count, runs = blocks.agg(F.sum(F.size("entries")), F.count("*"), F.count_distinct("run")).first()
    ranges = (total or 0) // RANGE_ENTRIES + 1
    wanted = ranges * KEYS_PER_RANGE / max(count, 1)
    sample = blocks.select("first") if wanted >= 1 else blocks.select("first").sample(wanted, seed=0)
    keys = sorted(tuple(json.loads(r["first"])) for r in sample.toLocalIterator())
    bounds = sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                entries = [json.loads(e) for e in r["entries"]]
                own = [tuple(e[:3]) for e in entries]
                at = [0, *(bisect_left(own, b) for b in bounds), len(own)]
                rows += [(i, r["run"], own[a][0], own[a][1], _page_or_none(own[a][2]), r["entries"][a:b])
                         for i, (a, b) in enumerate(zip(at, at[1:])) if a < b]
            if rows:
                types = [pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["key_range", "run", "url_key", "captured", "page_id", "entries"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key_range", *(f.split()[0] for f in CAPTURE.split(", "))]
        types = [pa.int32(), *[pa.string()] * 2, pa.int64(), pa.string(), *[pa.int64()] * 2, *[pa.string()] * 2, pa.int64()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        def blocks_of(rows: Iterator[dict]) -> Iterator[tuple[int, Iterator]]:
            """Blocks of one range after the other."""
            row = next(rows, None)
            while row is not None:
                current = row["key_range"]

                def own() -> Iterator[tuple[str, list[tuple]]]:
                    nonlocal row
                    while row is not None and row["key_range"] == current:
                        yield row["run"], [tuple(json.loads(e)) for e in row["entries"]]
                        row = next(rows, None)

                yield current, own()

        out = []
        for key_range, own in blocks_of(r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            for entry in merge_blocks(own, runs):
                out.append((key_range, *entry[:2], _page_or_none(entry[2]), *entry[3:]))
                if len(out) >= 5_000:
                    yield table(out)
                    out = []
        if out:
            yield table(out)

    return (blocks.mapInArrow(cut, "key_range int, run string, url_key string, captured string, page_id long, "
                                   "entries array<string>")
            .repartitionByRange(ranges, "key_range").sortWithinPartitions("key_range", "url_key", "captured", "page_id")
            .mapInArrow(merge, f"key_range int, {CAPTURE}"))


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """The merged index of all archives in ``folder``."""
    return merge_runs(stored(index_runs(spark, folder), "index_runs"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report what the archives hold of it."""
    pages = read_table(spark, tables_dir, "pages")
    captured = F.date_format(F.to_timestamp(F.lit(CRAWL_START)) + F.make_dt_interval(secs=F.col("page_id")),
                             "yyyy-MM-dd'T'HH:mm:ss'Z'")
    folder = new_folder(spark, "archives")
    write_archives(pages.select("page_id", "url", "html", captured.alias("captured")), folder)
    history = stored(capture_history(spark, folder), "captures")
    # A revisit's payload is that of the response that it refers to.
    responses = history.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("referred_bytes")).dropDuplicates(["refers_to"])
    return history.join(responses, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "referred_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to", "url_key", "captured", "archive", "offset")
