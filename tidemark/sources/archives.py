"""Archive scan: zipped CSV files to text lines.

Spark has no ZIP codec, so decompression is the one step that runs in Python:
``mapInArrow`` receives Arrow batches of ``(file_id, path, modified_at,
content)``, inflates the first member of each archive and passes the other
columns through untouched.  Everything after that (line splitting, CSV field
parsing, validation) is built-in Spark expressions.

Files stay whole in one row until the lines are exploded, so per-file facts
(header positions, strict-parse rejection) are computed without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.schemas import ARCHIVE_FILE_SCHEMA

#: CSV text takes about so many times the size of its ZIP file.
TEXT_RATIO = 6
TASK_BYTES = 128 << 20
#: A Python worker hands its texts over once they reach this many characters.
BATCH_CHARS = 4 << 20
FEEDS = ("klines", "markPrice", "fundingRate", "openInterest")


def _inflater():
    """The batch function handed to ``mapInArrow``.

    Built by a factory so it travels to the executors by value, with no need
    for this package to be installed there.  Texts leave in batches of about
    ``BATCH_CHARS``, so a worker's memory doesn't grow with the files of its task.
    """
    batch_chars = BATCH_CHARS

    def inflate_batches(batches):
        import io
        import zipfile

        import pyarrow as pa

        def first_member_text(blob):
            try:
                with zipfile.ZipFile(io.BytesIO(blob)) as archive:
                    members = archive.infolist()
                    if not members:
                        return "", None  # a readable archive without a member has no lines
                    data = archive.read(members[0])
            except Exception as exc:  # any unreadable archive becomes an error row
                return None, f"unreadable archive: {type(exc).__name__}: {exc}"
            # CRLF becomes LF here (C-speed), so lines split on a literal LF later.
            return data.decode("utf-8", errors="replace").replace("\r\n", "\n"), None

        def with_texts(files, texts, errors):
            return pa.RecordBatch.from_arrays(
                [files.column("file_id"), files.column("path"), files.column("modified_at"),
                 pa.array(texts, type=pa.string()), pa.array(errors, type=pa.string())],
                names=["file_id", "path", "modified_at", "text", "error"])

        for batch in batches:
            texts, errors, first, chars = [], [], 0, 0
            for row, blob in enumerate(batch.column("content"), start=1):
                text, error = first_member_text(blob.as_py())
                texts.append(text)
                errors.append(error)
                chars += len(text or "")
                if chars >= batch_chars or row == batch.num_rows:
                    yield with_texts(batch.slice(first, row - first), texts, errors)
                    texts, errors, first, chars = [], [], row, 0

    return inflate_batches


def path_feed(path: F.Column) -> F.Column:
    """First path segment: the feed directory."""
    return F.get(F.split(path, "/"), 0)


def path_symbol(path: F.Column) -> F.Column:
    """Second path segment: the symbol directory."""
    return F.get(F.split(path, "/"), 1)


def text_lines(text: F.Column) -> F.Column:
    """Split text (with CRLF already turned into LF) into lines at LF.

    The terminators are removed, an empty remainder after the last terminator
    is not a line, and empty text has no lines.  A one-character literal
    pattern takes Spark's fast split path; no regular expression runs per file.
    """
    parts = F.split(text, "\n", -1)
    return (F.when(text == F.lit(""), F.array().cast("array<string>"))
            .when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1))
            .otherwise(parts))


def scan_tasks(archives: DataFrame) -> int:
    """How many tasks decompress ``archives``: one per ``TASK_BYTES`` of text, and at
    least one per core where there are as many files.  Reads file lengths only."""
    total = archives.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("size")).first()
    by_size = -(-int(total["size"]) * TEXT_RATIO // TASK_BYTES)
    return max(by_size, min(archives.sparkSession.sparkContext.defaultParallelism, total["files"]), 1)


def scan_archive_files(archives: DataFrame, feeds=None, spread: bool = True) -> DataFrame:
    """One row per non-empty ``.zip`` archive, decompressed.

    Columns: ``file_id, path, feed, symbol, modified_at, lines`` (array of
    text lines, NULL for unreadable files) and ``error`` (NULL for readable
    files).  ``feeds`` restricts the scan to some feed directories before any
    file is decompressed.

    With ``spread``, archives are first dealt over tasks by ``file_id``, one
    exchange of the compressed bytes, so a store that lies in a few large files
    is still decompressed by all cores.  Their number follows the size that the
    texts will have (see :func:`scan_tasks`) and is fixed, as adaptive execution would
    merge tasks by their small compressed size.  A store of many files of even size
    can do without.
    """
    wanted = archives.where((F.col("length") > 0) & F.col("path").endswith(".zip"))
    if feeds is not None:
        wanted = wanted.where(path_feed(F.col("path")).isin(list(feeds)))
    wanted_files, wanted = wanted, wanted.select("file_id", "path", "modified_at", "content")
    if spread:
        wanted = wanted.repartition(scan_tasks(wanted_files), "file_id")
    inflated = wanted.mapInArrow(_inflater(), ARCHIVE_FILE_SCHEMA)
    return inflated.select(
        "file_id", "path",
        path_feed(F.col("path")).alias("feed"),
        path_symbol(F.col("path")).alias("symbol"),
        "modified_at",
        text_lines(F.col("text")).alias("lines"),
        "error",
    )


def archive_lines(files: DataFrame) -> DataFrame:
    """Explode decompressed files into ``file_id, path, feed, symbol, line_no, line, error``.

    Readable files give one row per line (``line_no`` from 1, ``error`` NULL);
    an unreadable file gives one row with NULL ``line_no`` and ``line``.  One
    explode serves both cases, so the scan runs once.
    """
    readable = F.col("error").isNull()
    items = F.when(readable, F.col("lines")).otherwise(F.array(F.lit(None).cast("string")))
    return files.select(
        "file_id", "path", "feed", "symbol", "error",
        F.posexplode(items).alias("pos", "line"),
    ).select(
        "file_id", "path", "feed", "symbol",
        F.when(readable, F.col("pos") + 1).cast("int").alias("line_no"),
        "line", "error",
    )
