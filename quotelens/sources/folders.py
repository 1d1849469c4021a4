"""Reading folders of plain-text quote files.

The folder scan is Spark's text source: it splits lines at LF, CRLF or
CR, drops a UTF-8 byte-order mark at the start of a file, decompresses by
file extension (``.gz``) and yields no line for an empty file or for an
empty last line without a line end.  Files are read at any depth, and
files whose base name starts with ``_`` or ``.`` (markers, temporary and
checksum files) are skipped.  Only a file's own name counts: files in folders
named like that are read.  Spark also skips ``._COPYING_`` files, which are
copies not yet finished.
"""

from __future__ import annotations

import os
import posixpath
import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_hidden(name_col):
    return name_col.startswith("_") | name_col.startswith(".")


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualified_root(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` as the file system reports it.

    Without access to the JVM (a remote Spark Connect session) the path is
    normalized as a URI instead: local paths become absolute ``file:``
    paths, and ``.`` and ``..`` segments are resolved.
    """
    try:
        _, qualified = _file_system(spark, path)
    except AttributeError:
        parsed = urlparse(path)
        if parsed.scheme and len(parsed.scheme) > 1:
            return f"{parsed.scheme}://{parsed.netloc}{posixpath.normpath(parsed.path or '/')}".rstrip("/")
        return "file:" + os.path.abspath(path).rstrip("/")
    return qualified.toString().rstrip("/")


def with_hidden_folders(path: str, levels: int) -> str:
    """A pattern for ``path`` and the folders within ``levels`` below it that Spark's scan passes over.

    Spark skips whole folders whose name starts with ``_`` or ``.`` unless they
    are named as places to read from.
    """
    root = path.rstrip("/")
    return root + "{," + ",".join("/*" * level + "/[_.]*" for level in range(levels)) + "}"


def _levels(spark: SparkSession, path: str) -> int:
    """How many levels of files and folders ``path`` holds, at least one."""
    fs, root = _file_system(spark, path)
    levels = 1
    while len(fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "*" + "/*" * levels)) or ()):
        levels += 1
    return levels


def _relative_path(spark: SparkSession, path: str, file: str) -> Column:
    """Where the file named in column ``file`` is below ``path``."""
    _, qualified = _file_system(spark, path)
    # Scanned file paths are URIs, percent-encoded; strip the encoded root
    # and decode the rest.  A literal '+' is protected from form decoding.
    encoded_root = qualified.toUri().getRawPath().rstrip("/")
    below = F.regexp_replace(file, "^[^/]*(//[^/]*)?" + re.escape(encoded_root) + "/", "")
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").text(with_hidden_folders(path, _levels(spark, path)))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(path, value)``: one row per line of every readable file under ``path``.

    ``path`` in the result is relative to the folder root.  The line end
    and any byte-order mark are not part of ``value``; every other
    character, tabs and spaces included, is kept.
    """
    return (
        _scan(spark, path)
        .where(~_is_hidden(F.col("_metadata.file_name")))
        .select(_relative_path(spark, path, "_metadata.file_path").alias("path"), F.col("value"))
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, skipped)`` for every file under ``path``, those that the scan skips included.

    The files that are read come from the index that Spark builds for any scan, in
    parallel for large folders.
    """
    files = spark.createDataFrame([(file,) for file in _scan(spark, path).inputFiles()], "file string")
    read = files.select(_relative_path(spark, path, "file").alias("path"), F.lit(False).alias("skipped"))
    read = read.where(~_is_hidden(F.substring_index("path", "/", -1)))

    fs, qualified = _file_system(spark, path)
    # A checksummed local file system hides its own ".crc" files; list the
    # raw file system underneath so the audit sees every file.
    jvm = spark.sparkContext._jvm
    if jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(fs):
        fs = fs.getRawFileSystem()
    root = qualified.toUri().getPath().rstrip("/")
    names = "{" + ",".join("*/" * level + name for level in range(_levels(spark, path)) for name in ("[_.]*", "*._COPYING_")) + "}"
    skipped = {
        (posixpath.relpath(status.getPath().toUri().getPath(), root), True)
        for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(qualified, names)) or ()
        if status.isFile()
    }
    return read.unionByName(spark.createDataFrame(sorted(skipped), "path string, skipped boolean"))
