"""Delimited text feeds: read as text, bind the columns of each file by its own header."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PART = r"/part-[^/]*$"


class DeliveredFile(NamedTuple):
    uri: str
    path: str
    columns: tuple[str, ...]  # its header in lower case

    def unknown(self, known) -> list[str]:
        return [c for c in self.columns if c not in known]


def _header(spark: SparkSession, sep: str, encoding: str, uri: str) -> DeliveredFile:
    """Read the first line of a file from any store that Spark reaches, packed or not."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, encoding))
    try:
        line = (lines.readLine() or "").removeprefix("\ufeff")
    finally:
        lines.close()
    return DeliveredFile(uri, path.toString(), tuple(c.strip().lower() for c in next(csv.reader([line], delimiter=sep), [])))


def delivered_files(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8") -> list[DeliveredFile]:
    """The files under a path with their headers; a path that does not exist is an error."""
    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(partial(_header, spark, sep, encoding), sorted(spark.read.text(path).inputFiles())))


def source_file() -> Column:
    """The delivered file of a row; the part files of a folder that Spark wrote count as one."""
    return F.regexp_replace(F.input_file_name(), _PART, "")


def by_source(files: list[DeliveredFile]) -> dict[str, list[DeliveredFile]]:
    """The files by what :func:`source_file` calls them."""
    out = defaultdict(list)
    for f in files:
        out[re.sub(_PART, "", f.uri)].append(f)
    return dict(out)


def read_files(spark: SparkSession, files: list[DeliveredFile], sep: str = ";", encoding: str = "UTF-8",
               multi_line: bool = False) -> DataFrame:
    """The rows of files with headers, every column as text.

    Columns bind by lower-case name in each file, whatever their order there; an empty
    unquoted field is NULL.  No type inference: a code such as ``036`` keeps its leading
    zero.  If the files do not all have the same columns, ``supplied`` lists those of the
    row's file, and the others are NULL.
    """
    headers = defaultdict(list)
    for f in files:
        if f.columns:
            headers[f.columns].append(f.path)
    mixed = len({frozenset(h) for h in headers}) > 1
    frames = []
    for columns, paths in headers.items():
        df = (
            spark.read.schema(", ".join(f"`{c}` string" for c in columns)).option("header", True).option("sep", sep)
            .option("encoding", encoding).option("quote", '"').option("escape", '"')
            .option("multiLine", multi_line).option("mode", "FAILFAST").csv(paths)
        )
        frames.append(df.withColumn("supplied", F.array(*map(F.lit, columns))) if mixed else df)
    if not frames:
        raise ValueError("no file has a header")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def read_delimited(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8",
                   multi_line: bool = False) -> DataFrame:
    """Read a delimited file, or all files of a folder, as :func:`read_files` does."""
    return read_files(spark, delivered_files(spark, path, sep, encoding), sep, encoding, multi_line)


def write_delimited(df: DataFrame, path: str, sep: str = ";", encoding: str = "UTF-8",
                    line_sep: str = "\n", upper_header: bool = False) -> None:
    """Write a headed delimited folder; text is written exactly, blanks included."""
    out = df.select(*[F.col(c).alias(c.upper() if upper_header else c) for c in df.columns])
    (out.write.mode("overwrite").option("header", True).option("sep", sep).option("encoding", encoding)
     .option("quote", '"').option("escape", '"').option("lineSep", line_sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
