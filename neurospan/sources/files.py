"""Users' own files, read as tables: number files, classification files and text logs.

A path is a file or a folder of files. Where the files lie in folders named ``source=<name>`` (as
Spark writes partitions), that name is their source, exactly as given; else each file's own name is.

* Number files are CSV without a header: the row's number, its features, then any targets. Lines
  that begin with ``#`` are comments. An empty field is null; ``NaN`` and infinite values are kept.
* Classification files have white space between fields (see ``neurospan.sources.concepts``).
* Log files hold trials and searches (see ``neurospan.sources.logs``). A trial spans two lines, so
  lines are numbered by their place in the file, though large files are read in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from neurospan.context import checkpoint_dir, path_exists
from neurospan.operators.features import bounded_broadcast
from neurospan.sources import concepts, logs

DATA_FILES = "layout string, source string, number long, features array<double>, target array<double>"
LOGGED = ["kind", "log_file", "line", "seed", "stage", "comb", "widths", "activations", "eta", "decay", "momentum",
          "training_error", "validation_error", "test_error"]


def _read(reader: DataFrameReader, kind: str, path: str, columns: str, name: str) -> DataFrame:
    """The files at ``path`` with ``columns`` and, as ``name``, what each row's file is called."""
    if name in reader.format("text").load(path).columns:
        # with a schema, names like 007 stay text; an empty name is stored as a null
        rows = reader.schema(f"{columns}, {name} string").format(kind).load(path)
        return rows.withColumn(name, F.coalesce(name, F.lit("")))
    file_name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return reader.schema(columns).format(kind).load(path).withColumn(name, file_name)


def read_number_files(spark: SparkSession, path: str, n_features: int = 12, n_targets: int = 0) -> DataFrame:
    """Rows of number files: ``source``, ``number``, ``features`` and ``target`` (null without targets).

    A value that is not a number, or is missing at the end of a line, is null.
    """
    fields = [f"v{i}" for i in range(n_features + n_targets)]
    reader = spark.read.option("comment", "#").option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
    rows = _read(reader, "csv", path, ", ".join(f"{c} string" for c in ["number", *fields]), "source")
    values = [F.col(c).try_cast("double") for c in fields]
    target = F.array(*values[n_features:]) if n_targets else F.lit(None)
    return rows.select("source", F.col("number").try_cast("long").alias("number"),
                       F.array(*values[:n_features]).alias("features"), target.cast("array<double>").alias("target"))


def read_concept_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of classification files that parse: ``source``, ``number`` (from the tag), ``features`` and
    ``target``."""
    lines = _read(spark.read.option("lineSep", "\n"), "text", path, "value string", "source")
    parsed = concepts.classify_lines(lines.withColumnRenamed("value", "line")).where("reason is null")
    return parsed.select(
        "source", F.regexp_extract("tag", "([0-9]+)$", 1).try_cast("long").alias("number"),
        F.array(*[F.col(c).cast("double") for c in concepts.FEATURE_COLUMNS]).alias("features"),
        F.array(F.col("target").cast("double")).alias("target"))


def read_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """All data files of a folder with any of the sub-folders ``labelled``, ``blind`` and ``concept``.

    Returns ``layout`` (the sub-folder), ``source``, ``number``, ``features`` and ``target``.
    """
    readers = {"labelled": lambda p: read_number_files(spark, p, n_targets=3),
               "blind": lambda p: read_number_files(spark, p), "concept": lambda p: read_concept_files(spark, p)}
    found = spark.createDataFrame([], DATA_FILES)
    for layout, read in readers.items():
        if path_exists(spark, f"{folder}/{layout}"):
            found = found.unionByName(read(f"{folder}/{layout}").withColumn("layout", F.lit(layout)))
    return found


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``log_file``, ``line_no`` (from 1) and ``text`` of every line. Only a line feed ends a line.

    Spark reads a large file in pieces. Lines are numbered within their piece, and the numbers of
    lines in the pieces before it are added.
    """
    lines = _read(spark.read.option("lineSep", "\n"), "text", path, "value string", "log_file")
    checkpoint_dir(spark)
    piece = ["file", "start"]
    lines = lines.select("log_file", F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id")).checkpoint()
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy(*piece).agg(F.min("id").alias("first"), F.count("*").alias("n")).select(
        *piece, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(bounded_broadcast(pieces), piece).select("log_file", (F.col("id") + F.col("shift")).alias("line_no"), "text")


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Logged trials and searches of a folder with the sub-folders ``trial`` and ``search``.

    Returns one row per record with its ``kind``, ``log_file`` and ``line`` (where it begins); what a
    kind doesn't log is null.
    """
    parsers = {"trial": logs.parse_trial_records, "search": logs.parse_search_records}
    found = None
    for kind, parse in parsers.items():
        if path_exists(spark, f"{folder}/{kind}"):
            lines = read_lines(spark, f"{folder}/{kind}").withColumn("kind", F.lit(kind))
            records = parse(lines).withColumnRenamed("line_no", "line").withColumn("kind", F.lit(kind))
            found = records if found is None else found.unionByName(records, allowMissingColumns=True)
    if found is None:
        raise FileNotFoundError(f"{folder} has neither a folder trial nor a folder search")
    return found.select(*LOGGED)
