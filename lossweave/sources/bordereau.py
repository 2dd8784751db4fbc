"""Bordereau text files: one accident year per line, as whitespace-separated whole numbers.

A good line holds an accident year, the cumulative amounts at lags 1 to 10 and a source year,
separated by runs of spaces or tabs, with optional padding.  A file is accepted only when all
its non-blank lines are good and no accident year appears twice; otherwise every line of it is
quarantined with a reason.  Files are small (one line per accident year), so the per-file
checks are windows over one file's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_LAGS = 10
N_TOKENS = N_LAGS + 2
INTEGER = r"^-?[0-9]+$"
LINE_COLUMNS = ("file_name", "line_no", "value")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text files under ``folder``: ``file_name, line_no, value``.

    ``file_name`` is the path below ``folder``; lines are numbered from 1.  A large file may be
    read in several blocks: they are put in order by where they begin.
    """
    path = F.try_url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        path.alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), "value")
    order = Window.partitionBy("_path").orderBy("_block", "_at")
    below = "/" + folder.rstrip("/").rpartition("/")[2] + "/"
    return lines.select(F.substring_index("_path", below, -1).alias("file_name"),
                        F.row_number().over(order).alias("line_no"), "value")


def tokenized_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with segment, measure and tokens; repeated (file, line) rows once."""
    text = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    return (lines.select(*LINE_COLUMNS).dropDuplicates(["file_name", "line_no"])
            .withColumn("_text", text)
            .where(F.col("_text") != "")
            .select("file_name", "line_no",
                    F.regexp_extract("file_name", r"seg([0-9]+)", 1).try_cast("bigint")
                    .alias("segment_id"),
                    F.regexp_extract("file_name", r"_(rpt_loss|paid_loss)\.txt$", 1)
                    .alias("measure"),
                    F.split(F.col("_text"), r"[ \t]+").alias("tokens")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its own problem (``reason``) and whether its file is accepted.

    Reasons: ``token_count`` (not exactly 12 tokens), ``not_integer`` (a token that is not a
    whole number), ``year_out_of_range`` (of the accident or source year),
    ``bad_file_name`` (no segment or measure in the name), ``duplicate_year``
    (the accident year appears on another line of the file).
    """
    tok = tokenized_lines(lines)
    year = F.when(F.col("tokens")[0].rlike(INTEGER), F.col("tokens")[0].try_cast("int"))
    per_file = Window.partitionBy("file_name")
    per_year = Window.partitionBy("file_name", "_year")
    reason = (F.when(F.col("segment_id").isNull() | (F.col("measure") == ""),
                     F.lit("bad_file_name"))
              .when(F.size("tokens") != N_TOKENS, F.lit("token_count"))
              .when(~F.forall("tokens", lambda t: t.rlike(INTEGER)), F.lit("not_integer"))
              .when(year.isNull() | F.col("tokens")[N_TOKENS - 1].try_cast("int").isNull(),
                    F.lit("year_out_of_range"))
              .when(F.count(F.lit(1)).over(per_year) > 1, F.lit("duplicate_year")))
    classified = tok.withColumn("_year", year).withColumn("reason", reason)
    return classified.withColumn(
        "file_accepted", F.count(F.col("reason")).over(per_file) == 0)


def accepted_rows(classified: DataFrame) -> DataFrame:
    """One typed row per line of an accepted file: segment, measure, ay, lags, source."""
    ok = classified.where(F.col("file_accepted"))
    lags = [F.col("tokens")[i].cast("double").alias(f"lag_{i}") for i in range(1, N_LAGS + 1)]
    return ok.select("segment_id", "measure", F.col("tokens")[0].cast("int").alias("ay"), *lags,
                     F.col("tokens")[N_TOKENS - 1].cast("int").alias("source"))


def quarantined_lines(classified: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of rejected files: file name, line number, raw text and reason.

    Lines that are good themselves carry ``file_rejected``.
    """
    bad = classified.where(~F.col("file_accepted")).select(
        "file_name", "line_no", F.coalesce("reason", F.lit("file_rejected")).alias("reason"))
    raw = lines.select(*LINE_COLUMNS).dropDuplicates(["file_name", "line_no"])
    return bad.join(raw, ["file_name", "line_no"]).select("file_name", "line_no", "value",
                                                           "reason")
