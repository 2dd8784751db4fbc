"""Jobs that turn bordereau text files into triangles and cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.functions.partitioning import cut_lineage
from lossweave.operators import cells as C
from lossweave.session import fresh_path, output_root
from lossweave.sources import bordereau as B
from lossweave.sources import sinks
from lossweave.sources.tables import read_table
from lossweave.sources.triangles import latest_premium

KEYS = ("segment_id",)
LAGS = [f"lag_{i}" for i in range(1, B.N_LAGS + 1)]


def _ingest(lines: DataFrame, out_dir: str | None) -> DataFrame:
    spark = lines.sparkSession
    root = f"{out_dir or fresh_path(output_root(spark), "run")}/bordereau"
    classified = B.classify_lines(lines)
    sinks.write_parquet(B.quarantined_lines(classified, lines), f"{root}/quarantine")
    accepted = spark.read.parquet(sinks.write_parquet(B.accepted_rows(classified),
                                                      f"{root}/accepted"))
    for measure in ("rpt_loss", "paid_loss"):
        wide = accepted.where(F.col("measure") == measure).select(*KEYS, "ay", *LAGS)
        sinks.write_parquet(wide, f"{root}/{measure}")
    sinks.write_parquet(accepted.select(*KEYS, "measure", "ay", "source"), f"{root}/provenance")
    return accepted


def ingest_bordereau_text(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Parse the bordereau lines, write triangles, provenance and quarantine; return the rows.

    Writes under ``<out>/bordereau``: ``accepted`` (all typed rows), ``rpt_loss`` and
    ``paid_loss`` (wide triangles, ``ay`` a real column, no source), ``provenance``
    (segment, measure, ay, source) and ``quarantine`` (rejected files' lines with reasons).
    Every folder is replaced on a rerun.  Returns the accepted rows as read back.
    """
    return _ingest(read_table(spark, data_dir, "triangle_lines", list(B.LINE_COLUMNS)), out_dir)


def ingest_bordereau_files(spark: SparkSession, text_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """``ingest_bordereau_text`` for a folder of text files instead of a table of their lines."""
    return _ingest(cut_lineage(B.read_text_files(spark, text_dir)), out_dir)


def bordereau_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cells of accepted bordereau files with premium and paid loss attached."""
    accepted = ingest_bordereau_text(spark, data_dir, out_dir)
    premium = latest_premium(read_table(spark, data_dir, "earned_premium",
                                        ["segment_id", "ay", "premium", "as_of"]), KEYS)

    def cells(measure: str) -> DataFrame:
        wide = accepted.where(F.col("measure") == measure).select(*KEYS, "ay", *LAGS)
        long = C.unpivot_triangle(wide, KEYS, measure)
        return long.select(*KEYS, F.col("ay").alias("acc"), "dev", measure) \
            .where(F.col(measure).isNotNull())

    out = C.attach_paid(C.attach_premium(cells("rpt_loss"), premium, KEYS), cells("paid_loss"),
                        KEYS)
    return out.select(*KEYS, *C.CELL_COLUMNS)
