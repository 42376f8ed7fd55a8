"""Landed daily statements: file scan, parsing, quarantine and the landing screen.

A statement line has the regulator's 25 fields. The raw table keeps the file's
text types (``as_of_text``, the two S/N flags); ``statement_clean`` types them
and ``statement_rejects`` keeps the lines whose day cannot be parsed, so every
landed line is accounted for exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundspark.functions import exprs as X
from fundspark.functions.joins import broadcast_if_small

# Regulator field names of a statement file, in file order, with our column names.
FILE_FIELDS = [
    ("RUN_ADM", "manager_id", T.LongType()),
    ("NOM_ADM", "manager_name", T.StringType()),
    ("RUN_FM", "fund_id", T.LongType()),
    ("FECHA_INF", "as_of_text", T.StringType()),
    ("ACTIVO_TOT", "total_assets", T.DoubleType()),
    ("MONEDA", "currency", T.StringType()),
    ("PARTICIPES_INST", "inst_flag", T.StringType()),
    ("INVERSION_EN_FONDOS", "invested_in_funds", T.DoubleType()),
    ("SERIE", "series", T.StringType()),
    ("CUOTAS_APORTADAS", "units_in", T.DoubleType()),
    ("CUOTAS_RESCATADAS", "units_out", T.DoubleType()),
    ("CUOTAS_EN_CIRCULACION", "units", T.DoubleType()),
    ("VALOR_CUOTA", "nav", T.DoubleType()),
    ("PATRIMONIO_NETO", "net_assets", T.DoubleType()),
    ("NUM_PARTICIPES", "holders", T.LongType()),
    ("NUM_PARTICIPES_INST", "inst_holders", T.IntegerType()),
    ("FONDO_PEN", "pension_flag", T.StringType()),
    ("REM_FIJA", "fee_fixed", T.DoubleType()),
    ("REM_VARIABLE", "fee_variable", T.DoubleType()),
    ("GASTOS_AFECTOS", "expenses_subject", T.DoubleType()),
    ("GASTOS_NO_AFECTOS", "expenses_exempt", T.DoubleType()),
    ("COMISION_INVERSION", "commission_in", T.DoubleType()),
    ("COMISION_RESCATE", "commission_out", T.DoubleType()),
    ("FACTOR DE AJUSTE", "adj_factor", T.DoubleType()),
    ("FACTOR DE REPARTO", "dist_factor", T.DoubleType()),
]

FILE_SCHEMA = T.StructType([T.StructField(f, t, True) for f, _, t in FILE_FIELDS])
RAW_COLUMNS = [c for _, c, _ in FILE_FIELDS] + ["source_file"]

# Column order of a typed statement row.
CLEAN_COLUMNS = [
    "manager_id", "fund_id", "as_of", "total_assets", "currency", "has_institutional",
    "invested_in_funds", "series", "units_in", "units_out", "units", "nav", "net_assets",
    "holders", "inst_holders", "pension", "fee_fixed", "fee_variable", "expenses_subject",
    "expenses_exempt", "commission_in", "commission_out", "adj_factor", "dist_factor",
    "series_key",
]

# A landed file is a statement file when its name matches this and it is not a stub.
STATEMENT_FILE_PATTERN = r"^ffmm.*\.txt$"
MIN_FILE_BYTES = 1000


def read_statement_files(spark: SparkSession, path: str, glob: str = "ffmm*.txt",
                         encoding: str = "UTF-8", mode: str = "FAILFAST",
                         recursive: bool = False) -> DataFrame:
    """Scan ``;``-separated statement files into raw statement lines.

    The header is checked against the regulator's field names (a swapped or renamed
    column fails the read instead of being bound by position), fields are renamed
    once here, and each line carries the path of its file. With ``recursive`` the
    files of every subfolder are read too.
    """
    raw = (spark.read.schema(FILE_SCHEMA)
           .option("sep", ";").option("header", True).option("enforceSchema", False)
           .option("encoding", encoding).option("mode", mode)
           .option("pathGlobFilter", glob).option("recursiveFileLookup", recursive)
           .csv(path))
    return raw_from_file_frame(raw)


def raw_from_file_frame(raw: DataFrame) -> DataFrame:
    """Rename regulator fields to raw statement columns and attach the file path."""
    return raw.select(*[F.col(f"`{f}`").alias(c) for f, c, _ in FILE_FIELDS],
                      F.col("_metadata.file_path").alias("source_file"))


def statement_clean(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed statement rows of the lines whose statement day parses, with the raw columns to ``keep``.

    Flags map ``S``/``N`` to true/false (anything else is null), missing factors
    become 1, ``series_key`` is ``fund-series`` and the manager name and file path
    are dropped. Repeated lines stay repeated.
    """
    as_of = X.parse_compact_date("as_of_text")
    return (raw.where(as_of.isNotNull())
            .select(
                "manager_id", "fund_id", as_of.alias("as_of"), "total_assets", "currency",
                X.flag_s_n("inst_flag").alias("has_institutional"), "invested_in_funds",
                "series", "units_in", "units_out", "units", "nav", "net_assets", "holders",
                "inst_holders", X.flag_s_n("pension_flag").alias("pension"), "fee_fixed",
                "fee_variable", "expenses_subject", "expenses_exempt", "commission_in",
                "commission_out", X.null_to_one("adj_factor").alias("adj_factor"),
                X.null_to_one("dist_factor").alias("dist_factor"),
                X.series_key("fund_id", "series").alias("series_key"), *keep))


def statement_rejects(raw: DataFrame) -> DataFrame:
    """Lines whose statement day is not an exact ``yyyyMMdd`` calendar date.

    ``reason`` is ``null`` for a null or empty day text and ``invalid`` otherwise.
    """
    text = F.col("as_of_text")
    return (raw.where(X.parse_compact_date(text).isNull())
            .select("source_file", "fund_id", "series", "as_of_text",
                    F.when(text.isNull() | (text == ""), F.lit("null"))
                    .otherwise(F.lit("invalid")).alias("reason")))


def history_rows(clean: DataFrame) -> DataFrame:
    """Statement rows with exact repeats kept once.

    The deduplication combines map-side before its shuffle, so however many copies
    of one line land (a re-downloaded file, a repeated range), each input split
    sends a single copy; no task receives a hot group of repeats. The windows over
    a series then shuffle the deduplicated rows once more, by (fund_id, series).
    """
    return clean.distinct()


def landing_file_screen(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Manifest of landed files with a ``usable`` flag and the columns to ``keep``; nothing is deleted.

    A file is usable when its name is ``ffmm*.txt`` (case-sensitive) and it holds at
    least 1,000 bytes; ``reason`` is ``ok``, ``name`` or ``small``.
    """
    name = F.substring_index(F.col("path"), "/", -1)
    name_ok = F.coalesce(name.rlike(STATEMENT_FILE_PATTERN), F.lit(False))
    size_ok = F.coalesce(F.col("length") >= MIN_FILE_BYTES, F.lit(False))
    return landed.select(
        "file_id", "path", "length",
        (name_ok & size_ok).alias("usable"),
        F.when(~name_ok, F.lit("name")).when(~size_ok, F.lit("small"))
        .otherwise(F.lit("ok")).alias("reason"), *keep)


def usable_lines(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Raw lines of usable landed files (a semi-join on the file path)."""
    usable = (landing_file_screen(landed).where("usable")
              .select(F.col("path").alias("source_file")))
    return raw.join(broadcast_if_small(usable), "source_file", "left_semi")
