"""What landed, whether it is whole, and how invoices spread over landed files.

The exporter's manifest says how many lines it wrote to each copy of a file.  Copies
are compared with it before they may replace what the raw zone holds, since a copy cut
off on the way looks just like a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import normalize_country
from tillhouse.operators.cleaning import current_rows
from tillhouse.operators.joins import join_small
from tillhouse.schema import BATCH_COLUMNS, RAW_COLUMNS
from tillhouse.session import checkpoint_root, scratch_folder
from tillhouse.sources import raw_zone, tables

COPY = [*BATCH_COLUMNS, "landed_at"]


def compare_with_manifest(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every copy of a file with its exported and landed lines and a status.

    A copy is a (dt, source_file, landed_at) of either table, nulls matching.  The first
    status that applies counts: ``missing`` (never landed), ``unlisted`` (not in the
    manifest), ``truncated``, ``surplus``, ``complete``.  Of several manifest rows for a
    copy the highest export_id counts.
    """
    export = F.struct("export_id", "line_count")
    sides = lines.select(*COPY, F.lit(1).alias("line"), F.lit(None).cast(manifest.select(export).schema[0].dataType).alias("export"))
    sides = sides.unionByName(manifest.select(*COPY, F.lit(0).alias("line"), export.alias("export")))
    copies = sides.groupBy(*COPY).agg(F.sum("line").alias("landed_lines"), F.max("export").alias("export"))
    exported, landed = F.col("export.line_count"), F.col("landed_lines")
    status = (
        F.when(F.col("landed_at").isNull(), "missing")
        .when(exported.isNull(), "unlisted")
        .when(landed < exported, "truncated")
        .when(landed > exported, "surplus")
        .otherwise("complete")
    )
    return copies.select(*COPY, exported.cast("long").alias("exported_lines"), "landed_lines", status.alias("status"))


def latest_whole_copies(copies: DataFrame) -> DataFrame:
    """Of each file, the latest copy that may be used (whole, or not in the manifest)."""
    whole = copies.where(F.col("status").isin("complete", "unlisted"))
    latest = whole.groupBy(*BATCH_COLUMNS).agg(F.max(F.struct("landed_at", "landed_lines")).alias("copy"))
    return latest.select(*BATCH_COLUMNS, "copy.*")


def incomplete_files(copies: DataFrame) -> DataFrame:
    """Files whose latest landed copy is not whole, with what was exported and landed."""
    landed = copies.where("landed_at is not null")
    latest = landed.groupBy(*BATCH_COLUMNS).agg(F.max(F.struct("landed_at", "exported_lines", "landed_lines", "status")).alias("copy"))
    return latest.select(*BATCH_COLUMNS, "copy.*").where(F.col("status").isin("truncated", "surplus"))


def land_verified(lines: DataFrame, manifest: DataFrame, raw_root: str) -> tuple[DataFrame, DataFrame]:
    """Land each file's latest whole copy into the raw zone; return the copies used and
    the files whose latest copy is incomplete.

    A file whose latest whole copy is empty loses the lines that an earlier landing left
    in the zone.  A file without a whole copy stays as it is.
    """
    checkpoint_root(lines.sparkSession)
    copies = compare_with_manifest(lines, manifest).checkpoint()
    used = latest_whole_copies(copies).checkpoint()
    raw_zone.land_raw(
        join_small(lines, used.select(*COPY), COPY, "left_semi"), raw_root, empty_files=used.where("landed_lines = 0")
    )
    return used, incomplete_files(copies)


def land_verified_files(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Land the stored copies of a data folder, verified, and read the zone back with each
    file's landing time.  Files with an incomplete latest copy are written beside the
    zone, in ``incomplete_files``."""
    base = (base or scratch_folder(spark, "verified-zone")).rstrip("/")
    used, incomplete = land_verified(tables.invoice_lines(spark, root), tables.export_manifest(spark, root), f"{base}/raw")
    incomplete.write.mode("append").parquet(f"{base}/incomplete_files")
    zone = raw_zone.read_raw_zone(spark, f"{base}/raw")
    return join_small(zone, used.select(*COPY), BATCH_COLUMNS).select(*RAW_COLUMNS, *COPY)


def landing_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Every landed or expected copy of a file against the exporter's line count."""
    return compare_with_manifest(tables.invoice_lines(spark, root), tables.export_manifest(spark, root))


def split_invoices(lines: DataFrame) -> DataFrame:
    """Invoices with lines in several files: their files, batch dates and lines.

    Case and surrounding spaces of the invoice do not matter; blank ones are left out.
    Lines are first counted per file, so an invoice costs a row per file that has it.
    """
    named = lines.withColumn("invoice", normalize_country("invoice")).where("invoice <> ''")
    per_file = named.groupBy("invoice", *BATCH_COLUMNS).agg(F.count("*").alias("lines"))
    per_date = per_file.groupBy("invoice", "dt").agg(F.count("*").alias("files"), F.sum("lines").alias("lines"))
    return (
        per_date.groupBy("invoice")
        .agg(
            F.sum("files").alias("files"), F.count("*").alias("batch_dates"), F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"), F.sum("lines").alias("lines"),
        )
        .where("files > 1")
    )


def invoice_split_across_files(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose current lines, follow-up lines included, lie in several files."""
    columns = ["invoice", *COPY]
    both = tables.invoice_lines(spark, root).select(*columns).unionByName(tables.followup_lines(spark, root).select(*columns))
    return split_invoices(current_rows(both))


LANDING_COMPLETENESS_SQL = """
WITH l AS (SELECT dt, source_file, landed_at, count(*) AS n FROM invoice_lines GROUP BY ALL),
m AS (SELECT dt, source_file, landed_at, arg_max(line_count, export_id) AS lines FROM export_manifest GROUP BY ALL),
k AS (SELECT dt, source_file, landed_at FROM l UNION SELECT dt, source_file, landed_at FROM m)
SELECT k.dt, k.source_file, k.landed_at, m.lines AS exported_lines, coalesce(l.n, 0) AS landed_lines,
       CASE WHEN k.landed_at IS NULL THEN 'missing' WHEN m.lines IS NULL THEN 'unlisted'
            WHEN coalesce(l.n, 0) < m.lines THEN 'truncated' WHEN coalesce(l.n, 0) > m.lines THEN 'surplus'
            ELSE 'complete' END AS status
FROM k
LEFT JOIN l ON l.dt = k.dt AND l.source_file = k.source_file AND l.landed_at IS NOT DISTINCT FROM k.landed_at
LEFT JOIN m ON m.dt = k.dt AND m.source_file = k.source_file AND m.landed_at IS NOT DISTINCT FROM k.landed_at"""

LAND_VERIFIED_FILES_SQL = "WITH c AS (" + LANDING_COMPLETENESS_SQL + """),
u AS (SELECT dt, source_file, max(landed_at) AS landed_at FROM c WHERE status IN ('complete', 'unlisted') GROUP BY ALL)
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, dt, source_file, landed_at
FROM invoice_lines SEMI JOIN u USING (dt, source_file, landed_at)"""

INVOICE_SPLIT_ACROSS_FILES_SQL = """
WITH b AS (SELECT invoice, dt, source_file, landed_at FROM invoice_lines
           UNION ALL SELECT invoice, dt, source_file, landed_at FROM followup_lines),
c AS (SELECT upper(trim(invoice, ' ')) AS invoice, dt, source_file FROM b
      WHERE landed_at = (SELECT max(landed_at) FROM b x WHERE x.dt = b.dt AND x.source_file = b.source_file))
SELECT invoice, count(DISTINCT (dt, source_file)) AS files, count(DISTINCT dt) AS batch_dates, min(dt) AS first_dt,
       max(dt) AS last_dt, count(*) AS lines
FROM c WHERE invoice <> '' GROUP BY invoice HAVING count(DISTINCT (dt, source_file)) > 1"""
