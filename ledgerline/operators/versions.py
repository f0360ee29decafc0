"""Product versions whose validity ranges overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days that one bin of the timeline covers.
BIN_DAYS = 366


def check_version_overlaps(products: DataFrame, bin_days: int = BIN_DAYS) -> DataFrame:
    """Pairs of versions of one raw product key that are valid on a common day.

    Ranges include both ends and a missing end is open. Repeated rows are one version;
    versions without key or start, or that end before they start, are left out.

    The timeline is cut into bins. A version looks for partners in every bin it reaches,
    but stands as a partner only in the bin it starts in, so each pair meets once and the
    versions of one product are spread over its bins.
    """
    def bin_of(day: Column) -> Column:
        return F.floor(F.unix_date(day) / bin_days)

    start, end = F.col("start"), F.col("end")
    versions = products.select("prd_key", "prd_id", F.to_date("prd_start_dt").alias("start"),
                               F.to_date("prd_end_dt").alias("end")).distinct()
    valid = versions.where(F.col("prd_key").isNotNull() & start.isNotNull() & (end.isNull() | (end >= start)))
    # An open version need not look beyond the last start of its product.
    reach = valid.groupBy("prd_key").agg(F.max("start").alias("last_start"))
    # In this order open ends come last and a missing id first.
    version = F.struct("start", end.isNull().alias("is_open"), "end", "prd_id")
    looking = valid.join(reach, "prd_key").select("prd_key", version.alias("first"), F.explode(
        F.sequence(bin_of(start), bin_of(F.least(end, F.col("last_start"))))).alias("bin"))
    standing = valid.select("prd_key", version.alias("second"), bin_of(start).alias("bin"))
    first, second = F.col("first"), F.col("second")
    pairs = looking.join(standing, ["prd_key", "bin"]).where(
        (first < second) & (first["end"].isNull() | (second["start"] <= first["end"])))
    days = F.date_diff(F.least(first["end"], second["end"]), second["start"]) + 1
    return pairs.select(
        "prd_key", *[F.col(f"{side}.{field}").alias(f"{side}_{field}")
                     for side in ("first", "second") for field in ("prd_id", "start", "end")],
        days.cast("long").alias("overlap_days"))
