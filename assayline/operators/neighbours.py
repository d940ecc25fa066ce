"""Each reading beside the latest earlier one of another machine at the same site.

This is an as-of join of a table with itself.  Readings of a site at one instant are gathered in a row; a window over a
site's instants then carries the last one forward, and, as that may hold nothing but the machine's own reading, the
last one before it that holds more.  A neighbour may only be so old, so the windows cover an hour of a site each, with
the instants just before it as context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.sqltext import with_layers
from assayline.functions.texts import stripped
from assayline.operators.sequences import UNIQUE_LAYERS

BLOCK_SECONDS = 3600


def reading_vs_neighbour(unique_readings: DataFrame, max_age_seconds: int = 900) -> DataFrame:
    """How far each temperature lies above its machine's mean, beside the same figure of its neighbour.

    The neighbour is the latest reading of another machine at the site, at most ``max_age_seconds`` earlier; of several
    machines at that instant, the one with the smallest id.  Readings without a site have none.
    """
    measured = unique_readings.where("temperature_c IS NOT NULL")
    means = measured.groupBy("machine_id").agg(F.avg("temperature_c").alias("_mean"))
    risen = measured.join(means, "machine_id").select(
        stripped(F.col("site")).alias("site_key"), F.unix_micros("reading_timestamp").alias("at"),
        F.struct("machine_id", (F.col("temperature_c") - F.col("_mean")).alias("rise")).alias("reading"))
    width, age = max(BLOCK_SECONDS, max_age_seconds) * 1_000_000, max_age_seconds * 1_000_000
    block = F.floor(F.col("at") / width)
    # At most as many readings as the site has machines.
    instants = risen.where("site_key IS NOT NULL").groupBy("site_key", "at").agg(F.array_sort(F.collect_list("reading")).alias("all"))
    blocks = F.array_compact(F.array(block, F.when(F.col("at") >= (block + 1) * width - age, block + 1)))
    placed = instants.withColumn("own", block).withColumn("block", F.explode(blocks)).withColumn(
        "here", F.struct("at", F.slice("all", 1, 2).alias("first")))

    in_time = Window.partitionBy("site_key", "block").orderBy("at")
    only = F.when(F.size("all") == 1, F.col("all")[0]["machine_id"])
    last = placed.withColumns({"last": F.lag("here").over(in_time), "only": only, "last_only": F.lag(only).over(in_time)})
    changed = F.when(F.col("only").isNull() | ~F.col("only").eqNullSafe(F.col("last_only")), F.col("last"))
    before = last.withColumn("other", F.last(changed, ignorenulls=True).over(in_time)).withColumn("before", F.lag("other").over(in_time))

    def neighbour(instant: str) -> Column:
        first = F.filter(F.col(instant)["first"], lambda r: r["machine_id"] != F.col("reading.machine_id"))
        return F.when(F.size(first) > 0, F.struct(F.col(instant)["at"].alias("at"), first[0].alias("r")))

    paired = before.where("own = block").select("site_key", "at", "last", "before", F.explode("all").alias("reading")).withColumn(
        "near", F.coalesce(neighbour("last"), neighbour("before")))
    near = F.when(F.col("at") - F.col("near.at") <= age, F.col("near"))
    alone = risen.where("site_key IS NULL").select("site_key", "at", "reading", F.lit(None).cast(paired.schema["near"].dataType).alias("near"))
    return paired.select("site_key", "at", "reading", near.alias("near")).union(alone).select(
        "reading.machine_id", F.timestamp_micros("at").alias("reading_timestamp"), "site_key", F.col("reading.rise").alias("temp_rise"),
        F.col("near.r.machine_id").alias("neighbour_id"), F.timestamp_micros("near.at").alias("neighbour_time"),
        F.col("near.r.rise").alias("neighbour_rise"))


# Specification SQL (DuckDB over the raw tables).
READING_VS_NEIGHBOUR_SQL = with_layers(*UNIQUE_LAYERS, ("risen", """
SELECT machine_id, reading_timestamp, trim(site) AS site_key,
       temperature_c - avg(temperature_c) OVER (PARTITION BY machine_id) AS temp_rise
FROM unique_readings WHERE temperature_c IS NOT NULL"""), select="""
SELECT r.machine_id, r.reading_timestamp, r.site_key, r.temp_rise, n.machine_id AS neighbour_id,
       n.reading_timestamp AS neighbour_time, n.temp_rise AS neighbour_rise
FROM risen r LEFT JOIN risen n ON n.site_key = r.site_key AND n.machine_id <> r.machine_id
     AND n.reading_timestamp < r.reading_timestamp AND n.reading_timestamp >= r.reading_timestamp - INTERVAL 900 SECOND
QUALIFY row_number() OVER (PARTITION BY r.machine_id, r.reading_timestamp ORDER BY n.reading_timestamp DESC, n.machine_id) = 1""")
