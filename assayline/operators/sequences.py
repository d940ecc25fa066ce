"""Per-machine sequences: repeated deliveries, gaps, fault episodes and site history.

Fault episodes are found within blocks of time and joined across their borders.
Site runs and previous readings come from ``label_runs`` and ``previous_in_group``:
ordinary machines use one window each, while machines too large for one task are
handled through positions.  So no task ever holds a whole hot machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.grading import is_status
from assayline.functions.texts import stripped
from assayline.functions.times import seconds_between
from assayline.operators.ordering import BLOCK, join_pieces, label_runs, mark_pieces, previous_in_group, time_block
from assayline.schemas import CLEAN_READING_COLUMNS
from assayline.functions.sqltext import with_layers
from assayline.operators.cleaning import CLEAN_READINGS_LAYER

# Columns that break ties between copies of one reading, after the arrival time.
COPY_TIEBREAK = [
    "status", "error_code", "site", "model", "temperature_c", "vibration_mm_s",
    "power_draw_kw", "throughput_samples_hr",
]

SEQUENCE_HOURS = 24         # after a fault episode in which another one counts as following it


def deduplicate_readings(readings: DataFrame, placed_by: Sequence[str] = (), columns: Sequence[str] = ()) -> DataFrame:
    """One row per (machine_id, reading_timestamp): the earliest-arrived copy.

    ``min`` over a struct compares field by field with NULL first, which is the
    tie-break order; it aggregates map-side, so repeated copies shrink before
    the shuffle.  ``placed_by`` names columns that follow from the key and by which
    the rows are distributed already: they are kept, and spare the shuffle.
    ``columns`` names those wanted beside the key, if not all: a column of the chosen copy
    depends only on those before it in the tie-break order, so later ones are not read.
    """
    rest = ["_ingested_at"] + COPY_TIEBREAK
    compared = rest[:1 + max(map(rest.index, columns))] if columns else rest
    keyed = readings.where(F.col("machine_id").isNotNull() & F.col("reading_timestamp").isNotNull())
    first = keyed.groupBy(*placed_by, "machine_id", "reading_timestamp").agg(F.min(F.struct(*compared)).alias("_c"))
    return first.select(*placed_by, *[
        F.col(c) if c in ("machine_id", "reading_timestamp") else F.col(f"_c.{c}").alias(c)
        for c in CLEAN_READING_COLUMNS if not columns or c in ("machine_id", "reading_timestamp", *columns)
    ])


def unique_in_blocks(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the unique readings, distributed by machine and block of time.

    One shuffle and one sort then serve both the choice of copies and the search for runs of readings.
    """
    keyed = readings.where(F.col("machine_id").isNotNull() & F.col("reading_timestamp").isNotNull())
    blocked = keyed.withColumn(BLOCK, time_block(F.col("reading_timestamp")))
    return deduplicate_readings(blocked.repartition(BLOCK, "machine_id"), [BLOCK], columns)


def reading_key_conflicts(readings: DataFrame) -> DataFrame:
    """Keys delivered more than once, with the number of copies and of distinct versions."""
    version = F.struct("site", "model", "temperature_c", "vibration_mm_s", "power_draw_kw",
                       "throughput_samples_hr", "status", "error_code")
    return (
        readings.where(F.col("machine_id").isNotNull() & F.col("reading_timestamp").isNotNull())
        .groupBy("machine_id", "reading_timestamp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("_ingested_at").alias("first_ingested"),
            F.max("_ingested_at").alias("last_ingested"),
        )
        .where(F.col("copies") > 1)
    )


def _in_time() -> list:
    return [F.col("reading_timestamp").asc_nulls_last()]


def silent_gaps(readings: DataFrame, min_gap_seconds: float = 900, sizes: DataFrame | None = None) -> DataFrame:
    """Consecutive distinct reading times of a machine more than ``min_gap_seconds`` apart.

    ``sizes`` (per machine_id, an upper bound ``count`` such as raw row counts)
    spares counting the distinct times to find machines too large for one task.
    """
    times = (
        readings.where(F.col("machine_id").isNotNull() & F.col("reading_timestamp").isNotNull())
        .select("machine_id", "reading_timestamp").distinct()
    )
    paired = previous_in_group(times, ["machine_id"], _in_time(), "reading_timestamp", ["reading_timestamp"],
                               sizes=sizes)
    gap = seconds_between(F.col("reading_timestamp"), F.col("prev_reading_timestamp"))
    return paired.where(gap > min_gap_seconds).select(
        "machine_id",
        F.col("prev_reading_timestamp").alias("gap_start"),
        F.col("reading_timestamp").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def error_episodes(unique_readings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive 'error' readings per machine, from de-duplicated readings."""
    failing = unique_readings.select("*", is_status(F.col("status"), "error").alias("_failing"))
    pieces = mark_pieces(failing, "_failing").groupBy(BLOCK, "machine_id", "_piece", "_edge", "_failing", "error_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("reading_timestamp").alias("_first"),
        F.max("reading_timestamp").alias("_last"),
    )
    runs = join_pieces(pieces.where(F.col("_failing") | F.col("_edge")), "_failing").where("_failing")
    # Counts per (episode, code), then the episode from its code rows; the most
    # frequent code is the smallest (-count, code) among non-NULL codes.
    episode = ["machine_id", "_home", "_run"]
    per_code = runs.groupBy(*episode, "error_code").agg(
        F.sum("_n").alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    top = F.when(F.col("error_code").isNotNull(),
                 F.struct((-F.col("_n")).alias("n"), F.col("error_code").alias("code")))
    return per_code.groupBy(*episode).agg(
        F.min("_first").alias("episode_start"),
        F.max("_last").alias("episode_end"),
        F.sum("_n").alias("error_readings"),
        F.min(top).alias("_top"),
    ).select("machine_id", "episode_start", "episode_end", "error_readings", F.col("_top.code").alias("error_code"))


def mean_time_between_failures(episodes: DataFrame) -> DataFrame:
    """Per machine: episodes, first failure and mean hours between consecutive episode starts."""
    return episodes.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.min("episode_start").alias("first_failure"),
        F.max("episode_start").alias("_last"),
    ).select(
        "machine_id", "episodes", "first_failure",
        F.when(F.col("episodes") > 1,
               seconds_between(F.col("_last"), F.col("first_failure")) / F.lit(3600.0) / (F.col("episodes") - 1))
        .alias("mtbf_hours"),
    )


def fault_sequences(episodes: DataFrame, window_hours: int = SEQUENCE_HOURS) -> DataFrame:
    """Per ordered pair of fault codes, how often the second follows the first within ``window_hours``, and its lift.

    An episode is followed by a code if the machine has an episode of that code that starts after its end and
    within the window.  Starts are grouped into spans as long as the window: the last start in the span of the
    episode's end and the first one in the next span decide, so episodes are never paired with each other.
    """
    span = window_hours * 3_600_000_000
    coded = episodes.where(F.col("error_code").isNotNull()).select(
        "machine_id", "error_code", F.unix_micros("episode_start").alias("_start"), F.unix_micros("episode_end").alias("_end"))
    number = F.floor(F.col("_start") / F.lit(span)).cast("long")
    in_span = F.struct(number.alias("span"), F.col("_start").alias("last"), F.lit(None).cast("long").alias("first"))
    in_next = F.struct((number - 1).alias("span"), F.lit(None).cast("long").alias("last"), F.col("_start").alias("first"))
    starts = coded.select("machine_id", F.col("error_code").alias("next_code"), F.inline(F.array(in_span, in_next))).groupBy(
        "machine_id", "next_code", "span").agg(F.max("last").alias("last"), F.min("first").alias("first"))
    ended = coded.select("machine_id", F.col("error_code").alias("first_code"), "_end",
                         F.floor(F.col("_end") / F.lit(span)).cast("long").alias("span"))
    follows = (F.col("last") > F.col("_end")) | (F.col("first") <= F.col("_end") + span)
    pairs = ended.join(starts, ["machine_id", "span"]).where(follows).groupBy("first_code", "next_code").agg(
        F.count(F.lit(1)).alias("followed"))
    totals = coded.groupBy(F.col("error_code").alias("first_code")).agg(F.count(F.lit(1)).alias("_episodes"))
    follow_rate = F.col("followed") / F.col("_episodes")
    usual_rate = F.sum("followed").over(Window.partitionBy("next_code")) / totals.select(F.sum("_episodes")).scalar()
    return pairs.join(totals, "first_code").select(
        "first_code", "next_code", "followed", follow_rate.alias("follow_rate"), usual_rate.alias("usual_rate"),
    ).withColumn("lift", F.col("follow_rate") / F.col("usual_rate"))


def machine_site_history(unique_readings: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive readings reporting the same trimmed site, as validity intervals
    (``sizes`` as in ``silent_gaps``)."""
    keyed = unique_readings.withColumn("site_key", stripped(F.col("site")))
    runs = (
        label_runs(keyed, ["machine_id"], _in_time(), "reading_timestamp", "site_key", sizes=sizes)
        .groupBy("machine_id", "site_key", "_run")
        .agg(F.min("reading_timestamp").alias("valid_from"), F.count(F.lit(1)).alias("readings"))
    )
    following = Window.partitionBy("machine_id").orderBy("valid_from")
    return runs.select(
        "machine_id", "site_key", "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        "readings",
    )


# Specification SQL (DuckDB over the raw tables), written with plain per-machine windows.
DEDUPLICATE_READINGS_BODY = """
SELECT machine_id, site, model, reading_timestamp, temperature_c, vibration_mm_s, power_draw_kw,
       throughput_samples_hr, status, error_code, _ingested_at
FROM (SELECT *, row_number() OVER (
                    PARTITION BY machine_id, reading_timestamp
                    ORDER BY _ingested_at NULLS FIRST, status NULLS FIRST, error_code NULLS FIRST, site NULLS FIRST,
                             model NULLS FIRST, temperature_c NULLS FIRST, vibration_mm_s NULLS FIRST,
                             power_draw_kw NULLS FIRST, throughput_samples_hr NULLS FIRST) AS rn
      FROM clean_readings WHERE machine_id IS NOT NULL AND reading_timestamp IS NOT NULL)
WHERE rn = 1"""

UNIQUE_LAYERS = (CLEAN_READINGS_LAYER, ("unique_readings", DEDUPLICATE_READINGS_BODY))

DEDUPLICATE_READINGS_SQL = with_layers(*UNIQUE_LAYERS, select="SELECT * FROM unique_readings")

READING_KEY_CONFLICTS_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT machine_id, reading_timestamp, count(*) AS copies,
       count(DISTINCT row(site, model, temperature_c, vibration_mm_s, power_draw_kw, throughput_samples_hr,
                          status, error_code)) AS versions,
       min(_ingested_at) AS first_ingested, max(_ingested_at) AS last_ingested
FROM clean_readings WHERE machine_id IS NOT NULL AND reading_timestamp IS NOT NULL
GROUP BY machine_id, reading_timestamp HAVING count(*) > 1""")

SILENT_GAPS_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT machine_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM (SELECT machine_id, lag(reading_timestamp) OVER (PARTITION BY machine_id ORDER BY reading_timestamp) AS gap_start,
             reading_timestamp AS gap_end
      FROM (SELECT DISTINCT machine_id, reading_timestamp FROM clean_readings
            WHERE machine_id IS NOT NULL AND reading_timestamp IS NOT NULL))
WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 > 900""")

ERROR_EPISODES_BODY = """
SELECT e.machine_id, e.episode_start, e.episode_end, e.error_readings, c.error_code
FROM (SELECT machine_id, run, min(reading_timestamp) AS episode_start, max(reading_timestamp) AS episode_end,
             count(*) AS error_readings
      FROM runs GROUP BY machine_id, run) e
LEFT JOIN (SELECT machine_id, run, error_code FROM (
               SELECT machine_id, run, error_code,
                      row_number() OVER (PARTITION BY machine_id, run ORDER BY count(*) DESC, error_code) AS k
               FROM runs WHERE error_code IS NOT NULL GROUP BY machine_id, run, error_code)
           WHERE k = 1) c ON c.machine_id = e.machine_id AND c.run = e.run"""

RUNS_LAYER = ("runs", """
SELECT *, idx - row_number() OVER (PARTITION BY machine_id ORDER BY reading_timestamp) AS run
FROM (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY reading_timestamp) AS idx FROM unique_readings)
WHERE status = 'error'""")

EPISODE_LAYERS = UNIQUE_LAYERS + (RUNS_LAYER, ("error_episodes", ERROR_EPISODES_BODY))

ERROR_EPISODES_SQL = with_layers(*EPISODE_LAYERS, select="SELECT * FROM error_episodes")

MEAN_TIME_BETWEEN_FAILURES_SQL = with_layers(*EPISODE_LAYERS, select="""
SELECT machine_id, count(*) AS episodes, min(episode_start) AS first_failure,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(episode_start)) - epoch_us(min(episode_start)))
                                   / 3600000000.0 / (count(*) - 1) END AS mtbf_hours
FROM error_episodes GROUP BY machine_id""")

FAULT_SEQUENCES_SQL = with_layers(
    *EPISODE_LAYERS,
    ("coded", "SELECT * FROM error_episodes WHERE error_code IS NOT NULL"),
    ("codes", "SELECT DISTINCT error_code AS next_code FROM coded"),
    ("followed", f"""
SELECT e.error_code AS first_code, c.next_code, count(*) AS followed
FROM coded e CROSS JOIN codes c
WHERE EXISTS (SELECT 1 FROM coded f WHERE f.machine_id = e.machine_id AND f.error_code = c.next_code
              AND f.episode_start > e.episode_end AND f.episode_start <= e.episode_end + INTERVAL {SEQUENCE_HOURS} HOUR)
GROUP BY ALL"""),
    select="""
SELECT *, follow_rate / usual_rate AS lift
FROM (SELECT first_code, next_code, followed,
             followed / (SELECT count(*) FROM coded WHERE error_code = first_code) AS follow_rate,
             (SELECT sum(g.followed) FROM followed g WHERE g.next_code = f.next_code) / (SELECT count(*) FROM coded) AS usual_rate
      FROM followed f)""")

MACHINE_SITE_HISTORY_SQL = with_layers(*UNIQUE_LAYERS, select="""
SELECT machine_id, site_key, valid_from,
       lead(valid_from) OVER (PARTITION BY machine_id ORDER BY valid_from) AS valid_to, readings
FROM (SELECT machine_id, site_key, run, min(reading_timestamp) AS valid_from, count(*) AS readings
      FROM (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY reading_timestamp)
                      - row_number() OVER (PARTITION BY machine_id, site_key ORDER BY reading_timestamp) AS run
            FROM (SELECT *, trim(site) AS site_key FROM unique_readings))
      GROUP BY machine_id, site_key, run)""")
