"""What machines spent their time on: each reading stands for the time until the machine's next one.

A reading says what a machine was doing from then on, but silence beyond ``max_hold_seconds`` is unknown time, and
nothing is known after a machine's last reading.  Weighting readings by the time they stand for makes hours, samples and
energy independent of how often a machine reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.grading import is_status
from assayline.functions.sqltext import with_layers
from assayline.operators.ordering import BLOCK, in_machine_order, join_pieces, mark_pieces, previous_in_group
from assayline.operators.sequences import UNIQUE_LAYERS

MAX_HOLD_SECONDS = 900
DAY = 86_400_000_000        # in microseconds, as are all times below
HOUR = 3_600_000_000.0
STATES = ("running", "idle", "calibrating", "warning", "error")


def held_readings(unique_readings: DataFrame, columns: Sequence[str], max_hold_seconds: int = MAX_HOLD_SECONDS,
                  sizes: DataFrame | None = None) -> DataFrame:
    """``machine_id``, ``columns``, and the time ``held_from`` to ``held_to`` that each reading stands for.

    A machine's last reading stands for no time and has no row.  ``sizes`` gives an upper bound on the rows per
    machine, as in ``silent_gaps``.
    """
    order = [F.col("reading_timestamp").asc_nulls_last()]
    rows = unique_readings.select("machine_id", "reading_timestamp", *columns)
    following = previous_in_group(rows, ["machine_id"], order, "reading_timestamp", ["reading_timestamp", *columns], sizes=sizes)
    start, end = (F.unix_micros(c) for c in ("prev_reading_timestamp", "reading_timestamp"))
    return following.where("prev_reading_timestamp IS NOT NULL").select(
        "machine_id", *(F.col(f"prev_{c}").alias(c) for c in columns), start.alias("held_from"),
        F.least(end, start + F.lit(max_hold_seconds * 1_000_000)).alias("held_to"))


def hours_held() -> Column:
    return (F.col("held_to") - F.col("held_from")) / F.lit(HOUR)


def machine_daily_usage(unique_readings: DataFrame, max_hold_seconds: int = MAX_HOLD_SECONDS,
                        sizes: DataFrame | None = None) -> DataFrame:
    """Per machine and UTC day: hours in each status, samples analysed and energy used.

    Time across midnight is split there.  Statuses other than the five accepted ones, and NULL, are ``other``; NULL or
    negative measures add nothing.
    """
    held = held_readings(unique_readings, ["status", "throughput_samples_hr", "power_draw_kw"], max_hold_seconds, sizes)
    first, last = (F.floor(c / F.lit(DAY)) for c in (F.col("held_from"), F.col("held_to") - 1))
    daily = held.withColumn("day", F.explode(F.sequence(first, last))).withColumns({
        "held_from": F.greatest("held_from", F.col("day") * DAY), "held_to": F.least("held_to", (F.col("day") + 1) * DAY)})
    hours = hours_held()

    def total(value: Column, when: Column) -> Column:
        return F.sum(F.when(when, value).otherwise(0.0))

    known = F.coalesce(F.col("status").isin(*STATES), F.lit(False))
    return daily.groupBy("machine_id", F.date_from_unix_date(F.col("day").cast("int")).alias("usage_date")).agg(
        *(total(hours, F.col("status") == s).alias(f"{s}_hours") for s in STATES), total(hours, ~known).alias("other_hours"),
        total(hours * F.col("throughput_samples_hr"), F.col("throughput_samples_hr") > 0).alias("samples"),
        total(hours * F.col("power_draw_kw"), F.col("power_draw_kw") > 0).alias("energy_kwh"))


def production_lost_to_faults(unique_readings: DataFrame, error_codes: DataFrame, max_hold_seconds: int = MAX_HOLD_SECONDS,
                              sizes: DataFrame | None = None) -> DataFrame:
    """Per fault code: machines, hours down and samples lost against each machine's usual rate, costliest first.

    A machine's usual rate is the mean throughput of its running readings, or the fleet's if it never ran.
    """
    running = F.when(F.col("status") == "running", F.col("throughput_samples_hr"))
    fleet = unique_readings.select(F.coalesce(F.avg(running), F.lit(0.0))).scalar()
    usual = unique_readings.groupBy("machine_id").agg(F.avg(running).alias("usual"))
    held = held_readings(unique_readings, ["status", "throughput_samples_hr", "error_code"], max_hold_seconds, sizes)
    rate = F.coalesce("throughput_samples_hr", F.lit(0))
    faults = held.where(F.col("status") == "error").groupBy("machine_id", "error_code", rate.alias("rate")).agg(
        F.sum(hours_held()).alias("hours"))
    # An error reading that is a machine's last stands for no time, but its code and its machine count.
    seen = unique_readings.where(F.col("status") == "error").groupBy("error_code").agg(F.count_distinct("machine_id").alias("machines"))
    lost = F.col("hours") * F.greatest(F.coalesce("usual", fleet) - F.col("rate"), F.lit(0.0))
    by_code = faults.join(usual, "machine_id").groupBy("error_code").agg(F.sum("hours").alias("down"), F.sum(lost).alias("lost"))
    costs = seen.join(by_code.withColumnRenamed("error_code", "_code"), F.col("error_code").eqNullSafe(F.col("_code")), "left").select(
        "error_code", "machines", F.coalesce("down", F.lit(0.0)).alias("down_hours"), F.coalesce("lost", F.lit(0.0)).alias("samples_lost"))
    total = costs.select(F.sum("samples_lost")).scalar()
    texts = error_codes.select(F.col("code").alias("error_code"), "description")
    return costs.join(F.broadcast(texts), "error_code", "left").select(
        "error_code", "description", "machines", "down_hours", "samples_lost",
        F.when(total > 0, F.col("samples_lost") / total).alias("loss_share")).orderBy(F.col("samples_lost").desc())


def fault_free_spells(unique_readings: DataFrame, max_hold_seconds: int = MAX_HOLD_SECONDS) -> DataFrame:
    """Runs of consecutive readings without ``error``: ``machine_id``, ``model`` (of the first), ``length`` in microseconds and
    whether an error ended it (``failed``)."""
    hold = F.lit(max_hold_seconds * 1_000_000)
    readings = unique_readings.withColumns({"clear": ~is_status(F.col("status"), "error"), "at": F.unix_micros("reading_timestamp")})
    marked = mark_pieces(readings, "clear", following=lambda in_time: F.lead("at").over(in_time))
    held = F.when(F.col("following").isNotNull(), F.least(F.col("following") - F.col("at"), hold))
    piece = [BLOCK, "machine_id", "_piece", "_edge", "clear"]
    # First per model as well, which leaves few rows to find the first reading's model among.
    pieces = marked.groupBy(*piece, "model").agg(
        F.min("at").alias("begin"), F.max("at").alias("end"), F.sum(held).alias("length")).groupBy(*piece).agg(
        F.min(F.struct("begin", "model")).alias("first"), F.max("end").alias("end"), F.sum("length").alias("length"))
    runs = join_pieces(pieces.where("clear OR _edge"), "clear")
    # The last reading of a block stands for the time until the next block's first; a machine's last for none.
    order = in_machine_order()
    is_last = F.col("_edge") & F.lead(BLOCK).over(order).isNull()
    until_next = F.when(F.col("_edge") & (F.lead(BLOCK).over(order) != F.col(BLOCK)),
                        F.least(F.lead("first.begin").over(order) - F.col("end"), hold))
    timed = runs.withColumns({"is_last": is_last, "until_next": until_next}).where("clear")
    return timed.groupBy("machine_id", "_home", "_run").agg(
        F.min("first").alias("first"), F.sum(F.coalesce("length", F.lit(0)) + F.coalesce("until_next", F.lit(0))).alias("length"),
        F.max("is_last").alias("is_last"),
    ).select("machine_id", "first.model", "length", (~F.col("is_last")).alias("failed"))


def failure_free_time(spells: DataFrame) -> DataFrame:
    """Per model and whole hour: spells at least that long, and the chance of running so long without a fault.

    ``spells`` as ``fault_free_spells`` gives them.  Spells without a fault at their end count for as long as they lasted
    (the product-limit estimate).  Windows run over distinct lengths, not over spells.
    """
    lengths = spells.groupBy("model", "length").agg(F.count("*").alias("spells"), F.count_if("failed").alias("failures"))
    as_long = F.sum("spells").over(Window.partitionBy("model").orderBy(F.desc("length")))
    steps = lengths.withColumn("kept", 1 - F.col("failures") / as_long)
    # A fault counts from the next whole hour on, a spell is at risk in the whole hours that it lasted.
    hour = F.floor(F.col("length") / HOUR)
    faults = steps.where("failures > 0").select("model", F.ceil(F.col("length") / HOUR).alias("hours"), "kept", F.lit(0).alias("ended"))
    ends = steps.select("model", hour.alias("hours"), F.lit(1.0).alias("kept"), F.col("spells").alias("ended"))
    longest = spells.groupBy("model").agg(F.max(hour).alias("longest")).where("longest > 0")
    grid = longest.select("model", F.explode(F.sequence(F.lit(1), "longest")).alias("hours"), F.lit(1.0).alias("kept"), F.lit(0).alias("ended"))
    hourly = faults.union(ends).union(grid).groupBy("model", "hours").agg(F.product("kept").alias("kept"), F.sum("ended").alias("ended"))
    model = Window.partitionBy("model")
    return hourly.select(
        "model", "hours", F.sum("ended").over(model.orderBy(F.desc("hours"))).alias("at_risk"),
        F.product("kept").over(model.orderBy("hours")).alias("survival")).where("hours > 0 AND at_risk > 0")


# Specification SQL (DuckDB over the raw tables).
HELD_LAYER = ("held", """
SELECT *, epoch_us(reading_timestamp) AS t0,
       CASE WHEN next_time IS NOT NULL THEN least(epoch_us(next_time), epoch_us(reading_timestamp) + 900000000) END AS t1
FROM (SELECT *, lead(reading_timestamp) OVER (PARTITION BY machine_id ORDER BY reading_timestamp) AS next_time FROM unique_readings)""")

MACHINE_DAILY_USAGE_SQL = with_layers(*UNIQUE_LAYERS, HELD_LAYER, select="""
SELECT machine_id, DATE '1970-01-01' + day::INTEGER AS usage_date,
       coalesce(sum(h) FILTER (status = 'running'), 0) AS running_hours, coalesce(sum(h) FILTER (status = 'idle'), 0) AS idle_hours,
       coalesce(sum(h) FILTER (status = 'calibrating'), 0) AS calibrating_hours,
       coalesce(sum(h) FILTER (status = 'warning'), 0) AS warning_hours, coalesce(sum(h) FILTER (status = 'error'), 0) AS error_hours,
       coalesce(sum(h) FILTER (status IS NULL OR status NOT IN ('running', 'idle', 'calibrating', 'warning', 'error')), 0) AS other_hours,
       coalesce(sum(h * greatest(throughput_samples_hr, 0)), 0) AS samples, coalesce(sum(h * greatest(power_draw_kw, 0)), 0) AS energy_kwh
FROM (SELECT *, (least(t1, (day + 1) * 86400000000) - greatest(t0, day * 86400000000)) / 3600000000.0 AS h
      FROM (SELECT *, unnest(range(t0 // 86400000000, (t1 - 1) // 86400000000 + 1)) AS day FROM held WHERE t1 IS NOT NULL))
GROUP BY machine_id, day""")

PRODUCTION_LOST_TO_FAULTS_SQL = with_layers(*UNIQUE_LAYERS, HELD_LAYER, select="""
SELECT f.error_code, c.description, machines, down_hours, samples_lost,
       CASE WHEN sum(samples_lost) OVER () > 0 THEN samples_lost / sum(samples_lost) OVER () END AS loss_share
FROM (SELECT error_code, count(DISTINCT machine_id) AS machines, coalesce(sum(h), 0) AS down_hours,
             coalesce(sum(h * greatest(usual - coalesce(throughput_samples_hr, 0), 0)), 0) AS samples_lost
      FROM (SELECT *, coalesce((t1 - t0) / 3600000000.0, 0) AS h,
                   coalesce(avg(throughput_samples_hr) FILTER (status = 'running') OVER (PARTITION BY machine_id),
                            avg(throughput_samples_hr) FILTER (status = 'running') OVER (), 0) AS usual
            FROM held)
      WHERE status = 'error' GROUP BY error_code) f
LEFT JOIN raw_error_codes c ON c.code = f.error_code""")


FAILURE_FREE_TIME_SQL = with_layers(*UNIQUE_LAYERS, HELD_LAYER, ("spells", """
SELECT arg_min(model_or_none, reading_timestamp).model AS model, coalesce(sum(t1 - t0), 0)::BIGINT AS length, bool_and(t1 IS NOT NULL) AS failed
FROM (SELECT *, {'model': model} AS model_or_none,
             count(*) FILTER (status = 'error') OVER (PARTITION BY machine_id ORDER BY reading_timestamp) AS run FROM held)
WHERE status IS DISTINCT FROM 'error' GROUP BY machine_id, run"""), ("falls", """
SELECT model, length, 1 - count(*) FILTER (failed) * 1.0 / any_value(as_long) AS kept
FROM (SELECT *, count(*) OVER (PARTITION BY model ORDER BY length DESC) AS as_long FROM spells) GROUP BY model, length"""), select="""
SELECT g.model, g.hours, (SELECT count(*) FROM spells s WHERE s.model IS NOT DISTINCT FROM g.model AND s.length >= g.hours * 3600000000) AS at_risk,
       coalesce((SELECT product(kept) FROM falls f WHERE f.model IS NOT DISTINCT FROM g.model AND f.length <= g.hours * 3600000000), 1) AS survival
FROM (SELECT model, unnest(range(1, max(length) // 3600000000 + 1)) AS hours FROM spells GROUP BY model) g""")
