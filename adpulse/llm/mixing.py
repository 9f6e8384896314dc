"""Mixing text sources to target weights that change during training.

Each source has a weight schedule: points ``(time, weight)`` over the training
time 0 to 1, joined by straight lines.  The integral of a source's schedule
sets its share of all words, and inverting the integral tells when the n-th
word of the source is due.  Documents are sorted by that time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shared import NO_ID, WORD, given_id, running_totals
from adpulse.session import stored

Schedule = Sequence[tuple[float, float]]


def integral(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def repeating_schedules(sources: Sequence[str | None]) -> list[Schedule]:
    """Mean weights 5, 2, 1 in turn: heavy sources fade out, light ones fade in."""
    curves = [[(0.0, 7.5), (1.0, 2.5)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 0.5), (1.0, 1.5)]]
    return [curves[i % 3] for i in range(len(sources))]


def share_out(sizes: Sequence[int], weights: Sequence[float], most: int) -> list[float]:
    """Share the sum of ``sizes`` by weight, giving no source over ``most`` times its size.

    What full sources cannot take is shared again among the others.
    """
    result = [0.0] * len(sizes)
    left, waiting = float(sum(sizes)), [i for i in range(len(sizes)) if sizes[i] and weights[i]]
    while waiting:
        unit = left / sum(weights[i] for i in waiting)
        full = [i for i in waiting if unit * weights[i] > most * sizes[i]]
        for i in full or waiting:
            result[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(result[i] for i in full)
        waiting = [i for i in waiting if i not in full] if full else []
    return result


def mixing_plan(docs: DataFrame, schedules: Callable[[Sequence[str | None]], list[Schedule]] = repeating_schedules,
                most: int = 3) -> DataFrame:
    """One row per document: how many of its words the mix takes, and when.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  ``schedules`` maps the
    list of sources (by code point, null last) to their schedules; that list,
    with one total for each source, is all that the driver gathers.

    A source's documents are read in an order given by a hash of their ids, as
    often as the source's target asks for, at most ``most`` times.  The reading
    stops at the target, within a document if need be.  Columns: ``doc_id``,
    ``size`` (words; 0 for a null or blank text), ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``positions`` (the training time of
    each reading; empty if nothing is taken).  Rows that repeat an id are
    planned as documents of their own.  An empty table gives an empty plan.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    rows = stored(docs.select("doc_id", "source", words.cast("long").alias("size")), "mix-sizes")
    totals = sorted(((r["source"], r["size"]) for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    curves = schedules([source for source, _ in totals])
    goals = share_out([size for _, size in totals], [integral(c) for c in curves], most)

    plan = spark.createDataFrame(
        [(cell, source, size, goal) for cell, ((source, size), goal) in enumerate(zip(totals, goals))],
        "cell int, mixed_source string, source_size long, target double")
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mixed_source"))).select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "cell", "size", "source_size", "target",
        F.xxhash64(F.lit("mix"), "doc_id").alias("spread"))
    rows = running_totals(rows, "size", restart=True)

    goal = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col("size"), goal - whole * F.col("source_size") - F.col("before")))
    rows = rows.withColumns({"whole": whole, "part": part}).withColumn(
        "taken", (F.col("whole") * F.col("size") + F.col("part")).cast("long"))
    # The middle of each reading, as a share of what the source gives in all.
    demand = F.transform(
        F.sequence(F.lit(0), (F.col("whole") - F.when(F.col("part") > 0, 0).otherwise(1)).cast("int")),
        lambda n: (n * F.col("source_size") + F.col("before")
                   + F.when(n < F.col("whole"), F.col("size")).otherwise(F.col("part")) / 2) / F.col("target"))
    rows = rows.withColumn("demand", F.when(F.col("taken") > 0, demand).otherwise(F.array().cast("array<double>")))
    return (
        rows.join(F.broadcast(spark.createDataFrame(
            [(cell, _segments(curve)) for cell, curve in enumerate(curves)],
            "cell int, segments array<struct<start: double, time: double, weight: double, slope: double, all: double>>")),
            "cell")
        .select(given_id(), "size", "source_size", "target", "taken",
                F.transform("demand", lambda x: _time_of(x, F.col("segments"))).alias("positions"))
    )


def _segments(curve: Schedule) -> list[tuple[float, float, float, float, float]]:
    """For each line of a schedule: share of demand before it, start time and weight, slope, whole integral."""
    total, past, lines = integral(curve), 0.0, []
    for (t0, w0), (t1, w1) in zip(curve, curve[1:]):
        if t1 > t0:
            lines.append((past / total if total else 0.0, t0, w0, (w1 - w0) / (t1 - t0), total))
            past += (t1 - t0) * (w0 + w1) / 2
    return lines


def _time_of(demand, segments):
    """Invert the integrated schedule: the time by which this share of the source is due."""
    line = F.element_at(F.filter(segments, lambda s: s["start"] <= demand), -1)
    area = (demand - line["start"]) * line["all"]
    speed = line["weight"] + F.sqrt(F.greatest(F.lit(0.0), line["weight"] ** 2 + 2 * line["slope"] * area))
    return line["time"] + F.when(speed > 0, 2 * area / speed).otherwise(0.0)


def mixed_order(plan: DataFrame) -> DataFrame:
    """The plan sorted by the time at which each document is first due."""
    return plan.withColumn("position", F.get("positions", F.lit(0))).drop("positions").orderBy(
        F.col("position").asc_nulls_last(), F.xxhash64("doc_id"))


def mix_documents(docs: DataFrame, schedules=repeating_schedules, most: int = 3) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix reads it.

    A document at the point where its source's reading stops comes whole if at
    least half of its last reading is due, otherwise not.  Rows that repeat an
    id follow the plan of one of them.  Columns stay those of ``docs``.
    """
    plan = mixing_plan(docs, schedules, most)
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    due = plan.where("taken > 0").select(
        F.col("doc_id").alias("planned_id"), F.slice("positions", F.lit(1), copies).alias("planned_times"))
    due = due.dropDuplicates(["planned_id"])
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"))
    return (
        rows.join(due.hint("shuffle_hash"), F.col("row_id").eqNullSafe(F.col("planned_id")))
        .select("row", F.explode("planned_times").alias("planned_time"), "planned_id")
        .orderBy("planned_time", "planned_id").select("row.*")
    )
