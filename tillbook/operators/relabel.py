"""Ordered relabelling of keys, as when retired products hand their order lines on.

Events ``(time, source, target)`` move everything currently labelled ``source`` to ``target``
at ``time``. A label *carries* lines during a segment: from time 0 for labels that start with
lines, or from an event that moved a carrying label onto it, until the next event departing
it. Each event leads to the next event departing its target. These pointers are doubled, so all
events that carry lines are reached in as many rounds as the logarithm of the longest chain of
hand-overs. A refusal test or a final label then reads these segments with joins; nothing is
collected to the driver and no key's history is folded in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lineage import checkpointed
from tillbook.operators.scan import id_chunk, keyed_scan

# Start time of the segments of labels that hold lines before any event.
ORIGIN = -(2**62)


def _with_next_departure(
    starts: DataFrame,
    events: DataFrame,
    chunk_width: int = 4096,
) -> DataFrame:
    """For each (label, start): ``end`` = time of the first event departing label after start.

    Starts and events of a label are scanned in descending time, so the nearest later event
    is the latest event seen so far; at equal times the start comes first, so an event at the
    very time a segment starts does not end it. The scan is chunked by time ranges, so a label
    with a large share of all events is spread over many tasks.
    """
    ev = events.select(
        F.col("source").alias("label"), F.col("time"), F.lit(1).alias("kind"), F.col("time").alias("event")
    )
    st = starts.select("label", F.col("start").alias("time"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("event"))
    rows = ev.unionByName(st).withColumn("_back", -F.col("time"))
    scanned = keyed_scan(
        rows,
        ["label"],
        ["_back", "kind"],
        id_chunk("_back", chunk_width),
        lasts={"end": F.col("event")},
    )
    return scanned.filter(F.col("kind") == 0).select("label", F.col("time").alias("start"), "end")


def carrying_segments(
    events: DataFrame,
    carriers: DataFrame,
    *,
    chunk_width: int = 4096,
) -> DataFrame:
    """All segments (label, start, end) during which a label carries lines.

    ``events``: time (unique), source, target (non-NULL). ``carriers``: labels holding lines
    before the first event. ``end`` is NULL when the label is never departed afterwards.
    """
    origins = carriers.select(F.col("label"), F.lit(ORIGIN).cast("long").alias("start")).distinct()
    moved = events.select(F.col("target").alias("label"), F.col("time").alias("start"))
    segments = checkpointed(_with_next_departure(origins.unionByName(moved), events, chunk_width))
    first = F.col("start") == ORIGIN
    reached = segments.filter(first & F.col("end").isNotNull()).select(F.col("end").alias("time")).distinct()
    jumps = segments.filter(~first & F.col("end").isNotNull()).select(F.col("start").alias("time"), F.col("end").alias("to"))
    while not jumps.isEmpty():
        # Events reached within n hand-overs, and jumps over n of them, give those within 2n.
        further = jumps.join(reached, "time", "left_semi").select(F.col("to").alias("time"))
        reached = checkpointed(reached.unionByName(further).distinct())
        onward = jumps.select(F.col("time").alias("to"), F.col("to").alias("_to"))
        jumps = checkpointed(jumps.join(onward, "to").select("time", F.col("_to").alias("to")))
    carrying = segments.join(reached.select(F.col("time").alias("start")), "start", "left_semi")
    return segments.filter(first).unionByName(carrying.select(*segments.columns))


def final_labels(segments: DataFrame) -> DataFrame:
    """Map each label carrying lines at the start to the label its lines end with.

    Each carrying event points at the next event departing its target; pointers are doubled
    until every chain is resolved, in log2(chain length) joins.
    """
    moves = segments.filter(F.col("start") != ORIGIN).select(
        F.col("start").alias("time"), F.col("label").alias("final"), F.col("end").alias("ptr")
    )
    nodes = checkpointed(moves)
    while not nodes.filter(F.col("ptr").isNotNull()).isEmpty():
        nxt = nodes.select(F.col("time").alias("ptr"), F.col("final").alias("_final"), F.col("ptr").alias("_ptr"))
        joined = nodes.join(nxt, "ptr", "left")
        nodes = checkpointed(
            joined.select(
                "time",
                F.when(F.col("ptr").isNull(), F.col("final")).otherwise(F.col("_final")).alias("final"),
                F.when(F.col("ptr").isNull(), F.lit(None)).otherwise(F.col("_ptr")).cast("long").alias("ptr"),
            )
        )
    origins = segments.filter((F.col("start") == ORIGIN) & F.col("end").isNotNull()).select(
        F.col("label"), F.col("end").alias("time")
    )
    return origins.join(nodes, "time").select("label", "final")
