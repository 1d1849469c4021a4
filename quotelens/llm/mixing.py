"""Interleaving sources so that every stretch of the corpus has the target mix.

Documents of a source are dealt into blocks.  The order of blocks is a fair
schedule: with a share w of all slots, a source's block number j may not come
before slot floor((j - 1) / w) and must come before slot ceil(j / w).  Each slot
goes to the block with the earliest deadline among those that may come.  This
keeps every source within one block of its target at every point.

Times follow from the exact shares over the whole run, so no error adds up.  Each
slot depends on those before it: one row of all sources is taken through the run
once, up to where the first source runs out, and leaves how many blocks
each source had at the start of every stretch.  Stretches are then written out as
rows of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.session import materialize

STRETCH_SLOTS = 1000
BLOCK_DOCUMENTS = 8
# Documents numbered together by one task.
NUMBERED_TOGETHER = 64

# The source with the earliest deadline among those released; whole times are met despite rounding.
_PICK = """
array_min(filter(
  transform(shares, (w, i) -> named_struct(
    'deadline', if(floor({done}[i] / w + 1e-6D) <= slot, ceil(({done}[i] + 1) / w - 1e-6D), null),
    'source', i)),
  block -> block.deadline IS NOT NULL)).source
"""
_ADVANCED = f"""
aggregate(
  sequence(stretch * {{slots}}L, (stretch + 1) * {{slots}}L - 1), element_at(states, -1),
  (done, slot) -> element_at(transform(
    array({_PICK.format(done="done")}), pick -> transform(done, (n, i) -> if(i <=> pick, n + 1, n))), 1))
"""
_STATES = f"""
aggregate(
  sequence(0L, stretches - 1), array(transform(shares, w -> 0L)),
  (states, stretch) -> concat(states, array({_ADVANCED})))
"""
_PICKS = f"""
aggregate(
  sequence(stretch * {{slots}}L, (stretch + 1) * {{slots}}L - 1),
  named_struct('done', done, 'picks', cast(array() AS array<struct<source: int, block: bigint, slot: bigint>>)),
  (state, slot) -> element_at(transform(
    array({_PICK.format(done="state.done")}),
    pick -> named_struct(
      'done', transform(state.done, (n, i) -> if(i <=> pick, n + 1, n)),
      'picks', concat(state.picks, array(named_struct('source', pick, 'block', state.done[pick], 'slot', slot))))), 1),
  state -> state.picks)
"""


def _run(sizes: DataFrame, weights: DataFrame, slots: int, block_documents: int) -> DataFrame:
    """One row: ``sources`` with their ``shares``, and ``states``, the blocks each has had before every stretch."""
    named = weights.where("weight > 0").select(F.col("source").alias("_named"), F.col("weight").cast("double").alias("weight"))
    full = F.floor(F.col("_size") / block_documents).alias("full")
    weighted = sizes.join(named, F.col("_source").eqNullSafe(F.col("_named"))).select("weight", "_source", full)
    one = weighted.agg(F.array_sort(F.collect_list(F.struct("weight", "_source", "full"))).alias("sources"), F.sum("weight").alias("total"))
    one = one.where("total > 0").select("sources", F.expr("transform(sources, s -> s.weight / total)").alias("shares"))
    # By its deadline, the first block that is not full has had its turn.
    end = F.expr("array_min(transform(sources, (s, i) -> ceil((s.full + 1) / shares[i])))")
    return one.withColumn("stretches", F.ceil(end / slots)).withColumn("states", F.expr(_STATES.format(slots=slots)))


def _schedule(run: DataFrame, slots: int) -> DataFrame:
    """``(_source, _block, slot, full)``: the block of each slot, blocks numbered from 0."""
    stretches = run.select("sources", "shares", "stretches", F.posexplode("states").alias("stretch", "done"))
    stretches = stretches.where("stretch < stretches").repartition("stretch")
    picked = stretches.select("sources", F.explode(F.expr(_PICKS.format(slots=slots))).alias("pick")).where("pick.source IS NOT NULL")
    return picked.selectExpr("sources[pick.source]._source AS _source", "pick.block AS _block", "pick.slot AS slot", "sources[pick.source].full AS full")


def square_root_weights(documents: DataFrame) -> DataFrame:
    """Weights by the square root of a source's size, so that small sources count for more."""
    return documents.groupBy("source").agg(F.sqrt(F.count("*")).alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | None = None,
    slots: int = STRETCH_SLOTS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """All rows of ``documents`` with their place in the mix.

    Reading in order of ``slot`` and ``place`` gives the mix; each slot is a block of
    ``block_documents`` documents of one source, in random but repeatable order.
    A source that runs out leaves its later slots empty and the rest goes on in
    proportion; ``on_target`` marks the slots before the first source runs out.
    No row is dropped or repeated.  A null source is a source of its own; a source
    without a weight has a null slot.  Input columns named like
    the three new ones are replaced.  A stretch has ``slots`` slots; their number
    does not change the mix before the first source runs out.
    """
    taken = {"slot", "place", "on_target"}
    columns = [c for c in documents.columns if c.lower() not in taken]
    # One row per source.
    sizes = materialize(documents.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_size")))
    run = materialize(_run(sizes, square_root_weights(documents) if weights is None else weights, slots, block_documents))
    schedule = materialize(_schedule(run, slots))
    sources = F.broadcast(_source_rows(sizes, run, schedule, slots))

    rows = documents.select(
        F.struct(*columns).alias("_row"), F.col("source").alias("_from"), F.xxhash64(*columns).alias("_draw")
    ).join(sources, F.col("_from").eqNullSafe(F.col("_source")))
    # Rows are numbered by hash: within short ranges, then by the sizes of the ranges before.
    rows = rows.withColumns(
        {
            "_range": F.expr("if(_depth = 0, 0L, shiftrightunsigned(_draw, 64 - _depth))"),
            "_wide": F.expr("if(_depth = 0, 0L, shiftrightunsigned(_draw, 64 - _depth div 2))"),
        }
    ).withColumn("_wide", F.expr("if(_depth < 2, 0L, _wide)"))
    ranges = _rows_before(rows.select(F.struct("_source").alias("_group"), "_wide", "_range"))
    ranges = _with_slots(ranges, schedule, block_documents)
    numbered = rows.withColumn("_group", F.struct("_source")).withColumn(
        "_number", F.row_number().over(Window.partitionBy("_group", "_wide", "_range").orderBy("_draw")) - 1
    )
    numbered = numbered.join(ranges, ["_group", "_wide", "_range"]).withColumn("_number", F.expr("_number + _before"))
    numbered = numbered.withColumn("_block", F.floor(F.col("_number") / block_documents))
    scheduled = F.get("_slots", (F.col("_block") - F.floor(F.col("_before") / block_documents)).cast("int"))["slot"]
    # Blocks after the scheduled run keep their source's pace, each source in slots of its own.
    later = F.expr("_end + floor((_block - _had) / _share) * _sources + _index")
    slot = F.coalesce(scheduled, later)
    return numbered.select(
        "_row.*",
        slot.alias("slot"),
        (F.col("_number") % block_documents).cast("int").alias("place"),
        F.coalesce(slot < F.col("_horizon"), F.lit(False)).alias("on_target"),
    )


def _source_rows(sizes: DataFrame, run: DataFrame, schedule: DataFrame, slots: int) -> DataFrame:
    """Per source how finely to range its rows, how it goes on after the run, and where the first source runs out."""
    after = run.select("*", F.posexplode("sources").alias("_index", "_at")).select(
        F.col("_at._source").alias("_named"),
        "_index",
        F.expr("shares[_index]").alias("_share"),
        F.size("sources").alias("_sources"),
        F.expr("element_at(states, -1)[_index]").alias("_had"),
        (F.col("stretches") * slots).alias("_end"),
    )
    depth = F.ceil(F.log2(F.greatest(F.col("_size") / NUMBERED_TOGETHER, F.lit(1)))).cast("int")
    horizon = schedule.where("_block >= full").agg(F.min("slot").alias("_horizon"))
    named = sizes.select("_source", depth.alias("_depth")).join(after, F.col("_source").eqNullSafe(F.col("_named")), "left")
    return named.drop("_named").crossJoin(horizon)


def _with_slots(ranges: DataFrame, schedule: DataFrame, block_documents: int) -> DataFrame:
    """The ranges with the slots of the blocks that their rows are in, so that documents need no join of their own."""
    first, last = F.col("_before") / block_documents, (F.col("_before") + F.col("n") - 1) / block_documents
    blocks = ranges.withColumn("_block", F.explode(F.sequence(F.floor(first), F.floor(last))))
    named = schedule.select(F.struct("_source").alias("_group"), "_block", "slot")
    slots = F.array_sort(F.collect_list(F.struct("_block", "slot")))
    return (
        blocks.join(named, ["_group", "_block"], "left")
        .groupBy("_group", "_wide", "_range")
        .agg(F.first("_before").alias("_before"), slots.alias("_slots"))
    )


def _rows_before(rows: DataFrame) -> DataFrame:
    """How many rows each range has and how many of its group come before it, summed in two steps so that no task sees all ranges."""
    sizes = rows.groupBy("_group", "_wide", "_range").agg(F.count("*").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    within = F.sum("n").over(earlier.partitionBy("_group", "_wide").orderBy("_range"))
    wide = sizes.groupBy("_group", "_wide").agg(F.sum("n").alias("n"))
    wide = wide.select(
        "_group", "_wide", F.sum("n").over(earlier.partitionBy("_group").orderBy("_wide")).alias("_earlier")
    )
    return (
        sizes.withColumn("_within", within)
        .join(wide, ["_group", "_wide"])
        .select("_group", "_wide", "_range", "n", F.expr("coalesce(_within, 0) + coalesce(_earlier, 0)").alias("_before"))
    )
