"""Mixing sources to target weights by Pareto order sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroweather.llm.storage import with_stored_place, written

#: A source's documents are dealt into draws cells of about this many, at most CELLS a level.
CELL_ROWS = 256
CELLS = 4096
#: Documents of a source that are tried one by one in a round, about.
TRIED = 2048
WORD_GAP = r"[\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.size(F.array_remove(F.split(text, WORD_GAP), "")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """Add ``target`` to a table ``source, source_size``.

    Sources in code point order, null last, take the weights in turn and share the
    total size by them. A target stops at ``most_copies`` times its source's size;
    what is left over is shared by weight among the others until none is above.

    Sources stop in the order of their limit per weight, so one running sum over
    that order finds the share per weight that the rest get.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("most", most_copies * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = limited.withColumn("share", left / weights_left)
    open_share = F.max(F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(open_share * F.col("weight"), F.col("most")))
    return shared.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 7) -> DataFrame:
    """Decide how many whole copies of each document a mix of sources takes.

    Adds ``size`` (words), ``source_size``, ``target`` (words the mix wants of the
    source) and ``copies`` to every input row; columns of these names are replaced.

    Every document of a source gets the whole copies that the target certainly holds,
    and one more with some probability p: the rest of the target as a share of the source,
    times the square root of the document's size over the mean size, since a long text
    fills the target with fewer breaks. Documents are ranked by the random odds u/(1-u) over
    their inclusion odds p/(1-p), for a uniform u. From the lowest rank up, each document
    that still fits into the rest of the target gets its extra copy. In the end no document
    left without one would fit.

    u comes from a hash of the row's id, source and text, so reruns agree however the
    table is split. Repeated rows share one u and are taken one by one; where only some
    of them fit, those that come first in a stored file are taken. Null sources form one
    source, null texts have size 0, and an empty table gives an empty result.
    """
    names = ["size", "source_size", "target", "copies"]
    kept = [c for c in docs.columns if c not in names]
    draw = F.xxhash64(F.lit(seed), *(F.col(c) for c in dict.fromkeys((id_column, source_column, text_column))))
    marked = with_stored_place(docs, "_row").select(
        *kept, word_count(text_column).alias("size"), (F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))).alias("_u"),
        "_row")
    narrow = written(marked.select(F.struct(F.col(source_column).alias("source")).alias("key"), "_u", "size", "_row"),
                     "mix-sizes")
    plan, taken = _extra_copies(narrow, weights, most_copies)
    spare = plan.select(F.struct("*").alias("_plan"))
    single = taken.select(F.struct("*").alias("_taken"))
    joined = marked.join(spare, F.struct(F.col(source_column).alias("source")) == F.col("_plan.key")).withColumn(
        "_u", _rank("_u", "size", "_plan")).join(
        single, (F.col("_plan.key") == F.col("_taken.key")) & (F.col("_u") == F.col("_taken._u"))
        & (F.col("size") == F.col("_taken.size")), "left")
    extra = (F.col("_plan.rest") > 0) & (
        (F.col("size") == 0) | (_cell(F.col("_plan.cells"), F.col("_u")) < F.col("_plan.fill"))
        | F.coalesce(F.col("_row") <= F.col("_taken.last_row"), F.lit(False)))
    copies = F.col("_plan.whole") + extra.cast("int")
    return joined.select(*kept, "size", F.col("_plan.source_size").alias("source_size"),
                         F.col("_plan.target").alias("target"), copies.cast("int").alias("copies"))


def _rank(u: str, size: str, plan: str) -> Column:
    """A document's random odds over its inclusion odds, brought back to 0 to 1.

    The odds are compared with those of a document of mean size, whose rank is its ``u``; so
    ranks spread about evenly, whatever the target.
    """
    def held(p: Column) -> Column:
        return F.greatest(F.lit(0.001), F.least(F.lit(0.999), p))

    u, share = F.col(u), F.col(f"{plan}.rest") / F.col(f"{plan}.source_size")
    mean = F.col(f"{plan}.source_size") / F.col(f"{plan}.rows")
    usual, own = held(share), held(share * F.sqrt(F.col(size) / mean))
    low, high = u * usual * (1 - own), (1 - u) * own * (1 - usual)
    return F.when(F.col(f"{plan}.source_size") > 0, low / (low + high)).otherwise(u)


def _cell(cells: Column, u: Column) -> Column:
    """The coarse cell of a draw and its part within that cell."""
    first = F.least(cells, F.lit(CELLS))
    within = u * first - F.floor(u * first)
    return F.struct(F.floor(u * first).alias("cell"), F.floor(within * F.ceil(cells / first)).alias("part"))


def _extra_copies(narrow: DataFrame, weights: tuple[int, ...], most_copies: int) -> tuple[DataFrame, DataFrame]:
    """Per source, its target, certain copies and the cell where its extra copies fill
    the target up; and the documents from there on that get one too.

    Words are summed by cell, then by part of the one cell in which the target fills
    up. All documents before that part fit; those from there on are tried in turn.
    """
    sizes = narrow.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sizes.select("key.source", "source_size"), weights, most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = written(
        targets.select(F.struct("source").alias("key"), "source_size", "target")
        .join(sizes.select("key", "rows", F.greatest(F.lit(1), F.floor(F.col("rows") / CELL_ROWS)).alias("cells")), "key")
        .withColumn("whole", F.floor(ratio).cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-plan")
    ranked = narrow.join(plan.select("key", "cells", "rest", F.struct("rest", "source_size", "rows").alias("plan")),
                         "key").withColumn("_u", _rank("_u", "size", "plan"))
    dealt = ranked.where("rest > 0 and size > 0").select(
        "key", "_u", "size", "rest", _cell(F.col("cells"), F.col("_u")).alias("place"))
    fill = _filling(dealt.groupBy("key", F.col("place.cell").alias("cell")).agg(
        F.sum("size").alias("words"), F.first("rest").alias("rest")), "cell")
    inside = dealt.drop("rest").join(fill, "key").where("place.cell = cell")
    ends = written(_filling(inside.groupBy("key", "cell", F.col("place.part").alias("part")).agg(
        F.sum("size").alias("words"), F.first("rest").alias("rest")), "part", "cell").select(
        "key", F.struct("cell", "part").alias("fill"), F.col("rest").alias("room")), "mix-ends")
    left = dealt.join(ends, "key").where("place >= fill and size <= room").select("key", "_u", "size", "room")
    return written(plan.join(ends.drop("room"), "key", "left"), "mix-fill"), _last_rows(
        ranked.select("key", "_u", "size", "_row"), _fitting(left))


def _fitting(left: DataFrame) -> DataFrame:
    """The documents of ``key, _u, size, room`` that fit into their source's room when they
    are tried in the order of ``_u``, as ``key, _u, size``, how ``many`` rows and ``of`` how many.

    A round tries the next documents of each source, about ``TRIED``, and then drops all
    that the room left is too small for, so few rounds see more than a small part.
    """
    found = None
    start = F.struct(F.col("room"), F.array().cast("array<struct<_u:double,size:bigint,many:bigint,of:bigint>>")
                     .alias("taken"))

    def tried(done: Column, x: Column) -> Column:
        many = F.least(x["of"], F.floor(done["room"] / x["size"]))
        row = F.struct(x["_u"].alias("_u"), x["size"].alias("size"), many.alias("many"), x["of"].alias("of"))
        return F.when(many > 0, F.struct((done["room"] - many * x["size"]).alias("room"),
                                         F.concat(done["taken"], F.array(row)).alias("taken"))).otherwise(done)

    while True:
        left = written(left, "mix-left")
        first, last, rows = F.min("_u"), F.max("_u"), F.approx_count_distinct("_u")
        until = written(left.groupBy("key").agg(F.when(rows > TRIED, first + (last - first) * TRIED / rows)
                                                .otherwise(last).alias("until")), "mix-until")
        groups = left.join(until, "key").where("_u <= until").groupBy("key", "until", "room", "_u", "size").agg(
            F.count("*").alias("of"))
        done = written(groups.groupBy("key", "until", "room").agg(
            F.array_sort(F.collect_list(F.struct("_u", "size", "of"))).alias("next")).select(
            "key", "until", F.aggregate("next", start, tried).alias("done")), "mix-tried")
        taken = done.select("key", F.inline("done.taken"))
        found = taken if found is None else found.union(taken)
        left = left.drop("room").join(done.select("key", "until", F.col("done.room").alias("room")), "key").where(
            "_u > until and size <= room").drop("until")
        if left.isEmpty():
            return written(found, "mix-taken")


def _last_rows(narrow: DataFrame, taken: DataFrame) -> DataFrame:
    """Add ``last_row``: the place of the last row taken among repeated ones.

    Where only some are taken, they are counted by the table's files, then one by one in the
    file that holds the last.
    """
    same = ["key", "_u", "size"]
    whole = taken.where("many = of").select(*same, F.struct(
        F.lit((1 << 63) - 1).alias("file"), F.lit((1 << 63) - 1).alias("row")).alias("last_row"))
    some = taken.where("many < of")
    if some.isEmpty():
        return whole
    rows = written(narrow.join(some.select(*same, "many"), same).withColumn(
        "split", F.col("_row.file")), "mix-repeated")
    counts = rows.groupBy(*same, "many", "split").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*same).orderBy("split")) - F.col("n")
    split = counts.withColumn("before", before).where("before < many and many <= before + n")
    place = F.row_number().over(Window.partitionBy(*same).orderBy("_row"))
    last = rows.join(split.select(*same, "split", "before"), [*same, "split"]).withColumn("place", place).where(
        "place = many - before")
    return written(whole.union(last.select(*same, F.col("_row").alias("last_row"))), "mix-last-rows")


def _filling(words: DataFrame, level: str, *above: str) -> DataFrame:
    """The cell of each source in which its running words first pass ``rest``, with
    what is left of ``rest`` there; the last cell where they never do."""
    order = Window.partitionBy("key", *above).orderBy(level)
    before = F.sum("words").over(order) - F.col("words")
    passed = words.withColumn("before", before).where("before <= rest")
    return passed.groupBy("key", *above).agg(
        F.max(F.struct(level, (F.col("rest") - F.col("before")).alias("rest"))).alias("end")).select(
        "key", *above, F.col("end")[level].alias(level), F.col("end.rest").alias("rest"))
