"""A training mix in which every source has its share, in DataFrame functions throughout.

Each text has a fixed random place on a line, from a hash. A source gives all texts up to
some place, and the histogram of its words over the line tells which. Only the bucket
that holds the place is looked at more closely, so no source is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import written

_SPACE = " \t\n\u000b\f\r"
_LINE_END = (1 << 62) - 1
#: Buckets into which a stretch of the line is cut, and places left at which it is cut no more.
BUCKETS = 4096
FEW = 512


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
                    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many words the mix takes of each text: (id, size, source_size, target, taken).

    The sources in the order of their names, null last, have ``weights`` in turn. By them they share ``share`` times all
    words, but none more than ``most`` times its own; the others share what that leaves over. A text is taken whole, up to
    ``most`` times: first all texts of a source as often as its target allows, then once more those that come first
    on the line. In the bucket where the words run out, texts that no longer fit are passed over for later ones that do. So what a source
    lacks is less than each text that it left out there.

    Places depend on id and text alone, so reruns agree. Rows equal in both share a place and are taken or left together. Null
    and empty texts have no words. The null source is a source of its own. An empty table gives no rows.
    """
    trimmed = F.trim(F.coalesce(F.col(text_column), F.lit("")), F.lit(_SPACE))
    size = F.when(trimmed == "", 0).otherwise(F.regexp_count(trimmed, F.lit("[ \\t-\\r]+")) + 1).cast("long")
    # The key keeps the order of the names and is never null; the null source has the empty key.
    key = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    sized = written(documents.select(F.col(id_column).alias("id"), key.alias("key"), size.alias("size"),
                                     F.shiftrightunsigned(F.xxhash64(id_column, text_column), 2).alias("place")), "text-sizes")
    budgets = _budgets(_targets(sized, weights, share, most), most)
    chosen = _last_texts(sized, _boundaries(sized, budgets))
    again = (F.col("place") < F.col("low")) | F.coalesce(F.array_contains("fitting", F.col("place")), F.lit(False))
    return sized.join(chosen, "key").select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        (F.col("size") * (F.col("times") + again.cast("long"))).alias("taken"))


def _targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """One row for each source with the words it should give: (key, source_size, n, target)."""
    turn = (F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1) % len(weights)
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = written(sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)), "source-sizes")
    # Words for each unit of weight. It rises until no further source reaches its most.
    level, limit = 0.0, most * F.col("source_size")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        is_full = limit <= level * F.col("weight")
        spent, weight = sources.agg(F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if not weight or (budget - (spent or 0)) / weight <= level:
            break
        level = (budget - (spent or 0)) / weight
    return sources.select("key", "source_size", "n", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def _budgets(sources: DataFrame, most: int) -> DataFrame:
    """Add how many ``times`` all texts are taken, and the words left for one more time on the whole line."""
    times = F.when(F.col("source_size") == 0, 0).otherwise(F.least(F.lit(most), F.floor(F.col("target") / F.col("source_size"))))
    return sources.withColumn("times", times.cast("long")).withColumns({
        "budget": F.col("target") - F.col("times") * F.col("source_size"), "low": F.lit(0).cast("long"), "high": F.lit(_LINE_END)})


def _boundaries(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Narrow the stretch from ``low`` to ``high`` where each source's budget runs out to a few texts.

    All texts below it are taken, and ``budget`` is what they leave.
    """
    sources = written(sources, "mix-budgets")
    is_wide = (F.col("n") > FEW) & (F.col("low") < F.col("high"))
    while not sources.where(is_wide).isEmpty():
        width = F.expr(f"(high - low) div {BUCKETS} + 1")
        wide = sources.where(is_wide).select("key", "low", "high", width.alias("width"))
        counts = (sized.join(wide, "key").where(F.col("place").between(F.col("low"), F.col("high")))
                  .groupBy("key", F.expr("(place - low) div width").alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("texts")))
        earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        last = (counts.join(sources.select("key", "budget"), "key").where("before <= budget")
                .groupBy("key").agg(F.max(F.struct("bucket", "before", "texts")).alias("last")))
        start = F.col("low") + F.col("last.bucket") * width
        narrowed = {"n": F.col("last.texts"), "budget": F.col("budget") - F.col("last.before"), "low": start,
                    "high": F.least(F.col("high"), start + (width - 1))}
        sources = written(sources.join(last, "key", "left").select("key", "source_size", "target", "times", *[
            _or(value, F.col(name)).alias(name) for name, value in narrowed.items()]), "mix-budgets")
    return sources


def _or(value: Column, other: Column) -> Column:
    return F.when(F.col("last").isNull(), other).otherwise(value)


def _last_texts(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the places in each source's last stretch whose texts still fit into its budget."""
    stretch = sized.join(sources.select("key", "low", "high"), "key").where(F.col("place").between(F.col("low"), F.col("high")) & (F.col("size") > 0))
    places = stretch.groupBy("key", "place").agg(F.sum("size").alias("size"))
    listed = places.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "size"))).alias("places"))
    start = F.struct(F.col("budget").alias("left"), F.array().cast("array<long>").alias("fitting"))
    fitted = F.aggregate("places", start, lambda state, one: F.when(
        one["size"] <= state["left"], F.struct((state["left"] - one["size"]).alias("left"), F.array_append(state["fitting"], one["place"]).alias("fitting")),
    ).otherwise(state), lambda state: state["fitting"])
    return written(sources.join(listed, "key", "left").select("key", "source_size", "target", "times", "low", fitted.alias("fitting")), "mix-choice")
