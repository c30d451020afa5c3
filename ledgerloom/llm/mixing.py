"""Mixing sources to target weights by dependent (pivotal) rounding.

A source whose target is 1.3 times its size needs every document once and three tenths of its
words once more. Each document therefore starts with a fractional extra copy. Two documents at
a time, words move from one fraction to the other, at random and fair in expectation, until one
of them is a whole copy or none; the other goes on to the next pair. The moved words cancel out,
so a source's total changes only when its very last fraction goes to the nearer whole: it ends
within half a document of its target, whatever the sizes.

The pairing runs as a reduction tree: small buckets of documents first, then buckets of their
remainders, up to one remainder a source. A source of any size is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.operators.ids import number_rows
from ledgerloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
FAN_IN = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most: float = MOST_COPIES) -> DataFrame:
    """One row per source: source, source_size, n_docs, target (in words).

    Sources in code point order, null last, take the weights in turn and share
    `total_share` times all words. A target stops at `most` times its source's size; what it
    cannot take is shared again by weight until no target is above its limit.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = number_rows(sources.withColumn("_last", F.col("source").isNull()), ["_last", "source"], 0, out="_rank",
                         partitions=int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = stored(
        ranked.withColumn("_weight", F.get(turn, ((F.col("_rank") - 1) % len(weights)).cast("int"))).drop("_last", "_rank"),
        "mix-sources",
    )
    limit, level, before = most * F.col("source_size"), 0.0, -1.0
    while level != before:  # each pass caps at least one more source, or ends
        before = level
        full = F.col("_weight") * before >= limit
        row = ranked.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("capped"),
            F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("open"),
        ).first()
        if row["all"] and row["open"]:
            level = (total_share * row["all"] - row["capped"]) / row["open"]
    return ranked.withColumn("target", F.least(F.col("_weight") * level, limit)).drop("_weight")


def _draw(seed: int, *cols: str) -> Column:
    """A reproducible number in [0, 1) for each row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def _pair(kept: Column, unit: Column) -> Column:
    """Move words between the open fraction in `kept` and `unit` until one is whole."""
    x, a, y, b = kept["open"]["share"], kept["open"]["words"], unit["share"], unit["words"]
    up, down = F.least((1 - x) * a, y * b), F.least(x * a, (1 - y) * b)
    grow = unit["draw"] * (up + down) <= down
    first = F.when(grow, (1 - x) * a <= y * b).otherwise(x * a <= (1 - y) * b)
    share = F.when(grow, F.when(first, y - up / b).otherwise(x + up / a)).otherwise(
        F.when(first, y + down / b).otherwise(x - down / a))
    done = F.when(first, kept["open"]["unit"]).otherwise(unit["unit"])
    rest = F.struct(
        unit["draw"].alias("draw"),
        F.when(first, unit["unit"]).otherwise(kept["open"]["unit"]).alias("unit"),
        F.when(first, b).otherwise(a).alias("words"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)).alias("share"),
    )
    whole = F.struct(done.alias("unit"), (grow == first).cast("int").alias("extra"))
    return F.struct(rest.alias("open"), F.concat(kept["done"], F.array(whole)).alias("done"))


def round_copies(units: DataFrame, keys: list[str], n_buckets: Column, seed: int) -> DataFrame:
    """Round `share` (0 < share < 1) of each unit to 0 or 1 within its group.

    `units`: the `keys` of its group, `unit` (a struct that identifies it), `words`, `share`.
    Returns keys, unit, extra. Within a group the sum of words x share changes by half of one
    unit's words at most.
    """
    level = units.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), "unit"), n_buckets))
    widest = units.agg(F.max(n_buckets)).first()[0] or 0
    decided = None
    depth = 0
    while widest:
        depth += 1
        member = F.struct(_draw(seed + depth, "unit").alias("draw"), "unit", "words", "share")
        group = F.sort_array(F.collect_list(member))
        nothing = F.array().cast("array<struct<unit:" + dict(units.dtypes)["unit"] + ",extra:int>>")
        start = F.struct(F.get("_all", F.lit(0)).alias("open"), nothing.alias("done"))
        folded = (
            level.groupBy(*keys, "_bucket").agg(group.alias("_all"))
            .withColumn("_fold", F.aggregate(F.slice("_all", 2, F.greatest(F.size("_all") - 1, F.lit(0))), start, _pair))
            .select(*keys, "_bucket", "_fold.open", "_fold.done")
        )
        folded = stored(folded, "mix-level")
        done = folded.select(*keys, F.inline("done"))
        decided = done if decided is None else decided.unionByName(done)
        level = folded.select(*keys, F.expr(f"_bucket div {FAN_IN}").alias("_bucket"), "open.unit", "open.words", "open.share")
        if widest == 1:
            break
        widest = -(-widest // FAN_IN)
    last = level.select(*keys, "unit", (F.col("share") >= 0.5).cast("int").alias("extra"))
    return last if decided is None else decided.unionByName(last)


def mix_sources(sized: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    `sized`: doc_id, source, size (words, 0 or more). Returns one row for each row of it:
    doc_id, source, size, source_size, target, copies. A source's copies x size come within half a
    document of its target. Documents without words get the whole copies of their source. Rows
    that agree in doc_id, source and size are decided together. A null source is a source of its
    own; without rows or words nothing is taken. The same input and seed give the same mix.
    """
    sized = stored(sized.select("doc_id", "source", "size"), "mix-sizes")
    sources = stored(source_targets(sized, **targets).withColumnRenamed("source", "_source"), "mix-targets")
    keys = ["source", "source_size", "target", "n_docs"]
    units = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .groupBy(*keys, "doc_id", "size").agg(F.count("*").alias("rows"))
        .withColumn("_ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("_share", F.when(F.col("size") > 0, F.col("_ratio") - F.floor("_ratio")).otherwise(0.0))
    )
    unit = F.struct("doc_id", "size", "rows")
    open_units = units.filter("_share > 0").select(
        *keys, unit.alias("unit"), (F.col("rows") * F.col("size")).cast("double").alias("words"), F.col("_share").alias("share"))
    rounded = round_copies(open_units, keys, F.ceil(F.col("n_docs") / F.lit(FAN_IN)), seed)
    whole = units.filter("_share = 0").select(*keys, unit.alias("unit"), F.lit(0).alias("extra"))
    ratio = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (
        rounded.unionByName(whole)
        .withColumn("copies", (ratio + F.col("extra")).cast("int"))
        .withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("unit.rows"))))
        .select("unit.doc_id", "source", "unit.size", "source_size", "target", "copies")
    )


def corpus_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them."""
    docs = read_table(spark, sf_dir, "documents")
    mix = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "source", "copies")
