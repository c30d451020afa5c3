"""Secrets in texts: known key formats, and random-looking strings found by a test battery.

Known formats are regular expressions. Other long tokens are judged by how random they look in
the encoding that their characters suggest: a chi-squared test of alphabet uniformity, a runs
test around the alphabet's middle, and a test of the correlation between neighbours. A token's
p-value is that of its worst test, corrected for taking the worst of three.

Random tokens have evenly spread p-values; words, names and paths pile up near zero. For each
encoding and length class this shows how many of the tokens above a threshold are not random
(Storey's estimate), and the lowest threshold with few enough false discoveries is taken. Short
tokens, on which the tests have little power, thus need a higher p-value than long ones. Copies of a
token count once, and some random tokens are added to each class, so one rule serves any number of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.sources.tables import read_table

ASSIGN = (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
          r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kind, pattern, and the group that must have at least so many characters. The order of the kinds
# decides between spans that start together.
KINDS = (
    ("assign", ASSIGN, 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Tokens for the test battery. A longer alphabet than this would join words to paths.
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
# Encodings by the first pattern that fits: name, pattern, alphabet in the order of its digits.
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = (
    ("base16", r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", r"^[A-Z2-7]+=*$", UPPER + "234567"),
    ("base36", r"^[a-z0-9]+$", DIGITS + LOWER),
    ("base64", r"^[A-Za-z0-9+/]+=*$", UPPER + LOWER + DIGITS + "+/"),
    ("base64url", r"^.+$", UPPER + LOWER + DIGITS + "-_+/"),
)
LENGTH_CLASSES = (24, 32, 48, 64)
BINS = 50
FALSE_DISCOVERIES = 0.10
# So many random tokens, with evenly spread p-values, are counted with every class. A class with few tokens
# of its own follows them, and they hardly matter in one with many.
REFERENCE_TOKENS = 20


def match_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of a pattern, leftmost first and not overlapping, as an array of structs:
    start, kind, end (code points, end exclusive), value. Short matches are dropped."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(between.alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")

    def place(acc: Column, step: Column) -> Column:
        start = acc["at"] + step["gap"]
        end = start + F.length(step["whole"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), step["value"].alias("value"))
        fits = F.coalesce(F.length(step["value"]) >= least, F.lit(False))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(fits, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    placed = F.aggregate(steps, start, place, lambda acc: acc["spans"])
    return F.when(F.size(whole) > 0, placed).otherwise(none)


def _normal_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, by a logistic approximation (error < 0.0002)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070565916 * z * z * z))


def randomness(token: Column) -> Column:
    """Struct of a token's encoding and p-value: near 0 if it doesn't look random in it."""
    body = F.rtrim(token, F.lit("="))
    encoding = F.coalesce(*[F.when(token.rlike(p), F.struct(F.lit(name).alias("name"), F.lit(a).alias("alphabet")))
                            for name, p, a in ENCODINGS])

    def battery(e: Column) -> Column:
        chars = F.split(body, "")
        digits = F.transform(chars, lambda c: F.instr(e["alphabet"], c) - 1)
        n, k = F.length(body).cast("double"), F.length(e["alphabet"]).cast("double")
        squares = F.aggregate(F.array_distinct(chars), F.lit(0.0),
                              lambda s, c: s + F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0)))
        # The exact mean and variance of the statistic for n draws; only an uneven alphabet counts.
        uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        middle = (k - 1) / 2
        nexts = F.zip_with(F.slice(digits, 1, F.size(digits) - 1), F.slice(digits, 2, F.size(digits) - 1),
                           lambda a, b: F.struct(((a > middle) != (b > middle)).cast("double").alias("turn"),
                                                 ((a - middle) * (b - middle)).cast("double").alias("product")))
        turns = F.aggregate(nexts, F.lit(0.0), lambda s, x: s + x["turn"])
        serial = F.aggregate(nexts, F.lit(0.0), lambda s, x: s + x["product"])
        runs = F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        correlation = F.abs(serial) / (F.sqrt(n - 1) * (k * k - 1) / 12)
        worst = F.least(_normal_tail(uneven), 2 * _normal_tail(runs), 2 * _normal_tail(correlation))
        return F.struct(e["name"].alias("encoding"), (1 - F.pow(1 - F.least(worst, F.lit(1.0)), F.lit(3.0))).alias("p"))

    return F.get(F.transform(F.array(encoding), battery), F.lit(0))


def _length_class(token: Column) -> Column:
    return reduce(lambda c, at: c + (F.length(token) >= at).cast("int"), LENGTH_CLASSES, F.lit(0))


def discovery_thresholds(tokens: DataFrame, most: float = FALSE_DISCOVERIES) -> dict[tuple[str, int], float]:
    """The lowest p-value to accept, by encoding and length class.

    `tokens`: encoding, length_class, p, each token once. The driver gets one count per encoding,
    length class and bin at most. Every class has a threshold.
    """
    counted: dict[tuple[str, int], list[int]] = {}
    bins = F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).cast("int")
    for row in tokens.groupBy("encoding", "length_class", bins.alias("bin")).count().collect():
        counted.setdefault((row["encoding"], row["length_class"]), [0] * BINS)[row["bin"]] += row["count"]
    found = {}
    for key, counts in counted.items():
        random = 2 * sum(counts[BINS // 2:])  # p-values of random tokens are spread evenly
        for i in range(1, BINS // 2 + 1):  # above the middle, all count as random
            above, evenly = sum(counts[i:]), 1 - i / BINS
            if above - random * evenly <= most * (above + REFERENCE_TOKENS * evenly):
                found[key] = i / BINS
                break
    return found


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace `text` by `base` and `found`, arrays of spans (start, kind, end), for every row.

    `base`: matches of the known formats, by start, then kind as listed. `found`: those and the
    random tokens (kind `random`) that touch none of them. A null text counts as empty and has no
    spans. Each row is judged by its own text, so repeated rows get equal spans; thresholds come
    from the tokens of all rows. Other columns stay; ones named `base` or `found` are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[match_spans(whole, *kind) for kind in KINDS])
    order = F.array(*[F.lit(k[0]) for k in KINDS])
    key = lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"), s["kind"], s["end"])
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    in_order = lambda spans: plain(F.array_sort(F.transform(spans, key)))
    judged = lambda s: F.struct(s["start"], s["kind"], s["end"], _length_class(s["value"]).alias("length_class"),
                                randomness(s["value"]).alias("test"), F.xxhash64(s["value"]).alias("token"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    scanned = stored(
        docs.withColumn("base", in_order(base))
        .withColumn("_tokens", match_spans(whole, "random", TOKEN, 0, 20)).drop(text)
        .withColumn("_tokens", F.transform(F.filter("_tokens", apart), judged)),
        "secret-spans",
    )
    tokens = scanned.select(F.explode("_tokens").alias("t")).select("t.length_class", "t.test.encoding", "t.test.p", "t.token").distinct()
    limits = discovery_thresholds(tokens)
    accepts = lambda t: reduce(
        lambda c, item: c | ((t["test"]["encoding"] == item[0][0]) & (t["length_class"] == item[0][1]) & (t["test"]["p"] >= item[1])),
        limits.items(), F.lit(False))
    found = in_order(F.concat("base", plain(F.filter("_tokens", accepts))))
    return scanned.withColumn("found", found).drop("_tokens")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known formats, and all spans."""
    spans = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return spans.select("doc_id", *[count(k[0]) for k in KINDS],
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))
