"""Find secrets in texts: known forms by pattern, unknown ones by their randomness.

Assignments to names like ``password``, cloud access keys and long hexadecimal
strings are found by pattern. Other long tokens are judged by whether their
symbols look drawn at random from the alphabet that the token seems to use:
evenly often (chi-squared), without streaks (runs above and below the middle)
and independent of the symbol before (serial correlation). A long token gives
these tests more to go by than a short one, so each length has its own
threshold, set where the tokens that pass are nearly all random.

Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.session import shared_dir

# Kind, pattern, and the shortest match that counts (of its last group).
FORMS = (
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
    ("random", r"([A-Za-z0-9+/_-]+)", 20),
)
KINDS = [kind for kind, _, _ in FORMS]
# A run of digits and letters below the limits above is no match; demanding
# the length at once saves listing every word.
LONG = {"access": r"(AKIA[A-Z0-9]{12,})", "hex": r"([0-9a-f]{32,})", "random": r"([A-Za-z0-9+/_-]{20,})"}
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# The first alphabet that has all symbols of a token is taken for its encoding.
ENCODINGS = (
    ("decimal", DIGITS),
    ("hex", DIGITS + "abcdef"),
    ("HEX", DIGITS + "ABCDEF"),
    ("base32", LOWER.upper() + "234567"),
    ("base36", DIGITS + LOWER),
    ("BASE36", DIGITS + LOWER.upper()),
    ("base64", LOWER.upper() + LOWER + DIGITS + "+/"),
)
# Of the tokens called random, the share that may be none.
FALSE_SHARE = 0.05
# Steps in which a threshold is searched.
GRID = 100


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (error below 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / 2.5066282746310002 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the ``encoding`` of ``token`` and the chance ``p`` that random symbols look no more regular.

    ``p`` spreads evenly over 0 to 1 for random tokens and is near 0 for words.
    Tokens of a single symbol have 0.
    """
    token = F.translate("token", "-_", "+/")
    encoding = F.coalesce(*(F.when(F.translate(token, symbols, "") == "", F.struct(F.lit(name).alias("encoding"), F.lit(symbols).alias("symbols"))) for name, symbols in ENCODINGS))
    coded = tokens.withColumn("alphabet", encoding).withColumn(
        "symbols", F.transform(F.split(token, ""), lambda symbol: F.instr(F.col("alphabet.symbols"), symbol) - 1)
    )
    size, symbols, zero = F.length("alphabet.symbols"), F.col("symbols"), F.lit(0.0)
    following = F.slice(symbols, F.lit(2), F.size(symbols))
    # Values that later ones use more than once are columns, so that each is computed once.
    coded = coded.withColumns(
        {
            "n": F.size(symbols).cast("double"),
            "distinct": F.array_distinct(symbols),
            "pairs": F.slice(F.arrays_zip(symbols.alias("a"), following.alias("b")), F.lit(1), F.size(symbols) - 1),
            "mean": F.aggregate(symbols, zero, lambda total, x: total + x) / F.size(symbols),
            "high": F.size(F.filter(symbols, lambda x: x >= size / 2)).cast("double"),
        }
    )
    n, high, mean = F.col("n"), F.col("high"), F.col("mean")
    squares = F.aggregate("distinct", zero, lambda total, s: total + F.pow(F.size(F.filter(symbols, lambda x: x == s)), 2))
    runs = 1 + F.size(F.filter("pairs", lambda pair: (pair["a"] >= size / 2) != (pair["b"] >= size / 2)))
    spread = F.aggregate(symbols, zero, lambda total, x: total + F.pow(x - mean, 2))
    shared = F.aggregate("pairs", zero, lambda total, pair: total + (pair["a"] - mean) * (pair["b"] - mean))
    coded = coded.withColumns({"runs": runs, "mean_runs": 2 * high * (n - high) / n + 1, "shared": shared, "spread": spread, "squares": squares})
    mean_runs = F.col("mean_runs")
    coded = coded.withColumns(
        {
            "uneven": (size / n * F.col("squares") - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n),
            "streaks": F.abs((F.col("runs") - mean_runs) / F.sqrt(F.greatest((mean_runs - 1) * (mean_runs - 2) / (n - 1), F.lit(1e-9)))),
            "serial": F.abs((F.col("shared") / F.greatest("spread", F.lit(1e-9)) + 1 / n) * F.sqrt(n)),
        }
    )
    worst = F.least(_upper_tail(F.col("uneven")), 2 * _upper_tail(F.col("streaks")), 2 * _upper_tail(F.col("serial")))
    p = F.when(F.size("distinct") > 1, 1 - F.pow(1 - worst, 3)).otherwise(0.0)
    return coded.select(*(F.col(f"`{name}`") for name in tokens.columns), F.col("alphabet.encoding").alias("encoding"), p.alias("p"))


def thresholds(judged: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Least ``p`` to accept for every ``encoding`` and ``size`` (whole binary logarithm of the length).

    Random tokens have even ``p``, so twice those above one half estimate how
    many there are, and how many of the tokens from a threshold on. The lowest
    threshold is taken whose other tokens are at most ``false_share`` of all, give
    or take what chance allows in so many. It is never below ``1 / GRID``. The
    result has a row per encoding and length class at most.
    """
    own = ["encoding", "size"]
    counts = judged.groupBy(*own, F.least(F.floor(F.col("p") * GRID), F.lit(GRID - 1)).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy(*own).orderBy(F.desc("step")))
    random = 2 * F.sum(F.when(F.col("step") >= GRID // 2, F.col("n")).otherwise(0)).over(Window.partitionBy(*own))
    steps = counts.withColumns({"above": above, "random": random})
    others = F.col("above") - F.col("random") * (1 - F.col("step") / GRID)
    return steps.filter((F.col("step") > 0) & (others <= false_share * F.col("above") + F.sqrt("above"))).groupBy(*own).agg((F.min("step") / GRID).alias("least"))


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and the ``secrets`` of every row of ``docs(doc_id, text)``.

    ``secrets`` lists ``start``, ``end`` (code points, end exclusive), ``place`` of the
    kind in ``KINDS`` and ``kind``, in this order. Matches of one kind never overlap;
    those of kind random overlap no other. Null and empty texts have an empty
    list, repeated rows are rows of their own, and other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"), *(F.regexp_extract_all(text, F.lit(LONG.get(kind, pattern)), F.lit(0)).alias(kind) for kind, pattern, _ in FORMS))

    def matches(place: int) -> Column:
        """Length of the text before each match since the last one, and the match."""
        kind, pattern, _ = FORMS[place]
        between = F.split("text", LONG.get(kind, pattern), -1)
        both = F.arrays_zip(F.transform(between, F.length).alias("before"), F.col(kind).alias("token"))
        listed = F.transform(both, lambda m, i: F.struct(F.lit(place).alias("place"), i.alias("i"), m["before"].alias("before"), m["token"].alias("token")))
        return F.when(F.size(kind) > 0, F.slice(listed, F.lit(1), F.size(kind))).otherwise(F.array().cast("array<struct<place:int,i:int,before:int,token:string>>"))

    # Stored, as the texts are read once only and rows need a lasting number.
    rows = found.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(*(matches(k) for k in range(len(FORMS)))).alias("matches")).checkpoint()
    end = F.sum(F.col("before") + F.length("token")).over(Window.partitionBy("row", "place").orderBy("i"))
    value = F.when(F.col("place") == 0, F.regexp_extract("token", FORMS[0][1], 1)).otherwise(F.col("token"))
    least = F.element_at(F.array(*(F.lit(size) for _, _, size in FORMS)), F.col("place") + 1)
    spans = rows.select("row", F.inline("matches")).withColumn("end", end).filter(F.length(value) >= least)
    spans = spans.select("row", "place", (F.col("end") - F.length("token")).alias("start"), "end", "token")

    unknown = F.col("place") == KINDS.index("random")
    by_start = Window.partitionBy("row").orderBy("start")
    before = F.max(F.when(~unknown, F.col("end"))).over(by_start)
    after = F.min(F.when(~unknown, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    spans = spans.withColumn("apart", apart).filter(~unknown | F.col("apart")).drop("apart").checkpoint()

    # Stored, as each token is judged once but read for the thresholds and against them.
    judged = randomness(spans.filter(unknown)).withColumn("size", F.floor(F.log2(F.length("token")))).checkpoint()
    random = judged.join(F.broadcast(thresholds(judged, false_share)), ["encoding", "size"]).filter("p >= least")
    kept = spans.filter(~unknown).select("row", "start", "end", "place").union(random.select("row", "start", "end", "place"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("place") + 1)
    lists = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "place", "end", kind.alias("kind")))).alias("secrets"))
    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string>>")
    return rows.select("doc_id", "row").join(lists, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))
