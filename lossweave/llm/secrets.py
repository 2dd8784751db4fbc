"""Finding secrets in texts: known credential forms, and strings that look randomly generated.

*Known forms* are assignments of a password or key, access-key ids and long hexadecimal numbers.

*Random strings.*  Every other run of 20 or more key characters is tested.  Its encoding is
inferred from its characters: the smallest alphabet that has them all.  A generated string uses that
alphabet evenly (chi-squared test) and without serial correlation.  The remaining question is
whether ordinary text could look like this by chance: two tests answer it, one on how often
characters repeat and one on the runs of digits, capitals and small letters.  Their joint p-value
gets sharper with length.  The false-discovery rate is controlled over the whole corpus, apart
for each length class, so that many short strings cannot hide behind a few long ones.

All steps are DataFrame expressions.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossweave.functions.numeric import normal_sf
from lossweave.llm.columns import let
from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
LEAST_VALUE = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
KEY_CHARACTERS = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
BLOCK_MATCHES = 256
SPANS = "array<struct<start: int, kind: int, end: int, found: string>>"

# Letters with their 64 codes; "-" and "_" of the URL form count as "+" and "/".
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# Alphabets and their sizes, from the smallest on.  A string that happens to use only a part of its
# generator's alphabet is spread evenly over that part.
ENCODINGS = [(r"^[0-9]+$", 10), (r"^([0-9a-f]+|[0-9A-F]+)$", 16), (r"^([a-z]+|[A-Z]+)$", 26),
             (r"^([a-z2-7]+|[A-Z2-7]+)$", 32), (r"^([a-z0-9]+|[A-Z0-9]+)$", 36),
             (r"^[A-Za-z]+$", 52), (r"^[A-Za-z0-9]+$", 62)]
# Ordinary text: chance that two of its characters are equal, the variance of a character's
# share, and the chance that neighbours differ in class (digit, capital, small letter, sign).
TEXT_REPEATS, TEXT_SPREAD, TEXT_CHANGES = 0.07, 0.002, 0.08
FALSE_DISCOVERIES = 0.001
LARGEST_Z = 3.5


def spans_of(text: Column, pattern: str, kind: int) -> Column:
    """Start, kind, end and text of every match of a pattern, left to right.

    Matches are placed in blocks of ``BLOCK_MATCHES``, first within the block, then after the
    blocks before it, so the time for a text grows with the number of its matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text before each match, and last what follows them all.
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("found")))
    none = F.array().cast(SPANS)

    def place(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + F.coalesce(F.length(match["found"]), F.lit(0))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
            match["found"].alias("found")))).alias("spans"))

    def blocks(matches: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK_MATCHES))
        return F.transform(starts, lambda start: F.aggregate(
            F.slice(matches, start, F.lit(BLOCK_MATCHES)),
            F.struct(F.lit(0).alias("at"), none.alias("spans")), place))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, block: F.concat(
            ends, F.array(F.element_at(ends, -1) + block["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), moved))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["spans"], lambda span: F.struct(
            (span["start"] + by).alias("start"), span["kind"].alias("kind"),
            (span["end"] + by).alias("end"), span["found"].alias("found")))

    placed = let(matches, lambda found: let(blocks(found), joined))
    return F.when(text.rlike(pattern), F.filter(
        placed, lambda span: span["found"].isNotNull()).cast(SPANS)).otherwise(none)


def known_secrets(text: Column) -> list[Column]:
    """The spans of each known form."""
    assigned = F.filter(spans_of(text, ASSIGNMENT, 0), lambda span: F.length(
        F.regexp_extract(span["found"], ASSIGNMENT, 2)) >= LEAST_VALUE)
    return [assigned, spans_of(text, ACCESS_KEY, 1), spans_of(text, HEXADECIMAL, 2)]


def test_strings(strings: DataFrame) -> DataFrame:
    """Adds ``p_value`` of each ``found`` string: could it be ordinary text?

    It is 1 for strings that are not evenly spread over their alphabet or that follow a sequence.
    """
    plain = F.translate("found", "-_=", "+/")
    size = F.coalesce(*(F.when(plain.rlike(pattern), size) for pattern, size in ENCODINGS),
                      F.lit(64))
    coded = strings.withColumns({
        "n": F.length(plain).cast("double"), "size": size,
        "codes": F.transform(F.regexp_extract_all(plain, F.lit("."), F.lit(0)),
                             lambda c: F.instr(F.lit(BASE64), c).cast("double"))})
    squares = F.aggregate(F.array_distinct("codes"), F.lit(0.0), lambda total, code: total + F.pow(
        F.size(F.filter("codes", lambda other: other == code)).cast("double"), F.lit(2.0)))
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        "found", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    mean = F.aggregate("codes", F.lit(0.0), lambda total, code: total + code) / F.col("n")
    measured = coded.withColumns({"squares": squares, "runs": F.length(classes) - 1, "mean": mean})
    off = F.transform("codes", lambda code: code - F.col("mean"))
    measured = measured.withColumn("off", off).withColumns({
        "spread": F.aggregate("off", F.lit(0.0), lambda total, x: total + x * x),
        "serial": F.aggregate(F.zip_with(
            F.slice("off", F.lit(1), F.size("off") - 1), F.slice("off", F.lit(2), F.size("off") - 1),
            lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)})
    n, k = F.col("n"), F.col("size")
    uneven = (F.col("squares") * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1))
    trend = F.abs(F.col("serial")) / F.greatest("spread", F.lit(1e-9)) * F.sqrt(n)
    repeats = (F.col("squares") - n) / (n * (n - 1))
    fewer_repeats = (TEXT_REPEATS - repeats) / F.sqrt(
        2 * TEXT_REPEATS / (n * (n - 1)) + 4 * TEXT_SPREAD / n)
    more_runs = (F.col("runs") - (n - 1) * TEXT_CHANGES) / F.sqrt(
        (n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES))
    random = (uneven < LARGEST_Z) & (trend < LARGEST_Z)
    return measured.withColumn("p_value", F.when(
        random, normal_sf((fewer_repeats + more_runs) / F.sqrt(F.lit(2.0)))).otherwise(1.0)).select(
        *strings.columns, "p_value")


def discoveries(tested: DataFrame) -> DataFrame:
    """The strings whose p-values stand out among all of their length class.

    Benjamini-Hochberg on a histogram of p-values (steps of 0.1 in the decimal exponent), so the
    table that is ranked has a fixed size.
    """
    binned = tested.withColumns({
        "length_class": F.floor(F.log2(F.length("found")) * 2).cast("int"),
        "step": F.floor(-F.log10(F.greatest("p_value", F.lit(1e-30))) * 10).cast("int")})
    counts = binned.groupBy("length_class", "step").agg(F.count("found").alias("n"))
    whole = Window.partitionBy("length_class")
    ranked = counts.withColumns({
        "rank": F.sum("n").over(whole.orderBy(F.desc("step"))), "all": F.sum("n").over(whole)})
    limits = ranked.where(F.pow(F.lit(10.0), -F.col("step") / 10) <= FALSE_DISCOVERIES * F.col(
        "rank") / F.col("all")).groupBy("length_class").agg(F.min("step").alias("least"))
    return binned.join(limits, "length_class").where("step >= least").select(*tested.columns)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda span: F.concat_ws(
        ":", names[span["kind"]], span["start"], span["end"])), ",")


def strings_elsewhere(spans: DataFrame) -> DataFrame:
    """The random-string candidates (``row_no, span, found``) that no known form overlaps."""
    known = F.col("span.kind") < 3
    rising, falling = (Window.partitionBy("row_no").orderBy(order) for order in (
        F.col("start"), F.desc("start")))
    placed = spans.withColumn("start", F.col("span.start")).withColumns({
        "reached": F.max(F.when(known, F.col("span.end"))).over(
            rising.rangeBetween(Window.unboundedPreceding, 0)),
        "next": F.min(F.when(known, F.col("start"))).over(
            falling.rangeBetween(Window.unboundedPreceding, -1))})
    free = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (
        F.col("next").isNull() | (F.col("next") >= F.col("span.end")))
    return placed.where(~known & free).select("row_no", "span", F.col("span.found").alias("found"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and the spans found in its text.

    ``known`` holds the known forms and ``random`` the random strings elsewhere; each span has
    ``start``, ``kind`` (0 assign, 1 access, 2 hex, 3 random), ``end`` and ``found``.  Null and
    empty texts have none.  Repeated rows are reported as often as they occur.  Other columns
    are ignored.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    found = write_once(docs.select(
        F.monotonically_increasing_id().alias("row_no"), docs["doc_id"],
        F.concat(*known_secrets(text)).alias("known"),
        spans_of(text, KEY_CHARACTERS, 3).alias("strings")), "secrets")
    strings = strings_elsewhere(found.select("row_no", F.explode(F.concat("known", "strings"))
                                             .alias("span")))
    random = discoveries(test_strings(strings)).groupBy("row_no").agg(
        F.collect_list("span").alias("random"))
    return found.join(random, "row_no", "left").select(
        "doc_id", "known", F.coalesce("random", F.array().cast(SPANS)).alias("random"))


def secrets_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets of every document of a folder."""
    found = find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    count = lambda kind: F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"),
                        count(2).alias("n_hex"), F.sha2(listed(F.col("known")), 256).alias(
                            "base_sha256"), listed(F.concat("known", "random")).alias("spans"))
