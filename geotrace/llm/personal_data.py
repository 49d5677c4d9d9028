"""Personal data: known formats, and identifiers found by the words around them.

E-mail and network addresses, card and phone numbers are found by their format.
They seed a search for identifiers of other formats: words that often stand right
before known ones become patterns, patterns and the number-like strings after them
score each other in rounds over the whole corpus, and strings that only confident
patterns introduce are reported too ("Phone: 555-2748").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrace.operators.joins import join_lookup
from geotrace.llm.tables import materialize
from geotrace.session import tidy

# Formats by kind.  Possessive quantifiers and \G (the end of the match before)
# keep the search linear in long runs of letters or digits; what is found equals
# the leftmost greedy matches of the plain patterns.
LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(FORMATS)
# What may be an identifier of another format: groups of letters and digits, each
# with a digit, joined by single spaces, dots, dashes or a bracketed group, with five
# or more digits in all.  Text from a plus sign on is left to the phone format.
GROUP = "(?=[A-Za-z]*+[0-9])[A-Za-z0-9]++"
BLOCK = rf"{GROUP}(?:[.-]{GROUP})*+(?![\w@]|[.-]\w)"
BRACKETED = r"\([0-9]++\)[ .-]?"
OTHER = (
    r"(?<![\w.@+-])(?=[+(]{0,2}[A-Za-z]*+[0-9])(?=\+?(?:[A-Za-z ().-]*+[0-9]){5})"
    rf"\+?(?:{BRACKETED})?{BLOCK}(?:(?:[ .-]?{BRACKETED}| ){BLOCK})*+"
)

MIN_SEEDS = 3
CONFIDENT = 0.5
SETTLED = 1e-6


def _hits(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """Array of matches in order, each with the length of the text between it and
    the match before, the word before it, and whether that word is only ``part`` of
    what stands between white space."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    gaps = F.split(text, pattern, -1)
    hits = F.transform(
        F.arrays_zip(found.alias("hit"), F.slice(gaps, 1, F.size(found)).alias("gap")),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            x["hit"].alias("hit"),
            F.length(x["gap"]).alias("gap"),
            F.lower(F.regexp_extract(F.right(x["gap"], F.lit(60)), r"([^\s]{1,40})\s*$", 1)).alias("cue"),
            (~F.right(F.concat(F.when(i == 0, " ").otherwise(""), x["gap"]), F.lit(61)).rlike(r"\s[^\s]{1,40}\s+$")).alias("part"),
        ),
    )
    return F.when(text.contains(needs) if len(needs) == 1 else text.rlike(needs), hits)


def _digit_sum(digits: Column) -> Column:
    return F.aggregate(F.split(digits, ""), F.lit(0), lambda total, d: total + F.coalesce(d.try_cast("int"), F.lit(0)))


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts
    double, with its own digits summed."""
    back = F.reverse(digits)
    plain = F.regexp_replace(back, "(.).?", "$1")
    doubled = F.translate(F.regexp_replace(back, ".(.?)", "$1"), "0123456789", "0246813579")
    return (_digit_sum(plain) + _digit_sum(doubled)) % 10 == 0


def _valid(kind: Column, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    parts = F.split(hit, r"\.")
    return (
        F.when(kind == "ip", F.forall(parts, lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(p.try_cast("int"), F.lit(999)) <= 255)))
        .when(kind == "card", F.length(digits).between(13, 19) & _luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "other", (F.length(digits) >= 5) & ~hit.startswith("+"))
        .otherwise(True)
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every match in the texts: ``file`` (a number for the row), ``doc_id``, ``kind``
    (``other`` for number-like strings of no known format), ``first``, ``last`` (code
    points, end exclusive), ``hit``, ``cue``, the word before it, and ``part``, whether the cue
    is joined to other text.  Rows without a match have one row with nulls.  Strings
    that overlap a known identifier have no kind."""
    text = F.col("text")
    files = docs.select(F.monotonically_increasing_id().alias("file"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    searched = [_hits(text, k, p, {"email": "@", "phone": "+"}.get(k, "[0-9]")) for k, p in FORMATS.items()]
    searched.append(_hits(text, "other", OTHER, "[0-9]{2}"))
    hits = (
        files.select("file", "doc_id", F.explode_outer(F.filter(F.array(*searched), lambda found: F.size(found) > 0)).alias("hits"))
        .select("file", "doc_id", F.posexplode_outer("hits").alias("order", "x"))
        .select("file", "doc_id", "order", "x.*")
        .repartition("file")
    )
    so_far = Window.partitionBy("file", "kind").orderBy("order")
    last = F.sum(F.col("gap") + F.length("hit")).over(so_far)
    placed = hits.withColumn("last", last.cast("long")).withColumn("first", F.col("last") - F.length("hit"))
    kept = placed.withColumn("kind", F.when(_valid(F.col("kind"), F.col("hit")), F.col("kind")))
    known, by_file = F.col("kind") != "other", Window.partitionBy("file")
    reached = F.max(F.when(known, F.col("last"))).over(by_file.orderBy("first"))
    ahead = F.min(F.when(known, F.col("first"))).over(by_file.orderBy(F.desc("first")))
    covered = F.coalesce(~known & ((reached > F.col("first")) | (ahead < F.col("last"))), F.lit(False))
    marked = kept.withColumn("covered", covered).withColumn("kind", F.when(~F.col("covered"), F.col("kind")))
    return marked.select("file", "doc_id", "kind", "first", "last", "hit", "cue", "part")


def score_strings(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Strings of no known format that confident patterns introduce: ``hit``, ``kind``.

    A pattern is a word with at least ``MIN_SEEDS`` different known identifiers right
    after it.  Its confidence is the summed score of the strings after it over all
    its occurrences in the corpus, so common words get next to none.  It occurs where
    it stands between white space, and where a string follows it without any ("tel:").  A string
    scores as its best pattern; known identifiers score 1.  Scores are passed to and
    fro on the table of (pattern, string) pairs until no confidence changes by more
    than ``SETTLED``.  Strings that score as the very pattern are solved for, not
    passed round: c = (known + others + own * c) / n gives c = (known + others) /
    (n - own).  So a pattern that few known identifiers follow settles as fast as any.
    """
    pairs = materialize(candidates.where("kind IS NOT NULL AND cue <> ''").groupBy("cue", "hit", "kind").agg(F.count("*").alias("count"), F.count_if("part").alias("n_part")), "pairs")
    seeds = pairs.where("kind <> 'other'").groupBy("cue").agg(F.count_distinct("hit").alias("n"), F.mode("kind", True).alias("cue_kind"))
    patterns = materialize(seeds.where(F.col("n") >= MIN_SEEDS).select("cue", "cue_kind"), "patterns")
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("cue"))
    alone = words.join(patterns, "cue", "left_semi").groupBy("cue").agg(F.count("*").alias("n"))
    joined = pairs.groupBy("cue").agg(F.sum("n_part").alias("n"))
    often = materialize(alone.unionByName(joined).groupBy("cue").agg(F.sum("n").alias("n_cue")), "often")
    edges = materialize(join_lookup(pairs, patterns.join(often, "cue"), ["cue"], ["hit"]), "edges")
    known = F.coalesce(F.sum(F.when(F.col("kind") != "other", F.col("count"))), F.lit(0))
    totals = edges.groupBy("cue").agg(F.first("cue_kind").alias("cue_kind"), F.first("n_cue").alias("n_cue"), known.alias("known"))
    confidences = materialize(totals.withColumn("confidence", F.least(F.col("known") / F.col("n_cue"), F.lit(1.0))), "confidences")
    others = edges.where("kind = 'other'").select("cue", "hit", "count")
    change = 1.0
    while change > SETTLED:
        judged = join_lookup(others, confidences.select("cue", "cue_kind", "confidence"), ["cue"], ["hit"])
        best = F.max(F.struct("confidence", "cue", "cue_kind")).alias("best")
        strings = materialize(judged.groupBy("hit").agg(best), "strings")
        is_own = F.col("best.cue") == F.col("cue")
        passed = join_lookup(others, strings, ["hit"], ["cue"]).groupBy("cue").agg(
            F.sum(F.when(is_own, F.col("count")).otherwise(0)).alias("own"),
            F.sum(F.when(is_own, 0.0).otherwise(F.col("count") * F.col("best.confidence"))).alias("passed"),
        )
        earlier = confidences.select("cue", "cue_kind", "n_cue", "known", F.col("confidence").alias("before"))
        sure = F.col("known") + F.coalesce("passed", F.lit(0.0))
        settled = sure / F.greatest(F.col("n_cue") - F.coalesce("own", F.lit(0)), sure)
        confidences = materialize(earlier.join(passed, "cue", "left").withColumn("confidence", settled).drop("own", "passed"), "confidences")
        change = confidences.agg(F.max(F.abs(F.col("confidence") - F.col("before")))).first()[0] or 0.0
    return strings.where(F.col("best.confidence") >= CONFIDENT).select("hit", F.col("best.cue_kind").alias("new_kind"))


@tidy
def find(docs: DataFrame) -> DataFrame:
    """Personal data of every document: ``doc_id`` and ``spans``, an array of
    ``order`` (place of the kind in ``KINDS``), ``first``, ``last`` (code points, end
    exclusive), ``kind`` and ``learned`` (found by its context, not its format).

    Null texts count as empty; repeated rows are searched each; an empty table gives
    no rows; other columns are not read.
    """
    candidates = materialize(find_candidates(docs), "candidates")
    learned = join_lookup(candidates, score_strings(docs, candidates), ["hit"], ["file"], "left")
    kind = F.when(F.col("kind") == "other", F.col("new_kind")).otherwise(F.col("kind"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int").alias("order")
    span = F.struct(order, "first", "last", kind.alias("kind"), (F.col("kind") == "other").alias("learned"))
    spans = learned.groupBy("file", "doc_id").agg(F.array_sort(F.collect_list(F.when(kind.isNotNull(), span))).alias("spans"))
    return spans.select("doc_id", "spans")
