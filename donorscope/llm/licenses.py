"""Scan for licence notices: normalised text against templates by Dice coefficient.

A notice is a run of neighbouring lines and sentences. Two thirds of a template's word pairs must
occur in a text for the two to be alike enough, so any notice holds one of a few chosen pairs of its
template, and texts without any are done with. In the others, each line or sentence is tried as a
start with the end that suits it best; starts that a neighbour beats drop out. What is left is
compared word pair by word pair with its template, if the sizes and the named version agree.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorscope.llm.common import stored, where_computed
from donorscope.llm.license_templates import TEMPLATES

MIN_DICE = 0.8
#: Starts and ends are judged by counts of words, which may differ this much from the coefficient.
SLACK = 0.2
#: Where a line or a sentence ends and another with words follows.
BREAK = r"(?<=\n|[.!?;:]\s)(?=[^\n]*[\p{L}\p{N}])"


def normalized_words(text: Column) -> Column:
    """Lower-case words of letters, digits and inner dots, so that punctuation and wrapping don't count."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[\p{L}\p{N}]+)*"), F.lit(0))


def pair_list(words: Column) -> Column:
    """The pairs of neighbouring words, as hashes, which are quicker to compare than text."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), pairs), F.slice(words, F.lit(2), pairs), lambda a, b: F.xxhash64(a, b))


def bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(pair_list(words))


def template_table(df: DataFrame, templates: dict[str, str]) -> DataFrame:
    """(license, own, letters, size, versions): word pairs of each template with their length, its words, and the forms of the version it names."""
    rows = []
    for name, text in templates.items():
        found = re.search(r"-(\d+\.\d+)", name)
        short = found[1].removesuffix(".0") if found else ""
        rows.append((name, text, [found[1], short, f"v{found[1]}", f"v{short}"] if found else []))
    table = df.sparkSession.createDataFrame(rows, "license string, text string, versions array<string>")
    table = table.withColumn("words", normalized_words(F.col("text")))
    versions = F.when(F.arrays_overlap("words", "versions"), F.col("versions")).otherwise(F.array().cast("array<string>"))
    long = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.length(a) + F.coalesce(F.length(b), F.lit(0)))
    pairs = pair_list(F.col("words"))
    letters = F.map_from_entries(F.array_distinct(F.arrays_zip(pairs.alias("pair"), F.slice(long, F.lit(1), F.size(pairs)).alias("letters"))))
    table = table.select("license", F.array_distinct(pairs).alias("own"), letters.alias("letters"), F.size("words").alias("size"), versions.alias("versions"))
    return df.sparkSession.createDataFrame(table.collect(), table.schema)


def telling_pairs(table: list, min_dice: float) -> set[int]:
    """Word pairs of which every notice has one: per template the longest ones, one more than a notice may lack."""
    chosen: set[int] = set()
    for row in table:
        needed = math.ceil(min_dice / (2 - min_dice) * len(row["own"]) - 1e-9)
        chosen.update(sorted(row["own"], key=lambda pair: (-row["letters"][pair], pair))[:len(row["own"]) - needed + 1])
    return chosen


def candidate_runs(texts: DataFrame, table: DataFrame, min_dice: float) -> DataFrame:
    """(row, license, first, last, begin, end): runs of pieces that may be notices, at most one per start and template.

    ``first`` and ``last`` are pieces, ``begin`` and ``end`` characters.
    """
    pieces = texts.select("row", F.posexplode(F.split("text", BREAK, -1)).alias("place", "piece")).withColumn("words", normalized_words(F.col("piece")))
    so_far = Window.partitionBy("row").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.select("row", "place", F.size("words").alias("n"), F.length("piece").alias("chars"), pair_list(F.col("words")).alias("pairs"))
    pieces = pieces.withColumn("upto", F.sum("n").over(so_far)).withColumn("end", F.sum("chars").over(so_far))
    known = table.select("license", "size", F.size("own").alias("m"), F.explode("own").alias("pair"))
    common = pieces.select("row", "place", "n", "upto", "chars", "end", F.explode("pairs").alias("pair")).join(F.broadcast(known), "pair")
    # A template can only be alike if so many of its different pairs occur anywhere in the text.
    enough = common.groupBy("row", "license", "m").agg(F.count_distinct("pair").alias("different")).where(
        F.col("different") + 1 >= min_dice / (2 - min_dice) * F.col("m")).select("row", "license")
    shared = (common.groupBy("row", "license", "size", "place", "n", "upto", "chars", "end").agg(F.count(F.lit(1)).alias("shared"))
              .join(enough, ["row", "license"]))
    # One more pair may reach into the next piece.
    hit = F.struct("place", (F.col("upto") - F.col("n")).alias("before"), "upto", (F.col("shared") + 1).alias("shared"),
                   (F.col("end") - F.col("chars")).alias("begin"), "end")
    lines = shared.groupBy("row", "license", "size").agg(F.array_sort(F.collect_list(hit)).alias("hits"))
    size, most = F.col("size"), (2 - min_dice + SLACK) / (min_dice - SLACK) * F.col("size") + 1

    def best_end(a: Column, i: Column) -> Column:
        # Every piece with a shared pair has two words or more.
        near = F.filter(F.slice("hits", i + 1, F.ceil(most / 2).cast("int")), lambda b: b["upto"] - a["before"] <= most)
        zero = F.lit(0).cast("long")
        start = F.struct(zero.alias("shared"), F.struct(F.lit(0.0).alias("alike"), F.lit(0).alias("last"), zero.alias("end")).alias("best"))

        def longer(state: Column, b: Column) -> Column:
            total = state["shared"] + b["shared"]
            here = F.struct(likeness(total, b["upto"] - a["before"]).alias("alike"), b["place"].alias("last"), b["end"].alias("end"))
            return F.struct(total.alias("shared"), F.greatest(state["best"], here).alias("best"))

        best = F.aggregate(near, start, longer, lambda state: state["best"])
        return F.struct(best.alias("best"), a["place"].alias("first"), a["begin"].alias("begin"))

    def likeness(common: Column, words: Column) -> Column:
        return 2.0 * F.least(common, size, words) / (words + size)

    starts = lines.select("row", "license", F.transform("hits", best_end).alias("runs"))
    runs = starts.select("row", "license", F.posexplode("runs").alias("i", "run")).select("row", "license", "i", "run.first", "run.begin", "run.best.*")
    # Neighbouring starts of one notice overlap; only the best stays.
    order = Window.partitionBy("row", "license").orderBy("i")
    beaten = F.lit(False)
    for side in (F.lag, F.lead):
        other = {c: side(c).over(order) for c in ("alike", "first", "last")}
        beaten = beaten | F.coalesce((other["alike"] > F.col("alike")) & (other["first"] <= F.col("last")) & (F.col("first") <= other["last"]), F.lit(False))
    return runs.withColumn("beaten", beaten).where(~F.col("beaten") & (F.col("alike") >= min_dice - SLACK)).select(
        "row", "license", "first", "last", "begin", "end")


def license_notices(docs: DataFrame, templates: dict[str, str] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per notice found: doc_id, notice (its text), license and dice.

    Each run gets its most similar template, ties to the greater name. Of runs that overlap,
    the one that shares most with its template is the notice; a document reports equal notices
    once. Texts that are NULL or empty have none; repeated rows each report their own.
    """
    table = template_table(docs, templates)
    telling = ",".join(map(str, sorted(telling_pairs(table.collect(), min_dice))))
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), pair_list(normalized_words(F.col("text"))).alias("pairs"))
    # Row numbers can differ when a table is computed again, so they are stored with it.
    texts = stored(where_computed(numbered, F.expr(f"exists(pairs, pair -> pair in ({telling or 'null'}))")).drop("pairs"), "licence-texts")
    runs = candidate_runs(texts, table, min_dice)
    notice = F.substring("text", F.col("begin") + 1, F.col("end") - F.col("begin"))
    judged = runs.join(texts, "row").withColumn("notice", notice).withColumn("words", normalized_words(F.col("notice")))
    judged = judged.select("row", "first", "last", "license", "notice", "words", bigrams(F.col("words")).alias("pairs"))
    n, m = F.size("pairs"), F.size("own")
    low, high = min_dice / (2 - min_dice), (2 - min_dice) / min_dice
    agree = (n >= low * m) & (n <= high * m) & ((F.size("versions") == 0) | F.arrays_overlap("words", "versions"))
    compared = judged.join(F.broadcast(table.drop("letters", "size")), "license").where(agree).select(
        "row", "first", "last", "notice", "license", (n + m).alias("both"), F.size(F.array_intersect("pairs", "own")).alias("shared"))
    alike = where_computed(compared.withColumn("dice", 2.0 * F.col("shared") / F.col("both")), F.col("dice") >= min_dice)
    best = alike.groupBy("row", "first", "last").agg(F.max(F.struct("dice", "license", "shared", "notice")).alias("best"))
    ranked = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "best.shared", "best.dice", "first", "last", "best.license", F.btrim("best.notice", F.lit(" \t\r\n")).alias("notice"))), asc=False).alias("found"))
    apart = lambda chosen, x: ~F.exists(chosen, lambda y: (y["first"] <= x["last"]) & (x["first"] <= y["last"]))
    chosen = F.aggregate("found", F.slice("found", 1, 0), lambda chosen, x: F.when(apart(chosen, x), F.concat(chosen, F.array(x))).otherwise(chosen))
    notices = F.array_distinct(F.transform(chosen, lambda x: F.struct(x["notice"].alias("notice"), x["license"].alias("license"), x["dice"].alias("dice"))))
    return texts.select("row", "doc_id").join(ranked.select("row", F.explode(notices).alias("found")), "row").select("doc_id", "found.*")
