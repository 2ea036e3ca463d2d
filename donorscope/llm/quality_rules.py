"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a column expression over the whole text, so a document is judged where it
is read: no shuffle and no user function.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscope.llm.common import WORD, filled_text, free_prefix, where_computed


class Rule(NamedTuple):
    """A ratio must lie within [least, most].

    Documents under ``from_words`` words are exempt, and those that don't meet the condition ``only``.
    """

    ratio: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    only: str | None = None


#: Thresholds of the ratios that ``ratios`` defines, with conditions that ``conditions`` does.
RULES = (
    Rule("mean_word_chars", least=2.0, most=15.0, only="spaced_script"),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.01, from_words=50, only="known_language"),
    Rule("repeated_line_share", most=0.5),
)

#: Frequent function words by language. Documents that declare another language are not judged by them.
STOP_WORDS = {
    "en": ("a", "and", "as", "at", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with"),
    "fr": ("dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "qui", "sur", "un", "une"),
    "de": ("auf", "das", "dem", "den", "der", "die", "ein", "eine", "ist", "mit", "nicht", "und", "von", "zu"),
    "es": ("con", "de", "del", "el", "en", "la", "las", "los", "no", "para", "por", "que", "se", "su", "un", "una", "y"),
    "it": ("che", "con", "da", "del", "della", "di", "e", "il", "in", "la", "le", "non", "per", "si", "sono", "un", "una"),
    "pt": ("as", "com", "da", "de", "do", "e", "em", "na", "no", "não", "o", "os", "para", "por", "que", "um", "uma"),
    "nl": ("de", "een", "en", "het", "in", "is", "met", "niet", "op", "te", "van", "voor", "zijn"),
    "ru": ("а", "в", "для", "и", "из", "к", "как", "на", "не", "но", "о", "от", "по", "с", "что", "это"),
}

#: Letters of scripts that put no spaces between words: Thai to Myanmar, Khmer, and those of China and Japan.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF]"

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_word_steps(p: str) -> list[dict[str, Column]]:
    """Column steps counting the words in windows that occur twice or more in their text.

    Windows are compared by hash. Only texts that have equal windows sort theirs; the
    starts of equal windows then tell how many words they cover, overlaps counted once.
    """
    words, windows, ordered, starts = (F.col(p + x) for x in ("words", "windows", "ordered", "starts"))
    none = F.array().cast("array<bigint>")
    hashed = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i"))))
    no_pairs = F.array().cast("array<struct<h:bigint,i:bigint>>")
    equal = F.zip_with(F.slice(ordered, F.lit(1), F.size(ordered) - 1), F.slice(ordered, F.lit(2), F.size(ordered) - 1),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none))
    covered = F.zip_with(starts, F.slice(starts, F.lit(2), F.size(starts)), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return [
        {p + "windows": F.when(F.size(words) >= WINDOW, hashed).otherwise(none)},
        {p + "ordered": F.when(F.size(F.array_distinct(windows)) < F.size(windows), pairs).otherwise(no_pairs)},
        {p + "starts": F.when(F.size(ordered) > 1, F.sort_array(F.array_distinct(F.flatten(equal)))).otherwise(none)},
        {p + "n_repeat_words": F.when(F.size(starts) > 0, F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x))
         .otherwise(F.lit(0).cast("long"))},
    ]


def ratios(p: str) -> dict[str, Column]:
    """The ratios that rules refer to, from the measures with prefix ``p``."""
    words = F.greatest(F.col(p + "n_words"), F.lit(1))
    return {
        "mean_word_chars": F.col(p + "word_chars") / words,
        "symbols_per_word": F.col(p + "n_symbols") / words,
        "stop_word_share": F.col(p + "n_stop_words") / words,
        "repeated_line_share": F.col(p + "n_dup_lines") / F.greatest(F.col(p + "n_lines"), F.lit(1)),
    }


def conditions(p: str) -> dict[str, Column]:
    """What rules may ask of a document before they judge it."""
    return {
        "known_language": F.col(p + "known_language"),
        "spaced_script": 2 * F.col(p + "n_unspaced") <= F.col(p + "word_chars"),
    }


def compile_rules(rules: tuple[Rule, ...], p: str) -> Column:
    """One boolean column: whether a document meets every rule of the table."""
    values, asked, tests = ratios(p), conditions(p), [F.lit(True)]
    for rule in rules:
        value = values[rule.ratio]
        inside = F.lit(True)
        if rule.least is not None:
            inside = inside & (value >= rule.least)
        if rule.most is not None:
            inside = inside & (value <= rule.most)
        if rule.from_words:
            inside = inside | (F.col(p + "n_words") < rule.from_words)
        tests.append(inside | ~asked[rule.only] if rule.only else inside)
    return reduce(lambda a, b: a & b, tests)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, str]:
    """``docs`` with the measures, ``base_failed`` and ``kept`` under the returned column prefix.

    NULL and empty texts have no words: all their counts are 0, they fail the base rules and
    are not kept. Repeated rows are judged one by one; an empty table stays empty; other
    columns, whatever their names, are left as they are. A text column ``lang`` tells which
    documents the stop words suit; without one, or where it is NULL, they apply.
    """
    p = free_prefix(docs)
    text = filled_text()
    words, lines = F.col(p + "words"), F.col(p + "lines")
    declared = F.lower(F.substring("lang", 1, 2)) if dict(docs.dtypes).get("lang") == "string" else F.lit(None).cast("string")
    out = docs.withColumns({p + "words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                            p + "lines": F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))})
    for step in _repeated_word_steps(p):
        out = out.withColumns(step)
    out = out.withColumns({
        p + "n_words": F.size(words).cast("long"),
        p + "word_chars": (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long"),
        p + "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        p + "n_stop_words": F.size(F.filter(words, lambda w: w.isin(*sorted({w for own in STOP_WORDS.values() for w in own})))).cast("long"),
        p + "known_language": F.coalesce(declared.isin(*STOP_WORDS), F.lit(True)),
        p + "n_unspaced": F.regexp_count(text, F.lit(UNSPACED)),
        p + "n_lines": F.size(lines).cast("long"),
        p + "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    })
    failed = (F.col(p + "n_words") < MIN_WORDS) | (
        100 * F.col(p + "n_repeat_words") > MAX_REPEAT_PERCENT * F.col(p + "n_words"))
    out = out.withColumn(p + "base_failed", failed)
    return out.withColumn(p + "kept", ~F.col(p + "base_failed") & compile_rules(rules, p)), p


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: doc_id, the measures, ``base_failed`` and ``kept``."""
    judged, p = judge(docs, rules)
    return judged.select("doc_id", *(F.col(p + x).alias(x) for x in (*MEASURES, "base_failed", "kept")))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that meet the rules, with their own columns only."""
    judged, p = judge(docs, rules)
    return where_computed(judged, F.col(p + "kept")).select(*(judged[c] for c in docs.columns))
