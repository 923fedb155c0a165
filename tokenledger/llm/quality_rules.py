"""Quality rules whose strictness depends on how a document's host behaves.

Everything is made of DataFrame functions.  A few rules always hold.  The softer ones have
exceptions that are fine now and then, so breaking one counts only on hosts that break it
habitually.  Rates of small hosts say little; they are shrunk toward the rate of all hosts with
a beta prior fitted to the spread between hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.tables import keep, small

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Share of a host's documents that may break a soft rule before breaking it counts.
HABIT = 0.01

_SPACE = r"[\x20\x09-\x0D]+"


def _soft_rules() -> dict[str, Column]:
    """Many symbols, many repeated lines, very short or very long words."""
    words, chars = F.col("measures.n_words"), F.col("measures.word_chars")
    return {
        "symbols": 10 * F.col("measures.n_symbols") > words,
        "lines": 10 * F.col("measures.n_dup_lines") > 3 * F.col("measures.n_lines"),
        "lengths": (chars < 3 * words) | (chars > 12 * words),
    }


def _joined(first: str, second: str, places: int) -> Column:
    """Hash of each element of one array and the element so many places further on in another."""
    later = F.slice(second, F.lit(places + 1), F.size(second))
    return F.zip_with(first, later, lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame, text_col: str, host_col: str, columns: list[str]) -> DataFrame:
    """Columns ``row`` (the named ones of the document), ``host`` and ``measures`` (what the rules use).

    Repeated windows are found within a row: window hashes are sorted together with their positions,
    equal neighbours give the repeated positions, and the words these cover are counted once each.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select(F.struct(*columns).alias("row"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), text.alias("text"))
    step = step.withColumns({"words": F.array_remove(F.split("text", _SPACE), ""), "lines": lines})
    step = step.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    step = step.withColumn("twos", _joined("hashes", "hashes", 1))
    step = step.withColumn("fours", _joined("twos", "twos", 2))
    step = step.withColumn("windows", F.slice(_joined("fours", "hashes", 4), F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))))
    placed = F.sort_array(F.transform("windows", lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("at"))))
    step = step.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    twice = F.filter(
        "placed",
        lambda window, i: window["hash"].eqNullSafe(F.get("placed", i + 1)["hash"])
        | ((i > 0) & window["hash"].eqNullSafe(F.get("placed", F.greatest(i - 1, F.lit(0)))["hash"])),
    )
    step = step.withColumn("repeated", F.sort_array(F.transform(twice, lambda window: window["at"])))
    covered = F.aggregate(
        F.transform("repeated", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, words: total + words,
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("lines"),
    }
    return step.select("row", "host", F.struct(*(value.cast("long").alias(name) for name, value in measures.items())).alias("measures"))


def _habits(measured: DataFrame) -> DataFrame:
    """Per host, which soft rules it breaks habitually."""
    rules = _soft_rules()
    hosts = keep(measured.groupBy("host").agg(F.count("*").alias("n"), *(F.count_if(rule).alias(name) for name, rule in rules.items())))
    overall = hosts.agg(
        F.sum("n").alias("n"),
        *(F.sum(name).alias(name) for name in rules),
        *(F.var_pop(F.col(name) / F.col("n")).alias(f"{name}_spread") for name in rules),
    ).first()
    habits = []
    for name in rules:
        mean = (overall[name] or 0) / (overall["n"] or 1)
        spread = overall[f"{name}_spread"] or 1e-9
        weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6)
        habits.append(((F.col(name) + weight * mean) / (F.col("n") + weight) > HABIT).alias(name))
    return small(hosts.select("host", F.struct(*habits).alias("habits")))


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source", columns: list[str] | None = None) -> DataFrame:
    """One row per document: ``row`` (its ``columns``, or all), ``measures``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ten words, or when over a fifth of its words lie in
    five-word windows that occur twice or more.  It is kept if it passes them and breaks no soft rule that
    its host breaks habitually.  Clean documents are thus kept whatever their host does.

    Null texts count as empty and fail.  Documents without a host share one.  Repeated rows are judged
    alike; no row is added or lost, and input columns of any name stay in ``row``.
    """
    measured = keep(measure(docs, text_col, host_col, columns or docs.columns))
    words = F.col("measures.n_words")
    failed = (words < MIN_WORDS) | (100 * F.col("measures.n_repeat_words") > MAX_REPEAT_PERCENT * words)
    broken = F.lit(False)
    for name, rule in _soft_rules().items():
        broken = broken | (F.col("habits")[name] & rule)
    return measured.join(_habits(measured), "host").select("row", "measures", failed.alias("base_failed"), (~failed & ~broken).alias("kept"))
