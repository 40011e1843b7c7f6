"""Quality rules: measures of each text, and the removal of lines that a host puts on many pages.

Only built-in functions are used. Lines are shuffled as hashes, once per document that has them, and
the measures of a text need no shuffle at all.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townledger.llm.corpus import salted_join, select_texts
from townledger.operators.frames import with_computed_once
from townledger.storage.scratch import Scratch, materialize

_WORD_PATTERN = r"[^ \t-\r]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class RuleThresholds:
    """The limits of ``apply_rules``.

    Attributes:
        min_words: A text needs this many words, both as it is and without its boilerplate.
        window: The length in words of the runs that count as repeats.
        max_repeat_percent: The largest share of a text's words that may lie in such runs.
        max_line_documents: A line that more different texts of one host have is boilerplate.
        min_left_percent: The least share of its words that a text must have outside boilerplate.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    min_left_percent: int = 20


def apply_rules(
    docs: DataFrame, rules: RuleThresholds = RuleThresholds(), host: str = "source"
) -> DataFrame:
    """Measure each text, remove its host's boilerplate lines, and judge what is left.

    Lines are compared in lower case, without outer white space, with each inner run of it as one
    space and each run of digits as 0. Equal texts, and so repeated rows, count as one document, so
    that a page does not become boilerplate by being copied. All rows without a host form one host.
    Lines without words always stay. A null or empty text measures 0 throughout and fails.

    Returns:
        Per row: ``doc_id``; ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, the lines
        with a word that equal an earlier one; ``n_repeat_words``; ``base_failed``, the verdict on
        these; ``n_removed_lines`` and ``n_removed_words``; ``kept``; and ``clean_text``.
    """
    texts = select_texts(docs, F.col(host).cast("string").alias("host"))
    texts = texts.withColumn("page", F.xxhash64(F.isnull("host"), "host", "text"))
    judged = _compute_text_metrics(texts, rules.window).join(
        _find_boilerplate(texts, rules.max_line_documents), ["doc_id", "page"], "left"
    )
    words = F.col("n_words")
    removed = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * words
    )
    depleted = (words - removed < rules.min_words) | (
        100 * (words - removed) < rules.min_left_percent * words
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("bigint")
        .alias("n_removed_lines"),
        removed.alias("n_removed_words"),
        F.when(F.isnull("removed"), F.col("text"))
        .otherwise(_strip_boilerplate())
        .alias("clean_text"),
    )


def _find_boilerplate(texts: DataFrame, max_documents: int) -> DataFrame:
    """For each document with boilerplate: the ``removed`` line numbers and ``n_removed_words``."""
    spaced = F.trim(F.regexp_replace("content", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    lines = with_computed_once(
        texts.select(
            "*", F.posexplode(F.split("text", "\n")).alias("number", "content")
        ),
        spaced=spaced,
    ).filter(F.col("spaced") != "")
    normalised = F.regexp_replace(F.lower("spaced"), "[0-9]+", "0")
    spaces = F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(" ")))
    with Scratch() as scratch:
        hashed = scratch.materialize(
            lines.select(
                "doc_id",
                "page",
                "number",
                F.xxhash64(F.isnull("host"), "host", normalised).alias("line"),
                (spaces + 1).alias("words"),
            )
        )
        frequent = scratch.materialize(
            hashed.groupBy("line")
            .agg(
                F.count_distinct("page").alias("documents"), F.count("*").alias("uses")
            )
            .filter(F.col("documents") > max_documents)
        )
        found = F.sort_array(F.collect_set(F.struct("number", "words"))).alias("found")
        return materialize(
            salted_join(hashed, frequent, "line", "uses", "doc_id")
            .filter(F.isnotnull("documents"))
            .groupBy("doc_id", "page")
            .agg(found)
            .select(
                "doc_id",
                "page",
                F.col("found.number").alias("removed"),
                _array_sum(F.col("found.words")).alias("n_removed_words"),
            )
        )


def _strip_boilerplate() -> Column:
    """``text`` without the lines whose numbers are in ``removed``."""

    def pick(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(
            F.transform(numbers, lambda number: F.get(lines, number)), "\n"
        )

    return _let(F.split("text", "\n"), pick)


def _compute_text_metrics(texts: DataFrame, window: int) -> DataFrame:
    split = with_computed_once(
        texts,
        words=F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), window),
    }
    return split.select(
        "doc_id",
        "page",
        "text",
        *(value.cast("bigint").alias(name) for name, value in measures.items()),
    )


def _count_repeated_words(words: Column, window: int) -> Column:
    """How many words lie in a run of ``window`` words that stands in the text twice or more."""
    starts = F.sequence(F.lit(1), F.size(words) - window + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, window))
    )
    runs = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, window)).alias("run"),
            start.alias("start"),
        ),
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(one: Column, at: Column) -> Column:
            return (one.run == F.get(ordered, at - 1).run) | (
                one.run == F.get(ordered, at + 1).run
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(found: Column) -> Column:
        gaps = F.transform(found, lambda start, at: F.get(found, at + 1) - start)
        return _array_sum(F.transform(gaps, lambda gap: F.least(gap, F.lit(window))))

    # Runs with different hashes differ, which spares most texts the sorting.
    return (
        F.when(F.size(words) <= window, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(starts), 0)
        .otherwise(_let(_let(F.sort_array(runs), repeated_starts), covered))
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` reads it inside a lambda."""
    return F.get(F.transform(F.array(value), lambda computed: use(computed)), 0)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(
        numbers, F.lit(0).cast("bigint"), lambda total, number: total + number
    )
