"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one ratio of a text: word length, symbols or exclamation marks
per word, the share of stop words, the share of repeated lines. The ratios are
built-in column expressions, so the whole filter runs inside one scan, without
a shuffle and without Python.

The stop words are those of four languages in Latin letters, so their rule does not
judge texts in other scripts, told by their bytes per character.

A null text counts as empty. Texts are measured whole, however long. An empty or very short text fails ``MIN_WORDS``.
Every row is judged on its own, so repeated rows and null or repeated ids
change nothing; other columns of the input pass through, whatever their names, but
for the four that are added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lens.llm.text import let, words

SYMBOLS = "#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "be", "for", "in", "is", "it", "of", "on", "that", "the", "to", "with",
    "das", "den", "der", "des", "die", "ein", "ist", "mit", "nicht", "und", "von", "zu",
    "au", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "qui", "un", "une",
    "con", "del", "el", "es", "las", "los", "no", "para", "por", "se", "su", "y",
)
# Texts in Latin letters have fewer bytes per character than this, accents included.
LATIN_BYTES = 1.4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A measure of a text and the range in which it passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    latin_only: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols / n_words", most=0.25),
    Rule("exclamations_per_word", "n_exclamations / n_words", most=0.3),
    Rule("stop_word_share", "n_stop_words / n_words", least=0.02, latin_only=True),
    Rule("repeated_line_share", "n_dup_lines / n_lines", most=0.5),
)


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    Each window becomes one long: its hash above, its position below. Sorting
    these longs brings equal windows together at the cost of a primitive sort;
    only windows whose hash has an equal neighbour are then compared as text.
    """

    # Enough low bits for every position; the hash keeps the others.
    scale = F.pow(F.lit(2.0), F.length(F.bin(F.size(tokens).cast("long"))).cast("double")).cast("long")
    return F.when(F.size(tokens) > 3, let(scale, lambda unit: _repeated_words(tokens, unit))).otherwise(0).cast("long")


def _repeated_words(tokens: Column, unit: Column) -> Column:
    # At the last two words the missing parts are null; as text, such a window equals no other.
    packed = F.transform(
        tokens,
        lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)).bitwiseAND(-unit).bitwiseOR(i),
    )
    alike = let(
        F.sort_array(packed),
        lambda s: F.filter(
            s,
            lambda x, k: (F.get(s, k - 1) >= x.bitwiseAND(-unit)) | (F.get(s, k + 1) <= x.bitwiseOR(unit - 1)),
        ),
    )
    texts = F.transform(
        alike,
        lambda x: let(
            x.bitwiseAND(unit - 1).cast("int"),
            lambda i: F.struct(
                F.array(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("w"), i.alias("i")
            ),
        ),
    )
    equal = let(
        F.sort_array(texts),
        lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["w"] == x["w"]) | (F.get(s, k + 1)["w"] == x["w"])),
    )
    return F.aggregate(
        F.sort_array(F.transform(equal, lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, i: F.struct((i + 3).alias("end"), (seen["n"] + i + 3 - F.greatest(i, seen["end"])).alias("n")),
        lambda seen: seen["n"],
    )


def measures(docs: DataFrame, text_col: str = "text", out_col: str = "counts") -> DataFrame:
    """docs plus one struct ``out_col`` with the counts the rules use."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumn(
        out_col,
        let(
            F.struct(words(text).alias("w"), lines.alias("lines")),
            lambda x: F.struct(
                F.size(x["w"]).cast("long").alias("n_words"),
                F.length(F.array_join(x["w"], "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
                (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
                F.size(F.filter(x["w"], lambda w: w.isin(*sorted(set(STOP_WORDS))))).cast("long").alias("n_stop_words"),
                F.size(x["lines"]).cast("long").alias("n_lines"),
                (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
                repeated_words(x["w"]).alias("n_repeat_words"),
            ),
        ),
    )


def apply_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """docs plus ``counts`` (a struct of the measured counts), ``base_failed``
    (too short or mostly repeated), ``failed_rules`` (names) and ``kept``."""
    measured = measures(docs, text_col)
    n = F.col("counts.n_words")
    base_failed = (n < MIN_WORDS) | (100 * F.col("counts.n_repeat_words") > MAX_REPEATED_PERCENT * n)
    text = F.coalesce(F.col(text_col), F.lit(""))
    latin = F.octet_length(text) < F.length(text) * LATIN_BYTES

    def broken(rule: Rule) -> Column:
        over, under = (part.strip() for part in rule.measure.split("/"))
        ratio = F.try_divide(F.col(f"counts.{over}").cast("double"), F.col(f"counts.{under}"))
        out = F.lit(False)
        if rule.least is not None:
            out = out | (ratio < rule.least)
        if rule.most is not None:
            out = out | (ratio > rule.most)
        if rule.latin_only:
            out = out & latin
        return F.when(out, F.lit(rule.name))

    failed = F.array_compact(F.array(*[broken(r) for r in rules]))
    return measured.select(
        *[measured[f"`{c}`"] for c in docs.columns if c not in ("counts", "base_failed", "failed_rules", "kept")],
        "counts",
        base_failed.alias("base_failed"),
        failed.alias("failed_rules"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
    )


def quality_digest(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it failed the base rule, and the verdict."""
    judged = apply_rules(docs.select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *[F.col(f"counts.{c}").alias(c) for c in names], "base_failed", "kept", "failed_rules"
    )
