"""Quality rules for texts: a table of thresholds compiled into one projection of built-in SQL functions.

Each rule bounds one ratio of a text, such as symbols per word or the share of
repeated lines. A text stays if no rule rejects it. No user function runs, and
nothing is shuffled: every text is judged by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: blank, tab and line ends.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent words of German, English, Spanish and French. Running text holds many; lists, menus and junk hardly any.
STOP_WORDS = tuple(sorted(set((
    "aber als am an auch auf aus bei das dem den der des die durch ein eine einem einen einer es für hat ich im in ist mit nach "
    "nicht noch nur oder sich sie sind so über um und von vor war wie wird zu zum zur "
    "and are as at be but by for from had has have he his in is it not of on or she that the their there they this to was were "
    "which with you "
    "al como con de del el en es la las lo los más no para pero por que se sin su sus un una y "
    "au aux avec ce cette dans des du elle est et il ils je le les leur mais ne nous ou où par pas plus pour qui sa son sont sur une vous"
).split())))


@dataclass(frozen=True)
class Rule:
    """A text fails if its ``measure`` lies below ``low`` or above ``high``; a measure without a value passes."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_passages", "repeated_words_share", high=0.5),
    Rule("word_length", "mean_word_length", low=3, high=10),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_words_share", low=0.05),
    Rule("repeated_lines", "repeated_lines_share", high=0.5),
    Rule("bullets", "bullet_lines_share", high=0.9),
    Rule("cut_lines", "cut_lines_share", high=0.3),
)


def text_counts(docs: DataFrame, text_col: str = "text", stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Add the counts that the measures need, a column each; existing columns of these names are replaced.

    Windows of three words are compared by 64-bit hashes: sorted, equal ones
    stand side by side, so that the work per text grows with n log n. Null
    text has no words and no lines. ``inline`` makes the counts plain columns,
    so that a later filter on one of them does not count anew.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_bullet_lines", "n_cut_lines"]

    def windows_of(words: Column) -> Column:
        window = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))
        return F.sort_array(F.slice(F.transform(words, window), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))

    def repeated_words(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(windows, i)["hash"] == x["hash"], F.lit(False))
        repeated = F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(*(value.cast("long").alias(name) for name, value in zip(names, [
            F.size(words),
            F.char_length(F.array_join(words, "")),
            F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            F.element_at(F.transform(F.array(windows_of(words)), lambda w: F.size(repeated_words(w))), 1),
            F.size(F.filter(words, lambda w: w.isin(*stop_words, *map(str.capitalize, stop_words)))),
            F.size(F.filter(lines, lambda x: F.substring(F.ltrim(x), 1, 1).isin("-", "*", "•"))),
            F.size(F.filter(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))),
        ], strict=True)))

    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = F.transform(F.array(F.struct(words.alias("words"), lines.alias("lines"))), lambda x: counts(x["words"], x["lines"]))
    return docs.select(*(c for c in docs.columns if c not in names), F.inline(counted))


def _measures() -> dict[str, Column]:
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return {
        "n_words": F.col("n_words"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_words_share": share("n_stop_words", "n_words"),
        "repeated_words_share": share("n_repeat_words", "n_words"),
        "repeated_lines_share": share("n_dup_lines", "n_lines"),
        "bullet_lines_share": share("n_bullet_lines", "n_lines"),
        "cut_lines_share": share("n_cut_lines", "n_lines"),
    }


def compile_rules(rules: Sequence[Rule] = RULES) -> Column:
    """The names of the rules that a text fails, in the order of the table, as one expression."""
    measures = _measures()

    def failed(rule: Rule) -> Column:
        value = measures[rule.measure]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        return F.when(outside, F.lit(rule.name))

    return F.array_compact(F.array(*map(failed, rules))) if rules else F.array().cast("array<string>")


def judge_quality(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES,
                  stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Add ``failed_rules``, ``kept`` and the counts behind them to each document; existing columns of these names are replaced.

    The texts must be in a language of ``stop_words``, or ``rules`` must leave
    that rule out. Null and empty texts have no words and are too short. Rows
    may repeat; each gets its own verdict. An empty table gives an empty result.
    """
    counted = text_counts(docs, text_col, stop_words)
    return counted.withColumn("failed_rules", compile_rules(rules)).withColumn("kept", F.size("failed_rules") == 0)


def keep_good_texts(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES,
                    stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``docs`` without those that fail a rule; all columns stay as they are."""
    judged = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return judge_quality(judged, "text", rules, stop_words).filter("kept").select("row.*")
