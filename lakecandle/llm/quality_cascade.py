"""Quality rules in a short-circuit cascade, cheapest rejections first.

Every rule is a plain column expression that is true for a text to reject. A sample tells what
each rule costs and how many texts it rejects, and the cascade asks the rules in the order of
rejections per cost, so that most poor texts leave before the dear rules run. The order changes
how long a run takes, never its result.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecandle.sources.tables import stage_to

#: White space between words: space and the control characters tab to carriage return.
_GAP = " \t\n\x0b\x0c\r"
_SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
#: Room for the place of a window beside its hash in one number: texts of up to 16 million words.
_PLACE_BITS = 24


def text_measures(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each whole text.

    Lines count as repeated if they hold a word and equal an earlier line; words count as repeated
    if a window of five words around them occurs twice or more in the text. Null counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Arrays stay in columns of their own, so that each is computed once.
    docs = (documents.withColumn("__words", F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
            .withColumn("__lines", F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(_GAP)) != ""))
            .withColumn("n_words", F.size("__words").cast("long")))
    docs = docs.withColumn("__hashes", F.expr(f"""if(n_words < {WINDOW}, array(), transform(sequence(0, cast(n_words as int) - {WINDOW}),
        i -> xxhash64({', '.join(f'__words[i + {k}]' for k in range(WINDOW))})))"""))
    # Windows in the order of their hashes: the upper bits of the hash, then the window's place.
    # Neighbours with equal hashes are repeats; sorting plain numbers is much faster than structs,
    # which only texts with too many windows for that need. Most texts have no repeat.
    docs = docs.withColumn("__order", F.expr(f"""if(size(__hashes) > {1 << _PLACE_BITS} or size(array_distinct(__hashes)) = size(__hashes), array(),
        sort_array(transform(__hashes, (h, i) -> shiftleft(h, {_PLACE_BITS}) | i)))"""))
    docs = docs.withColumn("__places", F.expr(f"""if(size(__hashes) > {1 << _PLACE_BITS},
        transform(sort_array(transform(__hashes, (h, i) -> struct(h, i))), w -> w.i),
        transform(__order, o -> cast(o & {(1 << _PLACE_BITS) - 1} as int)))"""))
    again = F.expr("""filter(transform(__places, (p, k) -> if(
        (k > 0 and __hashes[__places[greatest(k - 1, 0)]] = __hashes[p])
        or (k < size(__places) - 1 and __hashes[__places[least(k + 1, size(__places) - 1)]] = __hashes[p]), p, -1)), p -> p >= 0)""")
    docs = docs.withColumn("__again", F.sort_array(again))
    covered = F.expr(f"""aggregate(__again, struct(0L as n, {-WINDOW} as last), (a, i) ->
        struct(a.n + least({WINDOW}, i - a.last) as n, i as last), a -> a.n)""")
    return (docs.withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(_SYMBOLS)).cast("long"))
            .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
            .withColumn("n_repeat_words", covered.cast("long"))
            .drop("__words", "__lines", "__hashes", "__order", "__places", "__again"))


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def default_rules(text_col: str = "text") -> dict[str, Column]:
    """Rules on the measures and the text; each is true for a text to reject."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") > 0.1 * words,
        "repeated_lines": F.col("n_dup_lines") > 0.3 * (F.regexp_count(text, F.lit("\n")) + 1),
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words),
        "shouting": F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.5 * F.col("word_chars"),
    }


def rule_order(documents: DataFrame, rules: dict[str, Column], sample_rows: int = 2000) -> list[str]:
    """Names of the rules by rejections per second on a sample, the most effective first."""
    sample, _ = stage_to(documents.sparkSession, documents.limit(sample_rows))
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count(F.when(rule, 1))).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def cascade(rules: list[Column]) -> Column:
    """False at the first rule that rejects a text, without asking the later ones; else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule, F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def judge_quality(documents: DataFrame, text_col: str = "text", rules: dict[str, Column] | None = None,
                  sample_rows: int = 2000) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every document.

    A document is kept if it passes the base conditions and every rule. ``sample_rows`` bounds the
    rows used to order the rules. A null text counts as empty and fails; all rows stay.
    """
    rules = rules or default_rules(text_col)
    measured = text_measures(documents, text_col).withColumn("base_failed", base_failed())
    order = rule_order(text_measures(documents.limit(sample_rows), text_col), rules, sample_rows)
    return measured.withColumn("kept", cascade([F.col("base_failed"), *[rules[name] for name in order]]))
