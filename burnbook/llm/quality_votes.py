"""Document quality from rules that vote: no single rule decides, their agreement does.

Every rule looks at one property of the text and votes good (1), bad (-1) or abstains (0). Nobody
labels documents: expectation maximisation estimates from the votes alone how often each rule objects
to good documents and to each kind of bad ones, and how common they are. A document's quality is then
the posterior probability that it is good. All of it is column expressions and aggregates; the
estimation reads a table with a few rows for each combination of votes, which the number of rules bounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnbook.llm.storage import stored

WINDOW = 5
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
TURNS = 20
# Rules that see the same fault object together. Each such fault is a class of its own beside the good
# documents, so a rule that alone dislikes a clean source is told from rules that agree on junk.
FAULTS = [("few_symbols", "few_symbol_runs"), ("few_capitals", "few_exclamations"),
          ("few_repeated_passages", "varied_words")]
# First guesses: how often a rule objects to its own fault and to all else, and the share of good documents.
FIRST_OWN, FIRST_OTHER, FIRST_GOOD_SHARE = 0.95, 0.05, 0.8
# The estimates move freely between these bounds; only a fault's own rules must object to most of it, or
# the classes could change places.
NEAR_ZERO, LEAST_OWN = 0.001, 0.9


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the measures that the rules read; a null text counts as empty.

    ``n_repeat_words`` counts the words inside windows of five words that occur again in the text.
    The windows' hashes are sorted within the row, so long texts cost n log n and no shuffle.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    docs = docs.withColumns({
        "_words": F.transform(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w)),
        "_lines": lines,
        "word_chars": F.length(_without(text, SPACES)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS[1:-1]))).cast("long"),
        "n_symbol_runs": F.regexp_count(text, F.lit(f"{SYMBOLS}+")).cast("long"),
        "n_exclamations": (F.length(text) - F.length(_without(text, "!"))).cast("long"),
        "n_capitals": (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("long"),
    })
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.expr(f"""
            CASE WHEN size(_words) > {WINDOW}
            THEN transform(sequence(0, size(_words) - {WINDOW}),
                           i -> xxhash64({', '.join(f'_words[i + {k}]' for k in range(WINDOW))}))
            ELSE array() END"""),
    })
    docs = docs.withColumn("_sorted", F.expr("""
        CASE WHEN size(array_distinct(_windows)) < size(_windows)
        THEN sort_array(transform(_windows, (h, i) -> struct(h, i))) END"""))
    docs = docs.withColumn("_repeated", F.expr("""
        sort_array(transform(filter(_sorted, (w, k) -> (k > 0 AND _sorted[greatest(k - 1, 0)].h = w.h)
                OR (k < size(_sorted) - 1 AND _sorted[least(k + 1, size(_sorted) - 1)].h = w.h)), w -> w.i))"""))
    covered = F.expr(f"""
        aggregate(transform(_repeated, (p, k) -> CASE WHEN k < size(_repeated) - 1
                THEN least({WINDOW}, _repeated[least(k + 1, size(_repeated) - 1)] - p) ELSE {WINDOW} END),
            0L, (total, x) -> total + x)""")
    return (docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_windows", "_sorted", "_repeated"))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(good, 1).when(bad, -1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """One vote for each rule, over the columns of ``text_measures``."""
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    symbols, capitals = share("n_symbols", "word_chars"), share("n_capitals", "word_chars")
    shouts, lines = share("n_exclamations", "n_words"), share("n_dup_lines", "n_lines")
    repeats, variety = share("n_repeat_words", "n_words"), share("n_distinct_words", "n_words")
    length, runs = share("word_chars", "n_words"), share("n_symbol_runs", "n_words")
    long_enough = F.when(F.col("n_words") >= 50, variety)
    return {
        "few_symbols": _vote(symbols, symbols < 0.01, symbols > 0.05),
        "few_symbol_runs": _vote(runs, runs < 0.05, runs > 0.2),
        "few_capitals": _vote(capitals, capitals < 0.15, capitals > 0.4),
        "few_exclamations": _vote(shouts, shouts < 0.05, shouts > 0.3),
        "few_repeated_passages": _vote(repeats, repeats < 0.05, repeats > 0.2),
        "varied_words": _vote(long_enough, long_enough > 0.3, long_enough < 0.15),
        "word_length": _vote(length, length.between(3, 10), (length < 2) | (length > 15)),
        "few_repeated_lines": _vote(lines, lines == 0, lines > 0.5),
    }


def _posteriors(votes: list[str], objections: list[list[float]], shares: list[float]) -> list[Column]:
    """Probability of each class, the good documents first, given the votes."""
    logs = []
    for against, share in zip(objections, shares, strict=True):
        terms = [F.when(F.col(v) == 1, math.log(1 - x)).when(F.col(v) == -1, math.log(x)).otherwise(0.0)
                 for v, x in zip(votes, against, strict=True)]
        logs.append(sum(terms, F.lit(math.log(share))))
    return [1 / sum((F.exp(other - own) for other in logs), F.lit(0.0)) for own in logs]


def estimate_objections(voted: DataFrame, votes: list[str]) -> tuple[list[list[float]], list[float]]:
    """How often each rule votes against the documents of each class, and the classes' shares.

    Expectation maximisation: the posteriors under the present estimates weigh the votes, and the
    weighted votes give the next estimates. Without rows, and for rules that always abstain, the
    first guesses stay.
    """
    combinations = voted.groupBy(*votes).agg(F.count("*").alias("n")).withColumn(
        "rule", F.explode(F.array(*[F.struct(F.lit(i).alias("no"), F.col(v).alias("vote")) for i, v in enumerate(votes)])))
    combinations = stored(combinations.coalesce(1), "votes")
    own = [[v in fault for v in votes] for fault in [(), *FAULTS]]
    objections = [[FIRST_OWN if is_own else FIRST_OTHER for is_own in row] for row in own]
    shares = [FIRST_GOOD_SHARE] + [(1 - FIRST_GOOD_SHARE) / len(FAULTS)] * len(FAULTS)
    for _ in range(TURNS):
        weights = [F.sum(p * F.col("n")) for p in _posteriors(votes, objections, shares)]
        sums = {(no, vote): found for no, vote, *found in combinations.groupBy("rule.no", "rule.vote").agg(*weights).collect()}
        if not sums:
            break
        for k, row in enumerate(own):
            weight = lambda no, vote: sums[no, vote][k] if (no, vote) in sums else 0.0
            for no, is_own in enumerate(row):
                against, voting = weight(no, -1), weight(no, -1) + weight(no, 1)
                if voting > 0:
                    objections[k][no] = min(max(against / voting, LEAST_OWN if is_own else NEAR_ZERO), 1 - NEAR_ZERO)
        totals = [max(sum(weight), NEAR_ZERO) for weight in zip(*(f for (no, _), f in sums.items() if no == 0), strict=True)]
        shares = [max(total / sum(totals), NEAR_ZERO) for total in totals]
    return objections, shares


def score_quality(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, the measures, every vote, ``quality``, ``base_failed``, ``kept``.

    ``base_failed`` marks texts of fewer than ten words, null and empty ones among them, and texts
    with over a fifth of their words in repeated passages. They are never kept; of the others, those
    are kept whose quality is 0.5 or more. Repeated rows are judged alike, a null id is carried
    along, and other columns are not read.
    """
    votes = rule_votes()
    measured = text_measures(docs.select(id_column, F.col(text_column).alias("_text")), "_text").drop("_text")
    measured = stored(measured.withColumns(votes), "measures")
    names = list(votes)
    base = ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    quality = _posteriors(names, *estimate_objections(measured, names))[0]
    return measured.withColumns({"quality": quality, "base_failed": base}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
