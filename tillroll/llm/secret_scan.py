"""Find credentials in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal numbers.  Other long strings are measured in a sliding window: as it
moves by a character, the counts of the one that leaves and of the one that enters
change, and the Shannon entropy with them.  How much is suspicious depends on the
string's character class.  Well-known harmless strings are let off.  Everything is
built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import corpus_table, worked_out_once


class Form(NamedTuple):
    """A kind of span: its pattern, and the group and least length that make a match count."""

    kind: str
    pattern: str
    value: str = ""
    least: int = 0


_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
_LEAD = _NAMES + r"""["']?\x20*[:=]\x20*["']?"""
FORMS = (
    Form("assign", _LEAD + r"[A-Za-z0-9+/_.=-]+", _LEAD + r"([A-Za-z0-9+/_.=-]+)", 6),
    Form("access", r"AKIA[A-Z0-9]{16,}"),
    Form("hex", r"[0-9a-f]{24,}"),
)

# Strings that are measured: long, with letters and digits, or with letters of both cases.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])|(?=[a-z+/_-]*[A-Z])(?=[A-Z+/_-]*[a-z]))"
    r"[A-Za-z0-9+/_-]{20,}={0,2}"
)
WINDOW = 20
# Least entropy in bits for each character class, tried in this order.
CLASSES = (("[0-9A-Fa-f]+", 3.0), ("[0-9a-z]+|[0-9A-Z]+", 3.5), (".+", 3.8))
# Harmless: identifiers with fixed groups, addresses of pages, placeholders, and plain words in a row.
ALLOWED = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(example|placeholder|dummy|changeme|x{6}|0{8}|12345678).*",
    r"[a-z]+([/_-][a-z]+|[/_-][0-9]+){2,}",
    r"[A-Za-z]+[0-9]{1,4}",
    r"([A-Z]?[a-z]{2,}|[A-Z]{2,})([/_+-]?([A-Z]?[a-z]{2,}|[A-Z]{2,}))*",
)
# Lists are added up in slices of this length.
SLICE = 256
# Beyond the end of every text.
_FAR = 2**31 - 1


def _running(values: Column, start: int, join: Callable[[Column, Column], Column]) -> Column:
    """For each value what ``join`` makes of ``start`` and all values up to it.

    A list that grows is copied for every value, so only slices and the list of
    their ends are grown, which keeps the work on a very long list in proportion.
    """
    none = F.array().cast("array<int>")

    def grown(items: Column, first: Column) -> Column:
        add = lambda done, item: F.concat(done, F.array(join(F.coalesce(F.get(done, F.size(done) - 1), first), item)))
        return F.aggregate(items, none, add)

    def in_slices(whole: Column) -> Column:
        firsts = F.when(F.size(whole) > 0, F.sequence(F.lit(1), F.size(whole), F.lit(SLICE))).otherwise(none)
        return F.transform(firsts, lambda at: grown(F.slice(whole, at, SLICE), F.lit(start)))

    def chained(slices: Column) -> Column:
        ends = grown(F.transform(slices, lambda part: F.get(part, F.size(part) - 1)), F.lit(start))
        return worked_out_once(
            ends,
            lambda known: F.flatten(
                F.transform(
                    slices,
                    lambda part, i: worked_out_once(
                        F.when(i > 0, F.get(known, i - 1)).otherwise(F.lit(start)),
                        lambda before: F.transform(part, lambda value: join(before, value)),
                    ),
                )
            ),
        )

    return worked_out_once(worked_out_once(values, in_slices), chained)


def _spans(text: Column, form: Form) -> Column:
    """Matches from left to right as structs of start, end and the text found.

    The text is cut into what lies before each match and the match itself, with an
    empty one at the end; the lengths of these parts add up to the positions.
    """
    parts = rf"(?s)(.*?)({form.pattern}|\z)"
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(parts), F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, F.lit(parts), F.lit(2)).alias("found"),
    )

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["found"]))
        return F.zip_with(
            pairs, _running(lengths, 0, lambda a, b: a + b),
            lambda pair, end: F.struct(
                (end - F.length(pair["found"])).alias("start"), end.alias("end"), pair["found"].alias("found")
            ),
        )

    found = F.filter(worked_out_once(pairs, placed), lambda s: s["found"] != "")
    if form.value:
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s["found"], form.value, 1)) >= form.least)
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(text.rlike(form.pattern), found).otherwise(none)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """Greatest Shannon entropy, in bits, of any ``window`` characters in a row."""
    first = F.substring(string, 1, window)
    bits = lambda count: F.when(count > 0, count * F.log2(count)).otherwise(0.0)
    occurrences = lambda part, char: (F.length(part) - F.length(F.replace(part, char, F.lit("")))).cast("double")
    letters = F.array_distinct(F.split(first, ""))
    at_first = F.aggregate(
        letters, F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(bits(occurrences(first, c)))
    )

    def move(state: Column, i: Column) -> Column:
        kept = F.substring(string, i + 1, window - 1)
        leaving, entering = F.substring(string, i, 1), F.substring(string, i + window, 1)
        left, joined = occurrences(kept, leaving), occurrences(kept, entering)
        total = state["total"] - bits(left + 1) + bits(left) - bits(joined) + bits(joined + 1)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    moves = F.when(
        F.length(string) > window, F.sequence(F.lit(1), F.greatest(F.length(string) - window, F.lit(1)))
    ).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(
        moves, F.struct(at_first.alias("total"), at_first.alias("least")), move, lambda state: state["least"]
    )
    return F.log2(F.lit(float(window))) - least / window


def _looks_random(string: Column) -> Column:
    threshold = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        threshold = F.when(string.rlike(f"^({pattern})$"), bits).otherwise(threshold)
    allowed = string.rlike("|".join(f"^({pattern})$" for pattern in ALLOWED))
    return F.when(allowed, False).otherwise(highest_entropy(string) >= threshold)


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents(doc_id, text)`` with the spans that hold secrets.

    Returns ``doc_id, spans``: an array of ``kind, start, end`` in code points, end
    exclusive, ordered by start and then by kind: ``assign``, ``access``, ``hex`` and
    ``entropy``.  A random-looking string inside a span of a known form is not given
    again.  Null texts are empty; other columns are ignored, repeated rows are judged
    alike, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = [form.kind for form in FORMS] + ["entropy"]

    def labelled(spans: Column, kind: str) -> Column:
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"), s["end"].alias("end"),
                F.lit(kind).alias("kind"), s["found"].alias("found"),
            ),
        )

    def new_ones(spans: Column) -> Column:
        """Sorted spans without the candidates that touch a known form or do not look random."""
        known = lambda s, place, other: F.when(s["kind"] != "entropy", place).otherwise(F.lit(other))
        reached = _running(F.transform(spans, lambda s: known(s, s["end"], 0)), 0, F.greatest)
        following = F.reverse(
            _running(F.transform(F.reverse(spans), lambda s: known(s, s["start"], _FAR)), _FAR, F.least)
        )
        around = F.arrays_zip(spans.alias("span"), reached.alias("reached"), following.alias("following"))
        free = lambda s: (s["reached"] <= s["span"]["start"]) & (s["following"] >= s["span"]["end"])
        return F.transform(
            F.filter(
                around,
                lambda s: F.when(s["span"]["kind"] != "entropy", True)
                .when(free(s), _looks_random(s["span"]["found"])).otherwise(False),
            ),
            lambda s: F.struct(*[s["span"][name].alias(name) for name in ("kind", "start", "end")]),
        )

    every = F.concat(
        *[labelled(_spans(text, form), form.kind) for form in FORMS],
        labelled(_spans(text, Form("entropy", CANDIDATE)), "entropy"),
    )
    return documents.select("doc_id", worked_out_once(F.sort_array(every), new_ones).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole corpus: counts of the known forms and all spans."""
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(form.kind) for form in FORMS],
        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
    )
