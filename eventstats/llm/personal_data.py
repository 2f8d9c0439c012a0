"""Personal data in texts: patterns propose spans, checksums confirm them, context words move their score.

Everything is a Spark expression over one row, so the search needs no shuffle.
Patterns are written so that a failed attempt is never retried from inside the
same run of characters; long texts take linear time.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
KEPT_SCORE = 0.5
RUN = 128


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a value pass the Luhn checksum."""
    number = digits(value)

    def weighed(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), weighed) % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 when divided by 97."""
    text = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(text, F.lit(5), F.length(text)), F.substring(text, 1, 4))

    def remainder(so_far: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        return F.when(char.between("0", "9"), so_far * 10 + F.ascii(char) - 48).otherwise(so_far * 100 + letter) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), remainder) == 1


def byte_parts(value: Column) -> Column:
    """Whether all parts between dots are at most 255."""
    return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: the pattern that proposes it, its check, and what it scores without context."""
    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    base: bool = True


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", byte_parts, 0.5, "ip|host|server|address"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", luhn, 0.6,
         "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(8, 15), 0.6,
         "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?+)(?![A-Za-z0-9])",
         mod_97, 0.7, "iban|account|bank", base=False),
    Kind("local_phone", r"(?<![0-9+.-])(?<![0-9+] )\(?[0-9]{2,5}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9])(?![ .-][0-9])",
         lambda v: F.length(digits(v)).between(8, 12), 0.3, "phone|tel|call|mobile|fax", base=False),
)


def summed(values: Column) -> Column:
    """0 and the sums of the first 1, 2, ... elements."""
    return F.aggregate(values, F.array(F.lit(0).cast("long")),
                       lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def run_sums(steps: Column) -> Column:
    """Sums within runs of RUN elements, so that long arrays stay cheap."""
    runs = F.sequence(F.lit(0), F.floor(F.greatest(F.size(steps) - 1, F.lit(0)) / RUN).cast("int"))
    return F.transform(runs, lambda k: summed(F.slice(steps, k * RUN + 1, F.lit(RUN))))


def joined_runs(runs: Column, before: Column) -> Column:
    """Running sums over all runs; ``before`` has the total before each run."""
    return F.flatten(F.zip_with(runs, F.slice(before, F.lit(1), F.size(runs)), lambda run, start: F.transform(
        F.slice(run, F.lit(2), F.size(run) - 1), lambda x: x + start)))


def scores(gaps: Column, kind: Kind) -> Column:
    """The score of each span, from the words near it on both sides.

    ``gaps`` has the text between the spans. Context reaches past one neighbouring
    span, whose own text is left out.
    """
    def end_of(gap: Column) -> Column:
        return F.right(gap, F.lit(CONTEXT_CHARS))

    def score(i: Column) -> Column:
        before = F.concat_ws(" ", F.when(i > 0, end_of(F.get(gaps, i - 1))), end_of(F.get(gaps, i)))
        near = F.lower(F.concat(end_of(before), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS))))
        return F.lit(kind.score) + F.when(near.rlike(rf"\b({kind.context})"), CONTEXT_SCORE).otherwise(0.0)

    return F.when(F.size(gaps) > 1, F.transform(F.sequence(F.lit(0), F.size(gaps) - 2), score)).otherwise(
        F.array().cast("array<double>"))


def confirmed_spans(kind: Kind, values: Column, starts: Column, scored: Column) -> Column:
    """Spans of one kind whose checksum holds: array of (kind, start, end, value, score); offsets in code points."""
    def span(value: Column, at: Column) -> Column:
        return F.struct(F.lit(kind.name).alias("kind"), at["start"].alias("start"), (at["start"] + F.length(value)).alias("end"),
                        value.alias("value"), at["score"].alias("score"))

    places = F.zip_with(starts, scored, lambda start, score: F.struct(start.alias("start"), score.alias("score")))
    found = F.filter(F.zip_with(values, places, span), lambda s: kind.confirmed(s["value"]))
    return found if kind.base else F.filter(found, lambda s: s["score"] >= KEPT_SCORE)


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs``: doc_id, spans.

    Spans come by kind in the order of KINDS, then by start. Those of the base
    kinds count once their checksum holds, whatever their score; others must
    also reach KEPT_SCORE. A null or empty text has none. Other columns of
    ``docs`` are ignored; repeated rows are searched each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def of_each(make: Callable[[Kind], Column]) -> list[Column]:
        return [make(k).alias(k.name) for k in KINDS]

    # one projection for each step, so that no step is worked out twice
    found = rows.select("*", F.struct(*of_each(
        lambda k: F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)))).alias("values"))
    value = lambda k: F.col("values")[k.name]
    gaps = found.select("*", F.struct(*of_each(lambda k: F.when(
        F.size(value(k)) > 0, F.split("text", k.pattern, -1)).otherwise(F.array().cast("array<string>")))).alias("gaps"))
    scored = F.struct(*of_each(lambda k: scores(F.col("gaps")[k.name], k))).alias("scores")
    steps = gaps.select("doc_id", "values", scored, F.struct(*of_each(lambda k: F.zip_with(
        F.slice(F.col("gaps")[k.name], F.lit(1), F.size(value(k))),
        F.slice(F.concat(F.array(F.lit("")), value(k)), F.lit(1), F.size(value(k))),
        lambda gap, previous: (F.length(gap) + F.length(previous)).cast("long")))).alias("steps"))
    runs = steps.select("doc_id", "values", "scores", F.struct(*of_each(
        lambda k: run_sums(F.col("steps")[k.name]))).alias("runs"))
    totals = runs.select("*", F.struct(*of_each(lambda k: summed(F.transform(
        F.col("runs")[k.name], lambda run: F.element_at(run, -1))))).alias("before"))
    starts = totals.select("doc_id", "values", "scores", F.struct(*of_each(
        lambda k: joined_runs(F.col("runs")[k.name], F.col("before")[k.name]))).alias("starts"))
    return starts.select("doc_id", F.concat(*[
        confirmed_spans(k, value(k), F.col("starts")[k.name], F.col("scores")[k.name]) for k in KINDS]).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_summary(found: DataFrame) -> DataFrame:
    """Counts and digests of the spans of each document, and the score of each span."""
    def of(*names: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*names))

    base = [k.name for k in KINDS if k.base]
    counts = [F.size(of(name)).cast("long").alias(f"n_{name}") for name in base]
    return found.select("doc_id", *counts, F.sha2(listed(of(*base)).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.array_join(F.transform("spans", lambda s: F.round(s["score"], 2).cast("string")), ",").alias("scores"))
