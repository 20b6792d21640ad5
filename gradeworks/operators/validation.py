"""Validation of raw mark rows: ordered rules, quarantine and summaries.

Every rule is a column expression; one pass over the input annotates each
row with the ordered list of rules it breaks.  Summaries are single
aggregations over the annotated frame, so the input is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.functions.numeric import round_half_even


@dataclass(frozen=True)
class RangeRule:
    column: str
    low: float
    high: float | None = None  # None: no upper bound


# Inclusive ranges of the warehouse rules, in rule order.
MARK_RANGES = [
    RangeRule("quiz1_marks", 0, 10),
    RangeRule("quiz2_marks", 0, 10),
    RangeRule("quiz3_marks", 0, 10),
    RangeRule("midterm_marks", 0, 30),
    RangeRule("final_marks", 0, 50),
    RangeRule("previous_gpa", 0, 4),
    RangeRule("lectures_attended", 0),
    RangeRule("labs_attended", 0),
]


def out_of_range(rule: RangeRule) -> Column:
    """True when the value is NULL, NaN or outside the inclusive range."""
    col = F.col(rule.column)
    bad = col.isNull() | F.isnan(col.cast("double")) | (col < F.lit(rule.low))
    if rule.high is not None:
        bad = bad | (col > F.lit(rule.high))
    return bad


def blank_after_trim(col: Column) -> Column:
    """NULL, or empty once spaces (only spaces) are cut from both ends."""
    return col.isNull() | (F.trim(col) == F.lit(""))


def mark_rules() -> list[tuple[str, Column]]:
    """The ten warehouse rules as (error text, broken condition), in order."""
    rules = [
        ("missing student_id", F.col("student_id").isNull()),
        ("missing name", blank_after_trim(F.col("name"))),
    ]
    rules += [(f"invalid {r.column}", out_of_range(r)) for r in MARK_RANGES]
    return rules


def error_list(rules: Sequence[tuple[str, Column]]) -> Column:
    """The texts of the broken rules, in rule order; empty when none."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for msg, cond in rules]))


def any_broken(rules: Sequence[tuple[str, Column]]) -> Column:
    """True when at least one rule is broken (a plain boolean, cheap to filter on)."""
    broken = F.lit(False)
    for _, cond in rules:
        broken = broken | cond
    return broken


def validate_marks(df: DataFrame) -> DataFrame:
    """Add ``errors`` (ordered broken-rule texts) and ``is_valid``.

    Validity is a plain boolean over the rules, so filtering on it compiles
    to straight-line code; the error list is built only for broken rows.
    """
    rules = mark_rules()
    valid = ~any_broken(rules)
    errors = F.when(valid, F.array().cast("array<string>")).otherwise(error_list(rules))
    return df.withColumns({"errors": errors, "is_valid": valid})


def split_valid(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an annotated frame into (valid rows without helpers, quarantine)."""
    valid = annotated.filter("is_valid").drop("errors", "is_valid")
    invalid = annotated.filter(~F.col("is_valid")).drop("is_valid")
    return valid, invalid


def validation_summary(annotated: DataFrame) -> DataFrame:
    """One row: total, valid, invalid and the pass rate in percent.

    The rate is valid / total * 100 in double arithmetic, rounded to two
    places half to even on the binary value; 0 for an empty input.
    """
    agg = annotated.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("is_valid").alias("valid"),
    )
    rate = F.col("valid").cast("double") / F.col("total") * F.lit(100.0)
    return agg.select(
        "total",
        "valid",
        (F.col("total") - F.col("valid")).alias("invalid"),
        F.when(F.col("total") > 0, round_half_even(rate, 2)).otherwise(F.lit(0.0)).alias("pass_rate"),
    )


def validation_error_counts(annotated: DataFrame) -> DataFrame:
    """Rows per (semester, error text); a row with several errors counts under each."""
    return annotated.select("semester", F.explode("errors").alias("error")) \
        .groupBy("semester", "error").agg(F.count(F.lit(1)).alias("rows"))


# Entry rules of the score service: required marks with their ranges, in order.
SCORE_ENTRY_RANGES = [
    RangeRule("quiz1_marks", 0, 10),
    RangeRule("quiz2_marks", 0, 10),
    RangeRule("quiz3_marks", 0, 10),
    RangeRule("midterm_marks", 0, 30),
    RangeRule("final_marks", 0, 50),
]
NAME_MAX_CHARS = 100
GENDER_MAX_CHARS = 10


def score_entry_rules() -> list[tuple[str, Column]]:
    """Service entry rules for a score create request, in order."""
    rules = [("missing student_id", F.col("student_id").isNull())]
    for r in SCORE_ENTRY_RANGES:
        col = F.col(r.column)
        rules.append((f"missing {r.column}", col.isNull()))
        rules.append((f"invalid {r.column}",
                      col.isNotNull() & (F.isnan(col) | (col < r.low) | (col > r.high))))
    rules.append(("invalid name", F.char_length("name") > NAME_MAX_CHARS))
    rules.append(("invalid gender", F.char_length("gender") > GENDER_MAX_CHARS))
    return rules


def validate_score_entries(requests: DataFrame) -> DataFrame:
    """Judge score create requests and give the marks as they would be stored.

    Stored marks are rounded to one place half to even on the binary value;
    omitted attendance counts are stored as 0.  All request columns are
    kept, the marks and attendance replaced by their stored form.
    """
    out = requests.withColumn("errors", error_list(score_entry_rules())) \
                  .withColumn("is_valid", F.size("errors") == 0)
    columns = [r.column for r in SCORE_ENTRY_RANGES] + ["lectures_attended", "labs_attended"]
    return out.withColumns({c: stored_mark(c) for c in columns})


def stored_mark(column: str) -> Column:
    """How the score service stores an entered value.

    Marks are rounded to one place, half to even on the binary value;
    omitted attendance counts become 0.
    """
    if column in ("lectures_attended", "labs_attended"):
        return F.coalesce(F.col(column), F.lit(0))
    return round_half_even(F.col(column), 1)
