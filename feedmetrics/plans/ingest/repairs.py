"""Suggest fixes for lines rejected only because of formatting errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.operators.ordering import number_rows
from feedmetrics.operators.validation import (
    REJECTED,
    get_accepted_lines,
    classify,
    has_outcome,
)
from feedmetrics.sources.tables import read_table
from feedmetrics.sources.workspace import checkpoint


def _build_separator_repair(separator: str) -> tuple[str, str]:
    fields_pattern = f"[{separator}]".join([f"([^,;|{separator}]*+)"] * 5)
    return rf"\A{fields_pattern}\z", "$1,$2,$3,$4,$5"


def _build_visitors_repair(
    pattern: str, replacement: str, padding: str = r"\x00-\x20"
) -> tuple[str, str]:
    return (
        rf"\A([^,]*+,[^,]*+,)[{padding}]*+{pattern}[{padding}]*+,",
        f"$1{replacement},",
    )


# Repair rules as (name, (pattern, replacement)). At most one rule can fix a given line. "1.000" is
# not repaired because it is ambiguous: it could mean one or one thousand.
REPAIRS = (
    *(("OTHER_SEPARATOR", _build_separator_repair(separator)) for separator in ";|\t"),
    ("ZERO_DECIMALS", _build_visitors_repair(r"([0-9]+)\.0{0,2}", "$2")),
    ("QUOTED_THOUSANDS", _build_visitors_repair(r'"([0-9]{1,3}),([0-9]{3})"', "$2$3")),
    (
        "NO_BREAK_SPACE",
        _build_visitors_repair(r"([0-9]+)", "$2", padding=r"\x00-\x20\xA0"),
    ),
)


def suggest_fixes(lines: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return rows to append to `fixes` for rejected lines that pass validation after a `repair`.

    Rules are applied to the raw line, since trimming could remove an empty first field. Lines that
    already have a fix are skipped. `fixed_at` is set to the line's arrival time, so any later manual
    correction takes precedence. Generated fix IDs are negative and lower than all existing ones.
    """
    repair_exprs = [
        F.struct(
            F.lit(name).alias("repair"), F.regexp_replace("line", *rule).alias("line")
        )
        for name, rule in REPAIRS
    ]
    rejected = classify(lines).filter(has_outcome(REJECTED))
    candidates = rejected.select(
        "line_id", "received_at", F.inline(F.array(*repair_exprs))
    )
    suggestions = checkpoint(
        get_accepted_lines(candidates)
        .join(fixes.select("line_id").distinct(), "line_id", "left_anti")
        .select("line_id", F.col("received_at").alias("fixed_at"), "line", "repair")
    )
    min_fix_id = min(fixes.agg(F.min("fix_id")).first()[0] or 0, 0)
    fix_id = (min_fix_id - F.col("position")).alias("fix_id")
    return number_rows(suggestions, ["line_id"]).rows.select(
        fix_id, *suggestions.columns
    )


def suggested_line_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for lines rejected only because of their delimiter or number format."""
    lines = read_table(spark, data_dir, "feed_lines")
    return suggest_fixes(lines, read_table(spark, data_dir, "line_fixes"))
