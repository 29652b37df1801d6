"""Detect and redact credentials using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Base rule matches are
always reported. Weak matches, such as a user name or a short password, are common in harmless
text and are reported only when a complementary part appears in the same scope.
"""

import re
from codecs import BOM_UTF32_BE
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmetrics.functions.numbers import integer_divide
from feedmetrics.llm.tables import (
    bind_once,
    deduplicate_by_key,
    read_corpus_table,
    rewrite_texts,
    unpack_documents,
    sanitize_text,
)
from feedmetrics.sources.workspace import checkpoint

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Rule(NamedTuple):
    """A detection rule. The reported span is capture group `group`, which must end the match.

    Matches are leftmost and non-overlapping. Spans shorter than `min_length` are then dropped.
    A rule with `needs` is weak: it requires a part with one of those roles in the same scope.

    `clues` are cheap prefilter patterns, and every text that matches the rule must match at least
    one of them. Other texts are skipped. A rule without clues runs on all texts.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    needs: tuple[str, ...] = ()
    clues: tuple[str, ...] = ()


_ASSIGN_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_START = r"(?i)(?<![a-z0-9])"
_HOST = r"[a-z0-9][a-z0-9.-]*(?<![.-])(?::[0-9]{1,5})?"
_URL_USER = r"""[^\s/:@"']++"""
_URL_PASSWORD = r"""[^\s/@"'\[]++"""

_ASSIGN_NAMES = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAMES = "user(?:_?name|_?id)?|uid|login|account(?:_?name|_?s?id)?|(?:client|app|tenant|key)_?id"
_PASSWORD_NAMES = "pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|secret|account|private)_?key"
_HOST_NAMES = "host(?:_?name)?|server|endpoint"
_NAMES = "|".join((_ASSIGN_NAMES, _ACCOUNT_NAMES, _PASSWORD_NAMES, _HOST_NAMES))

# Use a lookbehind at each separator to avoid trying every name at every character. Lookbehinds
# must be bounded, so two spaces before a separator are enough to pass the prefilter.
_NAMED_VALUE = rf"""[:=](?i)(?<=[a-z"'\x20].)(?<=(?:{_NAMES})["']?\x20?.|\x20\x20.)"""
# Find 32 consecutive base64 characters by repeatedly skipping past the last non-base64 character
# among the next 32.
_LONG_RUN = r"(?s)\A(?:.{0,31}[^A-Za-z0-9+/])*+.{32}"

BASE_RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)({_ASSIGN_NAMES}){_ASSIGN_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        clues=(_NAMED_VALUE,),
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", clues=("AKIA",)),
    Rule("hex", SECRET, r"[0-9a-f]{32,}", clues=(_LONG_RUN,)),
)
WEAK_RULES = (
    Rule(
        "account",
        IDENTIFIER,
        rf"{_NAME_START}(?:{_ACCOUNT_NAMES}){_ASSIGN_OPERATOR}([a-z0-9][a-z0-9_.@-]*(?<!\.))",
        group=1,
        min_length=2,
        needs=(SECRET,),
        clues=(_NAMED_VALUE,),
    ),
    Rule(
        "password",
        SECRET,
        rf"""{_NAME_START}(?:{_PASSWORD_NAMES}){_ASSIGN_OPERATOR}([^\s"',;<>\[\]]+)""",
        group=1,
        min_length=4,
        needs=(IDENTIFIER, ENDPOINT),
        clues=(_NAMED_VALUE,),
    ),
    Rule(
        "url_password",
        SECRET,
        rf"://{_URL_USER}:({_URL_PASSWORD})(?=@)",
        group=1,
        needs=(ENDPOINT,),
        clues=("://",),
    ),
    Rule(
        "bare_key",
        SECRET,
        r"""(?<![^\s"',;:])(?=[A-Za-z0-9+/]{32})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])"""
        r"(?=[A-Za-z]*+[0-9+/])[A-Za-z0-9+/]{32,}+={0,2}(?![A-Za-z0-9+/])",
        needs=(IDENTIFIER,),
        clues=(_LONG_RUN,),
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:://(?:{_URL_USER}(?::{_URL_PASSWORD})?@)?"
        rf"|(?<![a-z0-9])(?:{_HOST_NAMES}){_ASSIGN_OPERATOR}(?![a-z0-9+]{{1,20}}://))"
        rf"({_HOST})",
        group=1,
        min_length=2,
        needs=(SECRET,),
        clues=("://", _NAMED_VALUE),
    ),
)
RULES = (*BASE_RULES, *WEAK_RULES)

# A scope ends at a blank line, or before a [section] header or code fence.
_SCOPE_END_RULE = Rule(
    "scope_end", "", r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}\]\r?\n|```)"
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return one row per detected span: doc_id, kind, role, start, end, is_weak and match_start.

    A span covers only the value. The full match, including any key name, begins at `match_start`.
    Offsets are zero-based code points, and `end` is exclusive. Spans of different kinds may
    overlap. A weak span is reported if a required part appears before or after it in the same
    scope, at any distance, unless a base rule reports an identical span. Null and empty texts have
    no spans. Rows with a null doc_id are dropped, and the rest are deduplicated by doc_id.
    """
    return _find_secret_spans(deduplicate_by_key(docs, "doc_id"))


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Return all documents, replacing each group of overlapping `find_secrets` spans with `mask`.

    Texts without spans, including nulls, are unchanged. Other columns are passed through.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    span_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.when(F.col("start") >= F.col("covered"), F.struct("covered", "start"))
    change = F.struct(
        F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("rest")
    )
    changes = (
        _find_secret_spans(docs)
        .withColumn("covered", F.coalesce(prev_max_end, F.lit(0)))
        .groupBy("doc_id")
        .agg(change.alias("change"))
    )
    return unpack_documents(rewrite_texts(docs, changes, partial(_mask_spans, mask)))


def summarize_secrets(docs: DataFrame) -> DataFrame:
    """Return each document's count per base rule, serialized `spans`, and hash of the base spans.

    Spans are comma-separated kind:start:end entries, sorted by start and then by `RULES` order.
    Base spans cover the full match, so an assignment's span starts at its key name.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    start = F.when(F.col("is_weak"), F.col("start")).otherwise(F.col("match_start"))
    rule_order = F.array_position(F.lit([rule.kind for rule in RULES]), F.col("kind"))
    span = F.struct(
        "start", rule_order, F.concat_ws(":", "kind", "start", "end").alias("text")
    )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["text"], ",")

    counts = [
        F.count_if(F.col("kind") == r.kind).alias(f"n_{r.kind}") for r in BASE_RULES
    ]
    return (
        docs.select("doc_id")
        .join(_find_secret_spans(docs).withColumn("start", start), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *counts,
            F.sha2(serialize_spans(F.when(~F.col("is_weak"), span)), 256).alias(
                "base_sha256"
            ),
            serialize_spans(F.when(F.col("kind").isNotNull(), span)).alias("spans"),
        )
    )


def _mask_spans(mask: str, text: Column, change: Column) -> Column:
    """Redact a text by joining the gaps between its spans with `mask`.

    The text is sliced as UTF-32, whose fixed width avoids scanning from the start for each offset.
    """

    def join_gaps(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark because the decoder strips one.
            chunk = F.concat(
                F.lit(BOM_UTF32_BE), F.substr(utf32, 4 * start + 1, 4 * (end - start))
            )
            return F.decode(chunk, "UTF-32")

        gaps = F.transform(
            change["gaps"], lambda gap: slice_text(gap["covered"], gap["start"])
        )
        suffix = slice_text(change["rest"], integer_divide(F.length(utf32), 4))
        return F.array_join(F.array_append(gaps, suffix), mask)

    return bind_once(F.encode(F.make_valid_utf8(text), "UTF-32"), join_gaps)


def _find_secret_spans(docs: DataFrame) -> DataFrame:
    parts = checkpoint(_find_candidate_parts(docs))
    base_parts = parts.filter(~F.col("is_weak"))
    weak_parts = parts.filter("is_weak").join(
        base_parts, ["doc_id", "start", "end"], "left_anti"
    )
    columns = ["doc_id", "kind", "role", "start", "end", "is_weak", "match_start"]
    return base_parts.select(columns).union(
        _filter_corroborated_parts(weak_parts, parts).select(columns).distinct()
    )


def _find_candidate_parts(docs: DataFrame) -> DataFrame:
    """Return all candidate parts with their scopes, shuffling only lengths and offsets."""
    rules = (*RULES, _SCOPE_END_RULE)
    texts = docs.filter(_passes_prefilter(*RULES)).select(
        "doc_id", sanitize_text().alias("text")
    )
    matched_docs = texts.filter(reduce(or_, map(_has_match, RULES)))
    matches = F.concat(
        *(_extract_matches(index, rule) for index, rule in enumerate(rules))
    )

    def lookup_field(field: str) -> Column:
        values = (getattr(rule, field) for rule in rules)
        literals = [
            F.lit([*value] if isinstance(value, tuple) else value) for value in values
        ]
        return F.array(*literals)[F.col("rule")].alias(field)

    doc_window = Window.partitionBy("doc_id")
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "rule").orderBy("match_no")
    )
    scope = F.count_if(F.col("rule") == rules.index(_SCOPE_END_RULE)).over(
        doc_window.orderBy("start")
    )
    position_columns = ("scope", "match_start", "start", "end")
    return (
        matched_docs.select("doc_id", F.inline(matches))
        .repartition("doc_id")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .withColumn("scope", scope)
        .filter(
            (F.col("rule") < len(RULES))
            & (F.col("length") >= lookup_field("min_length"))
        )
        .select(
            "doc_id", *position_columns, *map(lookup_field, ("kind", "role", "needs"))
        )
        .withColumn("is_weak", F.size("needs") > 0)
    )


def _passes_prefilter(*rules: Rule) -> Column:
    """Check whether any rule could match. Clues are ASCII, so invalid UTF-8 needs no sanitizing."""
    if not all(rule.clues for rule in rules):
        return F.lit(True)
    text = F.col("text").cast("string")
    patterns = dict.fromkeys(pattern for rule in rules for pattern in rule.clues)
    conditions = (
        text.contains(p) if re.escape(p) == p else text.rlike(p) for p in patterns
    )
    return reduce(or_, conditions)


def _has_match(rule: Rule) -> Column:
    return _passes_prefilter(rule) & F.col("text").rlike(rule.pattern)


def _extract_matches(rule_index: int, rule: Rule) -> Column:
    """Return each match's `match_length`, span `length` and `advance` past the previous match."""
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("span"),
    )

    def build_match(segment: Column, match_no: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            match_no.alias("match_no"),
            (F.length(segment["gap"]) + F.length(segment["whole"])).alias("advance"),
            F.length(segment["whole"]).alias("match_length"),
            F.length(segment["span"]).alias("length"),
        )

    matches = F.transform(
        F.filter(segments, lambda s: s["whole"].isNotNull()), build_match
    )
    return F.when(_has_match(rule), matches).otherwise(F.array())


def _filter_corroborated_parts(weak_parts: DataFrame, parts: DataFrame) -> DataFrame:
    """Return weak parts with a non-overlapping required part in scope, once per matched role.

    A supporting part that is itself weak counts only if each needs the other's role. The minimum
    end and maximum start per role show whether a non-overlapping part exists, which avoids a
    pairwise join.
    """
    join_keys = ["doc_id", "scope", "needed", "role"]
    any_role = F.lit([IDENTIFIER, SECRET, ENDPOINT])
    bounds = (
        parts.withColumnRenamed("role", "needed")
        .withColumn(
            "role",
            F.explode(F.when(F.col("is_weak"), F.col("needs")).otherwise(any_role)),
        )
        .groupBy(join_keys)
        .agg(F.min("end").alias("first_end"), F.max("start").alias("last_start"))
    )
    is_disjoint = (F.col("first_end") <= F.col("start")) | (
        F.col("last_start") >= F.col("end")
    )
    return (
        weak_parts.withColumn("needed", F.explode("needs"))
        .join(bounds, join_keys)
        .filter(is_disjoint)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential counts and offsets for each document, without exposing their values."""
    return summarize_secrets(read_corpus_table(spark, data_dir, "documents"))
