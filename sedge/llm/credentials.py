"""Detect, link and redact credential components using only built-in Spark functions.

A credential has up to three components: an identifier, a secret and an endpoint. Strong matches are always reported.
Weak matches, such as a username, a URL or a short password, are reported only if a complementary component is nearby
in the same scope: a secret requires an identifier or an endpoint, and vice versa. Blank lines and
``[section]`` headers end a scope.

Offsets are in code points, and end offsets are exclusive. A span covers the matched value; its ``match_start`` also
includes the value's prefix, such as the variable name in an assignment.
Null and empty texts have no spans, duplicate rows each get their own result, and empty input returns no rows.
"""

import operator
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sedge.functions.columns import quoted
from sedge.llm import frames
from sedge.storage import checkpoint

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200


class Rule(NamedTuple):
    """A regex rule for leftmost, non-overlapping matches. Group 1 is the value and must end where the match ends.

    ``clue`` is a cheaper prefilter pattern that occurs in every match. Rules with the same prefilter share one search.
    """

    kind: str
    role: str
    pattern: str
    clue: str = ""
    strong: bool = False
    min_length: int = 1


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_NAME_BOUNDARY = r"(?i)(?<![a-z0-9])"
_BASE64 = "[A-Za-z0-9+/]"
_SIGN, _LONG_RUN = "[:=]", f"{_BASE64}{{20}}"

_ASSIGNED_SECRET = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_PASSPHRASE = rf"""{_NAME_BOUNDARY}(?:pass(?:word|wd|phrase)?|pwd|key|secret){_ASSIGNMENT_OPERATOR}([^\s"',;\[]+)"""
_BARE_KEY = rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*[A-Z])(?={_BASE64}*[a-z])(?={_BASE64}*\d)({_BASE64}+=*)"

STRONG_RULES = (
    Rule("assign", SECRET, _ASSIGNED_SECRET, _SIGN, strong=True, min_length=6),
    Rule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", _LONG_RUN, strong=True),
    Rule("hex", SECRET, r"([0-9a-f]{24,})", _LONG_RUN, strong=True),
)
WEAK_RULES = (
    Rule("passphrase", SECRET, _PASSPHRASE, _SIGN),
    Rule("bare_key", SECRET, _BARE_KEY, _LONG_RUN),
    Rule("url_password", SECRET, r"://[^\s:/@]*:([^\s/@\[]+)(?=@)", _SIGN),
    Rule("url_user", IDENTIFIER, r"://([^\s:/@\[]+)(?=:[^\s/@]+@)"),
    Rule(
        "account",
        IDENTIFIER,
        rf"{_NAME_BOUNDARY}(?:user(?:_?name)?|login|uid|(?:client|key|app)_?id){_ASSIGNMENT_OPERATOR}([\w.@+-]+)",
    ),
    Rule("session_access", IDENTIFIER, r"(ASIA[A-Z0-9]{16,})"),
    Rule("url_host", ENDPOINT, r"://(?:[^\s/@]*@)?([\w.-]*\w(?::\d+)?)"),
    Rule(
        "host",
        ENDPOINT,
        rf"{_NAME_BOUNDARY}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([\w.-]++(?::\d+)?)(?!://)",
    ),
)
RULES = STRONG_RULES + WEAK_RULES

_SCOPE_END = Rule("scope", "scope", r"(\n[\t\r ]*\n|\n\[[^\]\n]{1,80}\](?=[\t\r ]*\n))")
_SPANS_TYPE = "array<struct<kind string, match_start bigint, start bigint, end bigint, strong boolean, linked boolean>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: int = MAX_LINK_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the detected credential ``spans`` for each row.

    Spans have the fields ``kind, match_start, start, end, strong, linked`` and are sorted by start and rule.
    Components can be linked if they are at most ``reach`` characters apart. A weak match with the same offsets as a
    strong match is dropped.
    """
    candidate_text = F.when(_may_contain_secret(text_col, rules), F.col(text_col))
    text_df = checkpoint(
        docs.select(F.col(id_col).alias("doc_id"), candidate_text.alias("text"))
    )
    clean_df = text_df.where("text IS NULL").select(
        "doc_id", F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return clean_df.union(
        _with_spans(text_df.where("text IS NOT NULL"), rules, reach).select(
            "doc_id", "spans"
        )
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: int = MAX_LINK_DISTANCE,
    replacement: str = "[SECRET]",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Return all rows, substituting ``replacement`` for each run of overlapping spans.

    Rows without a candidate match are not shuffled. ``length_col`` is an optional character count column that is
    recomputed for redacted texts.
    """
    has_candidate = _may_contain_secret(text_col, rules)
    df = _with_spans(
        docs.where(has_candidate).select(
            frames.row_as_struct(), F.col(text_col).alias("text")
        ),
        rules,
        reach,
    )
    redacted_doc = F.col("doc").withField(quoted(text_col), F.col("redacted"))
    if length_col:
        redacted_doc = redacted_doc.withField(
            quoted(length_col),
            F.length("redacted").cast(docs.schema[length_col].dataType),
        )
    df = df.withColumn(
        "redacted", F.when(F.size("spans") > 0, _redact_spans(replacement))
    )
    df = df.select(
        F.when(F.size("spans") > 0, redacted_doc).otherwise(F.col("doc")).alias("doc")
    )
    return docs.where(~has_candidate).union(df.select("doc.*"))


def _may_contain_secret(text_col: str, rules: Sequence[Rule]) -> Column:
    """Build a prefilter for texts with a strong match or a secret, since no other text can produce spans."""
    text = frames.text_or_empty(text_col)
    by_prefilter = defaultdict(lambda: F.lit(False))
    for rule in rules:
        if rule.strong or rule.role == SECRET:
            by_prefilter[rule.clue] |= text.rlike(rule.pattern)
    return reduce(
        operator.or_,
        (
            text.rlike(prefilter) & matches
            for prefilter, matches in by_prefilter.items()
        ),
        F.lit(False),
    )


def _with_spans(docs: DataFrame, rules: Sequence[Rule], reach: int) -> DataFrame:
    """Add ``spans`` and ``covered``, which holds the maximum end offset of the preceding spans for each span."""
    docs = checkpoint(docs.withColumn("row", F.monotonically_increasing_id()))
    candidates_df = checkpoint(_extract_candidates(docs, rules))
    reported_df = _with_links(candidates_df, reach).where("strong OR linked")
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reported_df = reported_df.withColumn("covered", F.max("end").over(preceding_window))
    span = F.struct("kind", "match_start", "start", "end", "strong", "linked").alias(
        "span"
    )
    spans_df = reported_df.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "rule", span, "covered")))
    )
    return docs.join(spans_df.toDF("row", "found"), "row", "left").withColumns(
        {
            "spans": F.coalesce("found.span", F.array().cast(_SPANS_TYPE)),
            "covered": F.col("found.covered"),
        }
    )


def _match_offsets(rule_id: int, rule: Rule) -> Column:
    """Return each match's length, value length and end offset relative to the end of the previous match."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, 1).alias("value"),
    )
    return F.transform(
        matches,
        lambda match, index: F.struct(
            F.lit(rule_id).alias("rule"),
            index.alias("nth"),
            (F.length(match["gap"]) + F.length(match["match"])).alias("step"),
            F.length(match["match"]).alias("match_length"),
            F.length(match["value"]).alias("length"),
        ),
    )


def _extract_candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per candidate match: ``row, scope, rule, kind, role, strong, match_start, start, end``."""
    rules = [*rules, _SCOPE_END]
    offsets_df = docs.select(
        "row",
        F.inline(
            F.concat(
                *(_match_offsets(*indexed_rule) for indexed_rule in enumerate(rules))
            )
        ),
    )
    rule_columns = {
        field: F.get(F.lit([getattr(rule, field) for rule in rules]), "rule")
        for field in ("kind", "role", "strong", "min_length")
    }
    matches_df = (
        offsets_df.where("step IS NOT NULL")
        .repartition("row")
        .withColumns(
            {
                "end": F.sum("step").over(
                    Window.partitionBy("row", "rule").orderBy("nth")
                ),
                **rule_columns,
            }
        )
        .withColumns(
            {
                "match_start": F.col("end") - F.col("match_length"),
                "start": F.col("end") - F.col("length"),
            }
        )
        .where("length >= min_length")
    )
    scope = F.count_if(F.col("role") == _SCOPE_END.role).over(
        Window.partitionBy("row").orderBy("start")
    )
    is_shadowed = F.max("strong").over(
        Window.partitionBy("row", "start", "end")
    ) & ~F.col("strong")
    return (
        matches_df.withColumns({"scope": scope, "shadowed": is_shadowed})
        .where((F.col("role") != _SCOPE_END.role) & ~F.col("shadowed"))
        .select(
            "row",
            "scope",
            "rule",
            "kind",
            "role",
            "strong",
            "match_start",
            "start",
            "end",
        )
    )


def _with_links(df: DataFrame, reach: int) -> DataFrame:
    """Add ``linked`` using a binned interval join, which avoids comparing all pairs of candidates."""

    def explode_bins(low: str, high: str) -> Column:
        return F.expr(
            f"explode(sequence({low} div {reach + 1}, {high} div {reach + 1})) AS stretch"
        )

    is_secret = F.col("role") == SECRET
    padded_df = df.withColumns(
        {"low": F.expr(f"greatest(start - {reach}, 0)"), "high": F.col("end") + reach}
    )
    padded_df = padded_df.select(
        "row",
        "scope",
        (~is_secret).alias("secret"),
        "low",
        "high",
        explode_bins("low", "high"),
    )
    binned_df = df.select("*", is_secret.alias("secret"), explode_bins("start", "end"))
    keys_match = " AND ".join(
        f"place.{key} = halo.{key}" for key in ("row", "scope", "secret", "stretch")
    )
    join_condition = F.expr(
        f"{keys_match} AND place.start <= halo.high AND halo.low <= place.end"
    )
    linked_df = (
        binned_df.alias("place")
        .join(padded_df.alias("halo"), join_condition, "semi")
        .select(*df.columns)
    )
    flagged_df = df.withColumn("linked", F.lit(False)).union(
        linked_df.withColumn("linked", F.lit(True))
    )
    return (
        flagged_df.repartition("row")
        .groupBy(*df.columns)
        .agg(F.max("linked").alias("linked"))
    )


def _redact_spans(replacement: str) -> Column:
    """Build the redacted text by slicing a character array, since each substring call would rescan the text."""

    def rebuild_text(characters: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            return F.array_join(
                F.slice(
                    characters, (start + 1).cast("int"), (stop - start).cast("int")
                ),
                "",
            )

        def redact_span(span: Column, prev_end: Column) -> Column:
            prefix = slice_text(F.coalesce(prev_end, F.lit(0)), span["start"])
            return F.when(
                prev_end.isNull() | (prev_end < span["start"]),
                F.concat(prefix, F.lit(replacement)),
            )

        tail = slice_text(F.array_max("spans.end"), F.size(characters))
        return F.concat(
            F.array_join(F.zip_with("spans", "covered", redact_span), ""), tail
        )

    return F.transform(F.array(F.split("text", "")), rebuild_text)[0]
