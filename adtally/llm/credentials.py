"""Credential detection and redaction using only Spark's built-in functions.

A credential has up to three parts: an identifier, a secret and an endpoint. High-confidence matches are reported on
their own. Weak candidates, such as a short password or a bare base64 string, are reported only if an interval join
finds a complementary part nearby in the same scope.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adtally.llm.texts import sanitize_text
from adtally.operators.skew import Lookup
from adtally.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum number of characters between two parts of the same credential.
MAX_PARTNER_DISTANCE = 256
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of credential part.

    The span is capture group ``group`` of each leftmost match, and that group must end the match. Spans of at least
    ``sure_from`` characters are high-confidence; shorter ones are weak candidates if they have at least ``weak_from``.
    ``hints`` are a substring prefilter: texts that contain none of them cannot match, so the regex is skipped.
    """

    kind: str
    role: str | None
    pattern: str
    group: int = 0
    sure_from: int | None = None
    weak_from: int = 1
    hints: tuple[str, ...] = ()


def _build_assignment_pattern(keys: str, value: str) -> dict[str, Any]:
    """Build the pattern, capture group and hints that match a value assigned to one of ``keys``."""
    return {
        "pattern": rf"""(?i){keys}["']?\x20*[:=]\x20*["']?{value}""",
        "group": 1,
        "hints": (":", "="),
    }


_SECRET_KEYS = "(?:password|passwd|secret|token|api_?key)"
_PHRASE_KEYS = "(?<![a-z])(?:pwd|pass|passphrase)"
_USER_KEYS = (
    "(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|client_?id|account(?:_?id|_?name)?)"
)
_HOST_KEYS = "(?<![a-z])(?:host|server|endpoint)"
_BASE64 = "[A-Za-z0-9+/]"

# Detection rules. Their order breaks ties between spans with the same start offset.
RULES = (
    Rule(
        "assign",
        SECRET,
        **_build_assignment_pattern(_SECRET_KEYS, "([A-Za-z0-9+/_.=-]+)"),
        sure_from=12,
        weak_from=4,
    ),
    Rule(
        "access",
        IDENTIFIER,
        "AKIA[A-Z0-9]+",
        sure_from=18,
        weak_from=12,
        hints=("AKIA",),
    ),
    Rule("hex", SECRET, "[0-9a-f]{16,}", sure_from=16),
    Rule("key", SECRET, rf"(?<!{_BASE64}){_BASE64}{{40}}(?!{_BASE64})"),
    Rule(
        "phrase",
        SECRET,
        **_build_assignment_pattern(_PHRASE_KEYS, r"""([^\s"',;]+)"""),
        weak_from=4,
    ),
    Rule(
        "url_password",
        SECRET,
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        group=1,
        hints=("://",),
    ),
    Rule(
        "url_user",
        IDENTIFIER,
        r"://([^\s:/@]++)(?=:[^\s/@]++@)",
        group=1,
        hints=("://",),
    ),
    Rule(
        "user",
        IDENTIFIER,
        **_build_assignment_pattern(_USER_KEYS, r"([\w.@-]+)"),
        weak_from=2,
    ),
    Rule(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]++@)?([\w.-]*\w(?::\d+)?)",
        group=1,
        hints=("://",),
    ),
    Rule(
        "host",
        ENDPOINT,
        **_build_assignment_pattern(_HOST_KEYS, r"([\w.-]++(?::\d+)?)(?!:/)"),
    ),
)
# A scope is a paragraph, or a section of a configuration file.
SCOPE_BREAK = Rule("break", None, r"\n[\t\x20\r]*+(?=\n|\[[^\]\n]{1,80}\]|---)")

_TEXT_KEYS = ["doc", "text_hash"]
_SPANS_TYPE = "array<struct<kind:string, start:long, end:long, role:string, sure:boolean, partner_start:long, lead:long>>"


def with_secrets(
    docs: DataFrame,
    output_col: str = "secrets",
    max_distance: int = MAX_PARTNER_DISTANCE,
) -> DataFrame:
    """Add an array column of findings, sorted by start: (kind, start, end, role, sure, partner_start, lead).

    Offsets are zero-based code points, and the end is exclusive. ``sure`` marks high-confidence matches;
    ``partner_start`` is the offset of the nearest complementary part, if any. A match shorter than its rule's
    ``sure_from`` has its kind prefixed with "weak_". Null and empty texts get an empty array. Every row is preserved
    and gets the findings for its own text, even if its id is null or duplicated. An existing ``output_col`` is replaced.

    A span covers only the value. ``lead`` is the length of the matched prefix before it, such as ``token = "``.
    """
    with_spans = _join_spans(docs, max_distance)
    return with_spans.select(
        col("row").withField(f"`{output_col}`", col("spans")).alias("row")
    ).select("row.*")


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    max_distance: int = MAX_PARTNER_DISTANCE,
) -> DataFrame:
    """Replace every finding in ``text`` with the placeholder, merging overlapping findings into one.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged. For redacted texts,
    ``n_chars`` is recomputed if the column exists.
    """
    has_secrets = size("spans") > 0
    # Slice a character array, because taking a substring by position rescans the text from the start each time.
    df = _join_spans(docs, max_distance).withColumn(
        "characters", when(has_secrets, split(sanitize_text("row.text"), ""))
    )

    def slice_text(start: Column, end: Column) -> Column:
        return array_join(
            F.slice("characters", (start + 1).cast("int"), (end - start).cast("int")),
            "",
        )

    segments = transform("gaps", lambda gap: slice_text(gap["start"], gap["end"]))
    tail = slice_text(array_max("spans.end"), size("characters"))
    redacted = df.select(
        "row", when(has_secrets, concat_ws(placeholder, segments, tail)).alias("text")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return redacted.select(
        when(isnotnull("text"), row).otherwise(col("row")).alias("row")
    ).select("row.*")


def _join_spans(docs: DataFrame, max_distance: int) -> DataFrame:
    """Join each ``row`` to its ``spans`` and the ``gaps`` before them. Computing these shuffles offsets, not text."""
    join_keys = [struct("doc_id").alias("doc"), xxhash64("text").alias("text_hash")]
    candidates = materialize(
        _extract_candidates(docs.select(*join_keys, sanitize_text().alias("text")))
    )
    preceding = (
        Window.partitionBy(*_TEXT_KEYS)
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = _link_candidates(candidates, max_distance).withColumn(
        "covered", coalesce(F.max("end").over(preceding), lit(0))
    )
    span = struct(
        "kind", "start", "end", "role", "sure", "partner_start", "lead"
    ).alias("span")
    gap = struct(col("covered").alias("start"), col("start").alias("end"))
    spans_by_text = findings.groupBy(*_TEXT_KEYS).agg(
        sort_array(collect_list(struct("start", "rule", span)))["span"].alias("spans"),
        sort_array(collect_list(when(col("start") >= col("covered"), gap))).alias(
            "gaps"
        ),
    )
    joined = Lookup(spans_by_text, _TEXT_KEYS).join(
        docs.select(*join_keys, struct("*").alias("row")), "left"
    )
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))


def _extract_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate, with its offsets and scope index.

    Spark returns regex matches without their offsets. To recover them, the text is also split on the pattern, and a
    running sum is taken over the lengths of the matches and the segments between them.
    """
    rules = (*RULES, SCOPE_BREAK)
    matched = texts.select(
        *_TEXT_KEYS,
        "text",
        *(_extract_matches(rule).alias(rule.kind) for rule in RULES),
    )
    has_multiple = sum(size(rule.kind) for rule in RULES) > 1
    matched = matched.withColumn(
        SCOPE_BREAK.kind,
        when(has_multiple, _extract_matches(SCOPE_BREAK)).otherwise(array()),
    )
    deltas = matched.select(
        *_TEXT_KEYS,
        inline(
            concat(*(_compute_match_deltas(i, rule) for i, rule in enumerate(rules)))
        ),
    )

    def get_rule_field(field: str) -> Column:
        return array(*(lit(getattr(rule, field)) for rule in rules))[col("rule")]

    is_confident = coalesce(col("length") >= get_rule_field("sure_from"), lit(False))
    is_short_match = ~is_confident & get_rule_field("sure_from").isNotNull()
    end = F.sum("advance").over(
        Window.partitionBy(*_TEXT_KEYS, "rule").orderBy("number")
    )
    spans = (
        deltas.distinct()
        .repartition(*_TEXT_KEYS)
        .withColumns({"end": end, "role": get_rule_field("role"), "sure": is_confident})
    )
    scope = count_if(isnull("role")).over(
        Window.partitionBy(*_TEXT_KEYS).orderBy("end")
    )
    is_candidate = isnotnull("role") & (col("length") >= get_rule_field("weak_from"))
    candidates = spans.withColumn("scope", scope).filter(is_candidate)
    kind = concat(when(is_short_match, "weak_").otherwise(""), get_rule_field("kind"))
    start = (col("end") - col("length")).alias("start")
    return candidates.select(
        *_TEXT_KEYS,
        "scope",
        "rule",
        kind.alias("kind"),
        "role",
        "sure",
        start,
        "end",
        "lead",
    )


def _extract_matches(rule: Rule) -> Column:
    matches = regexp_extract_all("text", lit(rule.pattern), 0)
    if not rule.hints:
        return matches
    has_hint = reduce(
        lambda acc, cond: acc | cond,
        (col("text").contains(hint) for hint in rule.hints),
    )
    return when(has_hint, matches).otherwise(array())


def _compute_match_deltas(rule_idx: int, rule: Rule) -> Column:
    """Compute each match's end offset relative to the previous match's end, along with its span and prefix lengths."""
    matches = col(rule.kind)
    segments = arrays_zip(
        F.slice(split("text", rule.pattern), 1, size(matches)).alias("before"),
        matches.alias("match"),
        (
            regexp_extract_all("text", lit(rule.pattern), rule.group)
            if rule.group
            else matches
        ).alias("span"),
    )

    def build_delta(segment: Column, match_idx: Column) -> Column:
        return struct(
            lit(rule_idx).alias("rule"),
            match_idx.alias("number"),
            (length(segment["before"]) + length(segment["match"])).alias("advance"),
            length(segment["span"]).alias("length"),
            (length(segment["match"]) - length(segment["span"]))
            .cast("long")
            .alias("lead"),
        )

    return when(size(matches) > 0, transform(segments, build_delta)).otherwise(array())


def _link_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Keep candidates that are high-confidence or have a partner. Secrets pair with identifiers or endpoints.

    The interval join is an equi-join on buckets of about ``max_distance`` characters. Each bucket holds a bounded
    number of candidates, so runtime stays linear in text length even for a long credential dump.
    """

    def explode_buckets(margin: int) -> Column:
        start = col("start") - margin
        end = col("end") + margin
        return explode(
            sequence(floor(start / (max_distance + 1)), floor(end / (max_distance + 1)))
        ).alias("stretch")

    left = candidates.select("*", explode_buckets(max_distance)).alias("own")
    right = candidates.select("*", explode_buckets(0)).alias("other")
    distance = expr("greatest(own.start - other.end, other.start - own.end)")
    key_conditions = [
        col(f"own.{name}") == col(f"other.{name}")
        for name in (*_TEXT_KEYS, "scope", "stretch")
    ]
    is_complementary = (col("own.role") == SECRET) != (col("other.role") == SECRET)
    pairs = left.join(
        right,
        [*key_conditions, is_complementary, distance.between(0, max_distance)],
        "left",
    )
    nearest_start = F.min(when(distance.isNotNull(), struct(distance, "other.start")))[
        "start"
    ]
    linked = pairs.groupBy(*(f"own.{name}" for name in candidates.columns)).agg(
        nearest_start.alias("partner_start")
    )
    return linked.filter("sure OR partner_start IS NOT NULL")
