"""Detect and redact credentials in text using only Spark expressions.

Strong patterns identify a credential on their own. Weak ones, such as a username, short password or host, are common
in harmless text and only matter in combination. All matches are located first, then an interval join links each weak
match to a nearby complementary match in the same scope. Only match positions are shuffled, never the matched text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.corpus import (
    TEXT_KEY,
    select_keyed_texts,
    restore_schema,
    to_working_schema,
    join_findings,
    replace_text,
)
from shelfgap.llm.spans import let, match_spans, prefix_scan
from shelfgap.workspace import materialize

# Maximum distance in code points between two matches of one credential, and the delimiter that ends their scope:
# a blank line, or a line that starts a config file section.
MAX_LINK_DISTANCE = 200
SCOPE_BREAK = r"\n(?:[\x20\t\r]*+\n|\[[^\]\n]{1,80}\]|---)"
REDACTED = "[REDACTED]"

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_LOOSE_VALUE = r"""[^\s"',;<>\[\]{}]"""
_ASSIGNMENT = (
    rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}({_VALUE}+)"
)
_PIECE_LENGTH = 1024


class SecretRule(NamedTuple):
    """A detection rule. Any ``hints`` act as a cheap prefilter: a text must contain one of them to match."""

    name: str
    role: str | None
    pattern: str
    hints: tuple[str, ...] = ()
    least_value: int = 0


# Always reported. Digests and card numbers are also hex, so hex matches never confirm a weak match.
STRONG_RULES = (
    SecretRule("assign", "secret", _ASSIGNMENT, (":", "="), least_value=12),
    SecretRule("access", "identifier", "AKIA[A-Z0-9]{14,}", ("AKIA",)),
    SecretRule("hex", None, "[0-9a-f]{16,}"),
)
# Reported only if a secret and an identifier or endpoint occur together.
WEAK_RULES = (
    SecretRule(
        "account",
        "identifier",
        rf"(?i)(?:user(?:_?name)?|login|(?:client|app|account|key)_?id){_ASSIGNMENT_OPERATOR}{_LOOSE_VALUE}{{2,}}",
        (":", "="),
    ),
    SecretRule("session", "identifier", "ASIA[A-Z0-9]{14,}", ("ASIA",)),
    SecretRule(
        "password",
        "secret",
        rf"(?i)(?:pass(?:word|wd)?|pwd|secret|token|(?:api|access|account|secret)_?key){_ASSIGNMENT_OPERATOR}{_LOOSE_VALUE}{{4,}}",
        (":", "="),
    ),
    SecretRule("userinfo", "secret", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", ("://",)),
    SecretRule(
        "key",
        "secret",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))(?=[A-Za-z+/]*+[0-9]).{40}",
    ),
    SecretRule(
        "host",
        "endpoint",
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[\w.-]{{3,}}+(?!://)",
        (":", "="),
    ),
    SecretRule(
        "url",
        "endpoint",
        r"(?:(?<=://)(?![^\s/@]*+@)|(?<=@)(?<=://[^\s/]{1,200}))[\w.-]++(?::[0-9]+)?",
        ("://",),
    ),
)
SECRET_RULES = (*STRONG_RULES, *WEAK_RULES)


def find_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (empty if clean), sorted by start and then ``SECRET_RULES`` order.

    A span has ``kind``, ``start``, ``end`` (code points, end-exclusive) and ``is_weak``. Matches of the same rule
    never overlap, but those of different rules may. Weak matches contained in a strong match are omitted.
    """
    joined = join_findings(
        select_keyed_texts(docs).select(*TEXT_KEY), _build_findings(docs, reach)
    )
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame, marker: str = REDACTED, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each contiguous range covered by ``find_secrets`` spans with a single ``marker``.

    Rows without findings, including those with null text, are unchanged.
    """
    joined = join_findings(to_working_schema(docs), _build_findings(docs, reach))
    redacted_text = F.array_join(
        _text_outside_spans(F.col("text"), F.col("spans")), marker
    )
    return restore_schema(
        replace_text(joined, F.isnotnull("spans"), redacted_text), docs
    )


def _build_findings(docs: DataFrame, reach: int) -> DataFrame:
    matches = materialize(
        select_keyed_texts(docs)
        .select(*TEXT_KEY, F.inline(_scoped_matches(F.col("text"))))
        .distinct()
    )
    findings = matches.where(~F.col("is_weak")).unionByName(
        _link_weak_matches(matches, reach)
    )
    sorted_matches = F.sort_array(
        F.collect_set(F.struct("start", "kind_no", "end", "is_weak"))
    )
    rule_names = F.lit([rule.name for rule in SECRET_RULES])

    def with_rule_name(match: Column) -> Column:
        fields = (match[name].alias(name) for name in ("start", "end", "is_weak"))
        return F.struct(F.get(rule_names, match["kind_no"]).alias("kind"), *fields)

    return findings.groupBy(*TEXT_KEY).agg(
        F.transform(sorted_matches, with_rule_name).alias("spans")
    )


def _match_rule(text: Column, rule: SecretRule) -> Column:
    matches = match_spans(text, rule.pattern)
    if rule.least_value:
        matches = F.filter(
            matches,
            lambda match: F.length(F.regexp_extract(match["matched"], rule.pattern, 2))
            >= rule.least_value,
        )
    tagged = _tag_matches(
        matches, SECRET_RULES.index(rule), rule.role, rule in WEAK_RULES
    )
    if not rule.hints:
        return tagged
    return F.when(
        F.exists(F.lit(list(rule.hints)), lambda hint: text.contains(hint)), tagged
    ).otherwise(F.array())


def _tag_matches(
    matches: Column, rule_index: int, role: str | None, is_weak: bool
) -> Column:
    tags = (
        F.lit(rule_index).alias("kind_no"),
        F.lit(role).cast("string").alias("role"),
        F.lit(is_weak).alias("is_weak"),
    )
    return F.transform(
        matches,
        lambda match: F.struct(
            match["start"].alias("start"), match["end"].alias("end"), *tags
        ),
    )


def _scoped_matches(text: Column) -> Column:
    """Return all matches in a text, each with the number of preceding scope breaks, or null if nothing matches."""

    def with_scopes(spans: Column) -> Column:
        scopes = prefix_scan(
            F.transform(spans, lambda span: (span["kind_no"] < 0).cast("int")),
            lambda a, b: a + b,
        )
        scoped = F.zip_with(
            spans, scopes, lambda span, scope: span.withField("scope", scope)
        )
        return F.filter(scoped, lambda span: span["kind_no"] >= 0)

    breaks = _tag_matches(match_spans(text, SCOPE_BREAK), -1, None, False)
    return let(
        F.concat(*(_match_rule(text, rule) for rule in SECRET_RULES)),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(F.sort_array(F.concat(matches, breaks)), with_scopes),
        ),
    )


def _link_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return weak matches that have a complementary match within ``reach`` and aren't contained in a strong match.

    The range join uses bins of width ``reach``. Each bin holds only a few matches, however many its document has.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin, last_bin = (
            F.floor(pos / max(reach, 1))
            for pos in (F.col("start") - margin, F.col("end") + margin)
        )
        return df.withColumn("bin", F.explode(F.sequence(first_bin, last_bin)))

    start, end, other_start, other_end = map(
        F.col, ("weak.start", "weak.end", "other.start", "other.end")
    )
    same_bin = [
        F.col(f"weak.{name}") == F.col(f"other.{name}")
        for name in (*TEXT_KEY, "scope", "bin")
    ]
    is_near = F.greatest(other_start - end, start - other_end).between(0, reach)
    is_complementary = (F.col("weak.role") == "secret") != (
        F.col("other.role") == "secret"
    )
    is_covered = ~F.col("other.is_weak") & (other_start <= start) & (end <= other_end)

    candidates = explode_bins(matches, reach).alias("other")
    weak_matches = explode_bins(matches.where("is_weak"), 0).alias("weak")
    linked = weak_matches.join(
        candidates, [*same_bin, is_near, is_complementary], "left_semi"
    )
    return linked.join(candidates, [*same_bin, is_covered], "left_anti").drop("bin")


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the spans, which must be sorted by start and may overlap."""
    starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    ends = F.array_append(spans["start"], F.length(text))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    gaps = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(spans))
    )

    # substring() scans code points from the start of the string, so extract each gap from only the chunks around it.
    def extract_gap(chunks: Column, gap: Column) -> Column:
        first_chunk, n_chunks = (
            (gap[name] / _PIECE_LENGTH).cast("int") for name in ("start", "length")
        )
        context = F.array_join(F.slice(chunks, first_chunk + 1, n_chunks + 2), "")
        return F.substring(context, gap["start"] % _PIECE_LENGTH + 1, gap["length"])

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE_LENGTH}}}+"), 0)
    return let(
        chunks,
        lambda bound_chunks: F.transform(
            gaps, lambda gap: extract_gap(bound_chunks, gap)
        ),
    )
