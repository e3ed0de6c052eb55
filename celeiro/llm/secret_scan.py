"""Secret scanning in pure Spark SQL, using owner counts to distinguish live credentials from examples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.llm.runtime import ROW_KEY, row_key, checkpoint_and_cleanup, sanitized_text
from celeiro.operators.frames import with_optimizer_barrier
from celeiro.operators.joins import skew_join


@dataclass(frozen=True)
class Rule:
    """A detection rule. Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters are candidates.

    If ``always_reported`` is set, candidates are reported regardless of verdict; otherwise only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    always_reported: bool = False


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
        always_reported=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", always_reported=True),
    Rule("hex", r"[0-9a-f]{32,}", always_reported=True),
    # The published prefixes of GitHub, GitLab, Slack, Stripe, Google and npm tokens.
    Rule(
        "vendor",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|npm_)[A-Za-z0-9_-]{20,}",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", 1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, 6),
    Rule(
        "private_key",
        r"-{5}BEGIN [A-Z ]*PRIVATE KEY-{5}([A-Za-z0-9+/=\s]++)-{5}END [A-Z ]*PRIVATE KEY-{5}",
        1,
        32,
    ),
)
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|password|xxxxx|12345678|^[$<{]"
MIN_DISTINCT_CHARS = 6


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    example_owners: int = 3,
    example_repositories: int = 3,
) -> DataFrame:
    """Return ``doc_id`` and its ``findings``, sorted by start and then ``RULES`` order. An empty text has no findings.

    A finding has ``kind``, ``start`` and ``end`` (code point offsets of the full match, end exclusive),
    ``always_reported``, the ``value_sha256`` of its secret, the corpus-wide ``n_repositories`` and ``n_owners`` for
    that value, and a ``verdict``:

    * ``example``: found across at least ``example_owners`` owners and ``example_repositories`` repositories;
    * ``placeholder``: matches the placeholder pattern or has too few distinct characters;
    * ``live``: any other value, which is specific to its owners and should be revoked.

    Null owners count as one owner, and null repositories as one per owner. Raw secrets are never shuffled or stored.
    """
    ownership_cols = [
        owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"),
    ]
    texts = docs.select(
        F.col("doc_id").cast("long"),
        *row_key(),
        *ownership_cols,
        sanitized_text().alias("text"),
    )
    scanned = checkpoint_and_cleanup(_with_matches(texts), "secret-matches")
    candidates = checkpoint_and_cleanup(
        _extract_candidates(scanned), "secret-candidates"
    )

    occurrences = scanned.select("owner", "repository", F.inline("matches")).filter(
        "is_candidate"
    )
    repos_per_owner = (
        occurrences.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
    )
    ownership_counts = repos_per_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    is_example = (F.col("n_owners") >= example_owners) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("is_placeholder"), "placeholder")
        .otherwise("live")
    )
    classified = skew_join(candidates, ownership_counts, ["value_sha256"]).withColumn(
        "verdict", verdict
    )

    fields = "start rule end kind always_reported value_sha256 n_repositories n_owners verdict".split()
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(F.struct(*fields))),
        lambda finding: finding.dropFields("rule"),
    )
    findings = (
        classified.filter("always_reported OR verdict = 'live'")
        .groupBy(*ROW_KEY)
        .agg(sorted_findings.alias("findings"))
    )
    joined = scanned.select("doc_id", *ROW_KEY).join(findings, ROW_KEY, "left")
    return joined.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def _with_matches(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``matches`` of all rules, each with the ``gap`` since that rule's previous match."""
    kinds = [rule.kind for rule in RULES]
    extracted = texts.withColumns(
        {
            rule.kind: F.regexp_extract_all("text", F.lit(rule.pattern), 0)
            for rule in RULES
        }
    )
    matches = F.concat(
        *(_describe_matches(rule_index, rule) for rule_index, rule in enumerate(RULES))
    )
    return (
        with_optimizer_barrier(extracted, *kinds)
        .withColumn("matches", matches)
        .drop("text", *kinds)
    )


def _describe_matches(rule_index: int, rule: Rule) -> Column:
    def build_match_struct(match_and_gap: Column, match_index: Column) -> Column:
        value = F.regexp_extract(match_and_gap[rule.kind], rule.pattern, rule.group)
        n_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
        return F.struct(
            F.lit(rule_index).alias("rule"),
            match_index.alias("place"),
            F.length(match_and_gap["gap"]).alias("gap"),
            F.length(match_and_gap[rule.kind]).alias("length"),
            (F.length(value) >= rule.min_chars).alias("is_candidate"),
            (
                value.rlike(PLACEHOLDER_PATTERN)
                | (n_distinct_chars < MIN_DISTINCT_CHARS)
            ).alias("is_placeholder"),
            F.sha2(value, 256).alias("value_sha256"),
        )

    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(rule.kind)).alias("gap")
    return F.when(
        F.size(rule.kind) > 0,
        F.transform(F.arrays_zip(rule.kind, gaps), build_match_struct),
    ).otherwise(F.array())


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Return one row per candidate per distinct document. End offsets are running sums of gap and match lengths."""
    matches = (
        scanned.select(*ROW_KEY, F.inline("matches")).repartition(*ROW_KEY).distinct()
    )
    cumulative_window = (
        Window.partitionBy(*ROW_KEY, "rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
    ).filter("is_candidate")
    return candidates.withColumns(
        {
            "start": F.col("end") - F.col("length"),
            "kind": F.get(F.lit([rule.kind for rule in RULES]), "rule"),
            "always_reported": F.get(
                F.lit([rule.always_reported for rule in RULES]), "rule"
            ),
        }
    )
