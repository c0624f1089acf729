"""Detect secrets in documents and classify them by ownership, using only built-in functions.

Patterns only identify candidates; corpus statistics classify them. A value shared by many owners
is assumed to come from documentation, while a random-looking value with one owner may be live.
Values are hashed during the scan, so no plaintext reaches shuffle files, scratch tables or output.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tallymill.functions.arrays import evaluate_once
from tallymill.llm.documents import document_key, null_to_empty
from tallymill.operators.joins import skew_join
from tallymill.sources.folders import materialize


class SecretRule(NamedTuple):
    """A secret detection rule. Capture group `group` holds the value and must end the match.

    A match whose value is shorter than `min_length` still consumes its text. Texts without the
    literal `hint` are skipped. A `tentative` value is reported only if it is classified as live,
    which requires a single owner.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""
    tentative: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", hint="AKIA"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published token formats of common services, followed by a catch-all for other long tokens.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}", hint="_"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}", hint="k_live_"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}", hint="AIza"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", hint=".eyJ"
    ),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@]{8,}+)(?=@)", group=1, hint="://"
    ),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{64,})",
        group=1,
        hint="KEY-----",
    ),
    SecretRule("opaque", r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{32,}+", tentative=True),
)
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|x{6}|0{8}|12345678"
)


def find_secrets(
    docs: DataFrame,
    repository_col: str = "repository",
    owner_col: str = "owner",
    rules: Sequence[SecretRule] = RULES,
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
) -> DataFrame:
    """Return `doc_id` and `secrets` per document, with secrets sorted by start, then rule order.

    Each secret has its value's `start` and `stop` (code points, stop exclusive), the `match_start`
    of the full match, `rule` (the rule index), `kind`, the value's SHA-256 `fingerprint`, the
    counts of distinct `repositories` and `owners` with that value across the corpus, and a
    `verdict`:

    - `example`: has at least `min_example_owners` owners, or has multiple owners and appears in at
      least `min_example_repositories` repositories;
    - `placeholder`: not random enough to be a credential;
    - `live`: random-looking with a single owner, in any number of repositories;
    - `shared`: everything else.

    Null and empty texts have no secrets, and texts are never truncated. Null counts as one distinct
    value in the ID, repository and owner columns. Rows are deduplicated by ID and text, other
    columns are ignored, and empty input produces an empty result.
    """
    text = null_to_empty("text")
    scanned = materialize(
        docs.select(
            document_key(),
            col(repository_col).alias("repository"),
            col(owner_col).alias("owner"),
            inline_outer(
                concat(*(_matches(text, rule, n) for n, rule in enumerate(rules)))
            ),
        )
    )
    candidates = skew_join(
        _add_candidate_offsets(scanned),
        _count_distinct_owners(scanned),
        ["fingerprint"],
    )
    owner_count = col("owners")
    is_widespread = col("repositories") >= min_example_repositories
    verdict = (
        when(
            (owner_count >= min_example_owners) | ((owner_count > 1) & is_widespread),
            "example",
        )
        .when(~col("random"), "placeholder")
        .when(owner_count == 1, "live")
        .otherwise("shared")
    )
    kind = get(lit([rule.kind for rule in rules]), "rule")
    is_tentative = get(lit([rule.tentative for rule in rules]), "rule")
    secret = struct(
        "start",
        "rule",
        "stop",
        kind.alias("kind"),
        lower(F.hex("fingerprint")).alias("fingerprint"),
        "repositories",
        "owners",
        verdict.alias("verdict"),
        (col("stop") - col("match_length")).alias("match_start"),
    )
    return (
        candidates.filter(~is_tentative | (verdict == "live"))
        .select("doc", secret.alias("secret"))
        .unionByName(scanned.select("doc"), allowMissingColumns=True)
        .groupBy("doc")
        .agg(sort_array(collect_list("secret")).alias("secrets"))
        .select("doc.doc_id", "secrets")
    )


def _matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return all matches of a rule. `advance` is the distance between consecutive match ends.

    Non-candidate matches have a null `fingerprint` but are needed to compute the others' offsets.
    """

    def build_match_struct(pair: Column, match_index: Column) -> Column:
        match, value = pair["match"], pair["value"]
        is_candidate = length(value) >= rule.min_length
        if rule.tentative:
            is_candidate &= value.rlike("^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])")
        return struct(
            lit(rule_index).alias("rule"),
            match_index.alias("number"),
            (length(pair["gap"]) + length(match)).alias("advance"),
            length(match).alias("match_length"),
            length(value).alias("length"),
            when(is_candidate, unhex(sha2(value, 256))).alias("fingerprint"),
            _looks_random(value).alias("random"),
        )

    def build_match_array(matches: Column) -> Column:
        values = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        pairs = arrays_zip(matches, values, gaps).cast(
            "array<struct<match: string, value: string, gap: string>>"
        )
        return when(size(matches) > 0, transform(pairs, build_match_struct))

    match_array = evaluate_once(
        regexp_extract_all(text, lit(rule.pattern), 0), build_match_array
    )
    return coalesce(when(text.contains(rule.hint), match_array), array())


def _looks_random(value: Column) -> Column:
    has_varied_chars = size(array_distinct(split(value, ""))) >= 7
    return (
        has_varied_chars
        & value.rlike("[0-9]|.[A-Z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _add_candidate_offsets(scanned: DataFrame) -> DataFrame:
    """Return each document's candidates with `start` and `stop` from a running sum of `advance`."""
    matches = (
        scanned.filter(col("rule").isNotNull()).drop("repository", "owner").distinct()
    )
    stop = F.sum("advance").over(Window.partitionBy("doc", "rule").orderBy("number"))
    with_offsets = matches.withColumn("stop", stop).withColumn(
        "start", col("stop") - col("length")
    )
    return with_offsets.filter(col("fingerprint").isNotNull())


def _count_distinct_owners(scanned: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, in stages to avoid skew from hot keys."""
    candidates = scanned.filter(col("fingerprint").isNotNull())
    per_owner = (
        candidates.select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .count()
    )
    return per_owner.groupBy("fingerprint").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )
