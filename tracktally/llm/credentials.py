"""Detect credentials and separate live ones from examples by how widely they occur in the corpus.

A value shared by many owners is assumed to come from documentation or a test; a high-entropy value
with a single owner is probably in use. Only digests of the values are stored or shuffled.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from tracktally.llm import spans
from tracktally.llm.batches import to_numpy_mask, map_texts
from tracktally.llm.corpus import NumberedRows
from tracktally.operators.joins import lookup
from tracktally.sources.scratch import materialize


class Rule(NamedTuple):
    """A credential detection rule. The last capture group of ``pattern`` is the value.

    Matches of a ``certain`` rule are always reported; others only when classified as live.
    """

    kind: str
    pattern: str
    min_length: int
    certain: bool


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        True,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 20, True),
    Rule("hex", r"([0-9a-f]{24,})", 24, True),
    Rule("url", r"://[^\s:/@]+:([^\s:/@]+)@", 6, False),
    Rule("opaque", r"([A-Za-z0-9+_-]{24,})", 24, False),
)

_PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your|redacted|x{5}|123456"
)
_MIN_BITS_PER_CHARACTER = 2.5

_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "rule": pa.int32(),
        "end": pa.int32(),
        "digest": pa.binary(),
        "random": pa.bool_(),
    }
)
_CANDIDATES_SCHEMA = (
    "array<struct<start: int, rule: int, end: int, digest: binary, random: boolean>>"
)


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of findings, sorted by start offset and then by `RULES` order.

    ``repository`` and ``owner`` are column names. A finding has a ``kind``; the ``start`` and
    ``end`` character offsets of its value; corpus-wide distinct counts of the ``repositories`` and
    ``owners`` that have the value; and a ``verdict``:

    - ``example``: has at least ``min_example_owners`` owners, or has multiple owners and appears in
      at least ``min_example_repositories`` repositories;
    - ``placeholder``: below those thresholds, but not random enough to be a real credential;
    - ``live``: anything else.

    With ``with_names``, an assignment's span includes its name, covering all of ``token=value``.
    Classification still uses only the value.

    Null and empty texts have no findings. Null counts as a distinct owner or repository. Duplicate
    rows get the same findings and do not inflate the counts.
    """
    numbered = NumberedRows(docs)
    texts = numbered.texts(
        col(repository).cast("string").alias("repository"),
        col(owner).cast("string").alias("owner"),
    )
    scan = partial(_candidates, with_names=with_names)
    scanned = texts.withColumn(
        "found", map_texts(col("text"), scan, _CANDIDATES_SCHEMA)
    )
    candidates = materialize(
        scanned.select("row", "repository", "owner", inline("found"))
    )

    owner_count = col("owners")
    repo_count = col("repositories")
    is_example = (owner_count >= min_example_owners) | (
        (owner_count > 1) & (repo_count >= min_example_repositories)
    )
    verdict = (
        when(is_example, "example").when(col("random"), "live").otherwise("placeholder")
    )
    classified = lookup(
        candidates, _count_distinct_holders(candidates), "digest"
    ).withColumn("verdict", verdict)
    reported = classified.where(_rule_field("certain") | (col("verdict") == "live"))

    finding = struct(
        _rule_field("kind").alias("kind"),
        "start",
        "end",
        "repositories",
        "owners",
        "verdict",
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rule", finding.alias("finding")))
    )
    results = materialize(
        reported.groupBy("row").agg(sorted_findings["finding"].alias("secrets"))
    )
    return numbered.attach(results).withColumn("secrets", coalesce("secrets", array()))


def redact(
    scanned: DataFrame, verdicts: tuple[str, ...] = ("live",), mask: str = "<SECRET>"
):
    """Replace `find_secrets` findings that have one of the given verdicts with ``mask``."""
    findings = F.filter("secrets", lambda finding: finding["verdict"].isin(*verdicts))
    merged_spans = spans.merged(findings["start"], findings["end"])
    unmasked_parts = spans.between(
        merged_spans,
        F.length("text"),
        lambda pos, length: substring("text", pos, length),
    )
    return scanned.withColumn(
        "text", when(col("text").isNotNull(), array_join(unmasked_parts, mask))
    )


def _rule_field(field: str) -> Column:
    return get(lit([getattr(rule, field) for rule in RULES]), col("rule"))


def _count_distinct_holders(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per ``digest``, in stages to avoid collecting sets."""
    occurrences = candidates.select("digest", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("digest", "owner").count()
    return per_owner.groupBy("digest").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def _candidates(texts: pa.Array, with_names: bool) -> pa.Array:
    """Return all matches per text. A linear-time prefilter selects the few texts that match."""
    has_match = np.array(
        [to_numpy_mask(pc.match_substring_regex(texts, rule.pattern)) for rule in RULES]
    )
    matches = [[] for _ in range(len(texts))]
    for index in np.flatnonzero(has_match.any(axis=0)):
        rule_indices = np.flatnonzero(has_match[:, index])
        matches[index] = list(_matches(texts[index].as_py(), rule_indices, with_names))
    return pa.array(matches, pa.list_(_CANDIDATE_ARROW_TYPE))


def _matches(text: str, rule_indices: np.ndarray, with_names: bool) -> Iterator[tuple]:
    covered = np.zeros(len(text), bool)
    for rule_index in rule_indices:
        rule = RULES[rule_index]
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start < rule.min_length:
                continue
            is_random = _looks_random(text[start:end])
            if rule.certain or (is_random and not covered[start:end].any()):
                covered[start:end] = True
                span_start = (
                    match.start() if with_names and rule.kind == "assign" else start
                )
                yield span_start, rule_index, end, hashlib.sha256(
                    text[start:end].encode()
                ).digest(), is_random


def _looks_random(value: str) -> bool:
    if re.search(_PLACEHOLDER, value):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_high_entropy = (
        -sum(p * math.log2(p) for p in probabilities) >= _MIN_BITS_PER_CHARACTER
    )
    return (
        has_high_entropy
        and any(map(str.isdigit, value))
        and any(map(str.isalpha, value))
    )
