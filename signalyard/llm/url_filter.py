"""Classify URLs by host and glob rules, matched with wildcard automata in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, struct

from signalyard.llm.batches import apply_arrow_kernel
from signalyard.llm.urls import canonical_url, url_host, url_path
from signalyard.llm.wildcards import WildcardAutomaton, escape

Verdict = Literal["allow", "block"]


@dataclass(frozen=True)
class HostRule:
    """Matches URLs on the lower-case ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Verdict
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{escape(self.name)}**", f"*.{escape(self.name)}**"


@dataclass(frozen=True)
class GlobRule:
    """Matches ``glob`` against the full canonical URL (lower-case ``host/path?query``)."""

    verdict: Verdict
    glob: str


# Gambling, drug, adult spam and link farm hosts, followed by URLs with no prose content.
BLOCKED_GLOBS = (
    "*casino*/**",
    "*poker*/**",
    "*-bets.*/**",
    "*-pills.*/**",
    "*viagra*/**",
    "*porn*/**",
    "*.xxx/**",
    "*spam-*/**",
    "*link-farm*/**",
    "**/wp-admin/**",
    "**/wp-login.php**",
    "**[?&;]phpsessid=**",
    "**[?&;]jsessionid=**",
    "**.exe",
    "**.apk",
    "**.torrent",
)
BLOCKLIST = tuple(GlobRule("block", glob) for glob in BLOCKED_GLOBS)


def classify_urls(
    pages: DataFrame,
    host_rules: Sequence[HostRule] = (),
    globs: Sequence[GlobRule] = BLOCKLIST,
    default: Verdict = "allow",
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, glob)`` for each row of ``pages``, without a shuffle.

    ``rule`` is the name of the longest matching rule in ``host_rules`` and ``glob`` is the longest
    matching pattern in ``globs``. Each is null if nothing matches, and ties go to the earlier rule.
    The verdict comes from the host rule, falling back to the glob rule and then to ``default``.

    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated. Null
    ids and duplicate rows are preserved, other columns are ignored, and empty input produces empty
    output.
    """
    host_rules = sorted(host_rules, key=lambda rule: -len(rule.name))
    globs = sorted(globs, key=lambda rule: -len(rule.glob))
    host_rule_per_glob = [rule for rule in host_rules for _ in rule.globs]
    host_automaton = WildcardAutomaton(
        [glob for rule in host_rules for glob in rule.globs]
    )
    glob_automaton = WildcardAutomaton([rule.glob for rule in globs])
    # The automata return -1 for no match, which indexes the sentinel row at the end of each table.
    host_table = np.array(
        [*((rule.name, rule.verdict) for rule in host_rule_per_glob), (None, None)]
    )
    glob_table = np.array(
        [*((rule.glob, rule.verdict) for rule in globs), (None, default)]
    )

    def match_rules(url_variants: pa.StructArray) -> list[np.ndarray]:
        host_paths, canonical_urls = (
            variant.cast(pa.binary()).to_pylist() for variant in url_variants.flatten()
        )
        host_matches = host_automaton.first_match(host_paths)
        rule, host_verdict = host_table[host_matches].T
        glob, glob_verdict = glob_table[glob_automaton.first_match(canonical_urls)].T
        return [rule, np.where(host_matches >= 0, host_verdict, glob_verdict), glob]

    url = col("url")
    parsed_df = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    url_variants = struct(
        concat("host", "path").alias("written"), canonical_url(url).alias("canonical")
    )
    urls_df = parsed_df.select("page_id", "host", "path", url_variants.alias("forms"))
    return apply_arrow_kernel(
        urls_df, "forms", match_rules, "rule string, verdict string, glob string"
    )
