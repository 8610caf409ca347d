"""URL allowlist and blocklist filtering, using a trie of reversed host labels and path segments.

A rule ``(host, path, verdict)`` matches its host and all subdomains when its path is a prefix of
the URL's path. The longest matching rule wins; ties go to the longer host, then to ``block``.
Lookup time depends on the length of the URL, not on the number of rules.

A URL that is null or lacks ``://`` has an empty host and path. A rule with an empty host matches
every host, a null path is treated as empty, and rules with a null host or verdict are ignored.
Rules are deduplicated, and duplicate pages get the same verdict.
"""

import re
import string

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import pack_columns, unpack_columns
from tillroll.llm.shards import SHARD_BYTES, probe_in_shards

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
# Trie memory overhead per rule and per host label or path segment, excluding the text itself.
_RULE_BYTES, _STEP_BYTES = 500, 200


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return _ascii_lower(
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    Existing columns with these names are replaced. With ``bare_hosts``, user info, the port and a
    trailing dot are stripped from the host first, so that they can't be used to bypass a rule.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be '{ALLOW}' or '{BLOCK}'")
    host = url_host(F.col("url"))
    if bare_hosts:
        host = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*+)?\z", "")
    packed_df = pack_columns(pages, "url").withColumns(
        {"host": host, "path": url_path(F.col("url"))}
    )
    rule = F.concat("host", "path")
    rule_size = (
        _RULE_BYTES
        + _STEP_BYTES * F.size(F.split(rule, "[./]"))
        + 2 * F.octet_length(rule)
    )
    probed_df = probe_in_shards(
        packed_df,
        _normalise_rules(rules),
        rule_size,
        _build_trie,
        _match_rule,
        shard_bytes,
    )
    best_match = F.array_max("found")
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": best_match["rule"].alias("rule"),
        "verdict": F.coalesce(best_match["verdict"], F.lit(default)).alias("verdict"),
    }
    passthrough_cols = [
        column
        for name, column in unpack_columns(pages, "url").items()
        if name.lower() not in added_cols
    ]
    return probed_df.select(*passthrough_cols, *added_cols.values())


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return rows whose ``url`` is allowed, matching on the bare host and preserving the schema."""
    verdicts_df = apply_url_rules(
        pack_columns(pages, "url"), rules, default, bare_hosts=True
    )
    return verdicts_df.filter(F.col("verdict") == ALLOW).select(
        *unpack_columns(pages, "url").values()
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.concat(F.lit("Unknown verdict in a URL rule: "), verdict)
    )
    normalised_df = rules.filter(
        F.col("host").isNotNull() & verdict.isNotNull()
    ).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
    )
    return normalised_df.distinct()


def _split_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _split_path_segments(path: str) -> list[str]:
    """Split a path into segments, keeping trailing slashes to distinguish them from host labels."""
    return re.split("(?<=/)", path)


def _build_trie(rules: pa.Table) -> tuple[dict, dict]:
    """Build the edges ``(node, token) -> node`` and, per node, the rules ending in the next segment.

    Each node's rules are keyed by the length of their remaining path suffix, then by that suffix.
    """
    edges, rules_by_node = {}, {}
    for host, path, verdict in zip(*rules.to_pydict().values()):
        *full_segments, suffix = _split_path_segments(path)
        node = 0
        for token in _split_host_labels(host) + full_segments:
            node = edges.setdefault((node, token), len(edges) + 1)
        ranked_rule = (len(host + path), len(host), verdict, host + path)
        rules_by_suffix = rules_by_node.setdefault(node, {}).setdefault(len(suffix), {})
        rules_by_suffix[suffix] = max(
            ranked_rule, rules_by_suffix.get(suffix, ranked_rule)
        )
    return edges, rules_by_node


def _find_best_match(
    host: str, path: str, edges: dict, rules_by_node: dict
) -> tuple | None:
    host_nodes = [0]
    segments = _split_path_segments(path)
    matches = []
    for label in _split_host_labels(host):
        if (host_nodes[-1], label) not in edges:
            break
        host_nodes.append(edges[host_nodes[-1], label])
    for node in host_nodes:
        for segment in segments:
            for length, rules_by_suffix in rules_by_node.get(node, {}).items():
                matches.append(rules_by_suffix.get(segment[:length]))
            if (node := edges.get((node, segment))) is None:
                break
    return max(filter(None, matches), default=None)


def _match_rule(trie: Broadcast) -> Column:
    length_fields = [("length", pa.int32()), ("host_length", pa.int32())]
    match_type = pa.struct(
        [*length_fields, ("verdict", pa.string()), ("rule", pa.string())]
    )

    @F.arrow_udf("length int, host_length int, verdict string, rule string")
    def walk_trie(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls, (edges, rules_by_node) = (
            zip(hosts.to_pylist(), paths.to_pylist()),
            trie.value,
        )
        return pa.array(
            [_find_best_match(host, path, edges, rules_by_node) for host, path in urls],
            match_type,
        )

    return walk_trie("host", "path")
