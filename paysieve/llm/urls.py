"""URL parsing and matching against manually curated allow/block rules."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from paysieve.llm.columns import ascii_lower

# Common multi-label public suffixes. Top-level domains count as suffixes without being listed.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "edu.au",
        "org.au",
        "co.nz",
        "co.za",
        "co.in",
        "co.jp",
        "co.kr",
    ),
    *(
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "blogspot.com",
        "github.io",
        "herokuapp.com",
    ),
)


class UrlRule(NamedTuple):
    """A rule that allows or blocks paths starting with `path`, on `host` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first `://` and the next `/`, `?` or `#`.

    Returns an empty string if `url` is null or has no `://`.
    """
    return coalesce(ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)), lit(""))


def extract_path(url: Column) -> Column:
    """Extract the path without the query or fragment. Returns an empty string if `url` is null or has no `://`."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def extract_domain_and_suffix(
    host: Column, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES
) -> tuple[Column, Column]:
    """Return the registered domain and public suffix of `host`, ignoring any user info, port or trailing dot.

    For an IP address, the domain is the address itself and the suffix is empty.
    """
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", "")
    is_ip_address = hostname.rlike(r"^(?:[0-9.]++|\[.*])\z")
    domain = substring_index(hostname, ".", -2)
    suffix = substring_index(hostname, ".", -1)
    for num_labels in sorted(
        {public_suffix.count(".") + 1 for public_suffix in public_suffixes}
    ):
        candidate_suffix = substring_index(hostname, ".", -num_labels)
        is_public_suffix = candidate_suffix.isin(*public_suffixes)
        domain = when(
            is_public_suffix, substring_index(hostname, ".", -num_labels - 1)
        ).otherwise(domain)
        suffix = when(is_public_suffix, candidate_suffix).otherwise(suffix)
    return when(is_ip_address, hostname).otherwise(domain), when(
        is_ip_address, ""
    ).otherwise(suffix)


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none. Ties go to the first listed."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
