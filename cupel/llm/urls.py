"""URL parsing and normalization with built-in expressions. Malformed input never raises an error."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    rtrim,
    size,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from cupel.llm.columns import index_array, let, null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"\A(?:utm_\w+|fbclid|gclid|ref)="
# Maximum length of a DNS name, and therefore of a rule's host.
_MAX_HOST_CHARS = 253


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return translate(
        regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def host_suffixes(host: Column) -> Column:
    """Return the host and all its parent domains, shortest first. An empty host yields an empty array."""

    def build_suffixes(hostname: Column) -> Column:
        num_labels = when(hostname == "", 0).otherwise(size(split(hostname, r"\.")))
        return transform(
            index_array(num_labels),
            lambda i: call_function("substring_index", hostname, lit("."), -i - 1),
        )

    return let(right(host, lit(_MAX_HOST_CHARS + 1)), build_suffixes)


def normalize_url(url: Column | str) -> Column:
    """Strip the scheme, `www.`, default port, trailing slash, tracking parameters and fragment from a URL.

    Returns null if the URL has no host.
    """
    params = split(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 3), "&")
    query = array_join(
        F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)), "&"
    )
    return let(
        regexp_replace(extract_host(url), r"\Awww\.|:(?:80|443)\z", ""),
        lambda host: when(
            host != "",
            concat(host, rtrim(extract_path(url), lit("/")), lit("?"), query),
        ),
    )


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve `link` against `base_url` to an absolute URL, or null if it does not point to another web page."""
    origin = regexp_extract(base_url, r"(?s)\A.*?://[^/?#]*", 0)
    base_dir = regexp_extract(extract_path(base_url), r"(?s)\A(.*)/", 1)
    return (
        when(link.rlike(r"(?i)\Ahttps?://"), link)
        .when(link.rlike(r"\A(?:#|\z|[A-Za-z][A-Za-z0-9+.-]*:)") | (origin == ""), None)
        .when(link.startswith("//"), concat(substring_index(origin, "//", 1), link))
        .when(link.startswith("/"), concat(origin, _remove_dot_segments(link)))
        .when(link.startswith("?"), concat(origin, extract_path(base_url), link))
        .otherwise(
            concat(origin, _remove_dot_segments(concat(base_dir, lit("/"), link)))
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, r"(?s)\A(.*)/", 1)
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    normalized_path = aggregate(
        split(substr(path, lit(2)), "/"), lit(""), apply_segment
    )
    return when(path.contains("/."), normalized_path).otherwise(path)
