"""Column expressions for parsing, normalizing and resolving URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnforge.llm.documents import lower_ascii

_TRACKING_PARAMETER = r"^(?i)(utm_\w+|fbclid|gclid|msclkid)(=|$)"


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?`, `#` or the end; empty if absent."""
    return lower_ascii(_extract_url_part(url, r"://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?`, `#` or the end; empty if the URL has no `://`."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal; null if it has no host.

    Strips the scheme, default port, fragment and tracking parameters, and replaces an empty path with `/`.
    """
    host = F.nullif(F.regexp_replace(url_host(url), r":(80|443)$", ""), F.lit(""))
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    parameters = F.split(_extract_url_part(url, r"://[^?#]*\?([^#]*)"), "&")
    query = F.array_join(
        F.filter(
            parameters, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
        ),
        "&",
    )
    return F.concat(host, path, F.lit("?"), query)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` to an absolute URL; null if the link is null or empty."""
    origin = _extract_url_part(base, r"^([^?#]*?://[^/?#]*)")
    base_dir = F.when(link.startswith("/"), "").otherwise(
        _extract_url_part(base, r"://[^/?#]*([^?#]*/)")
    )
    segments = F.split(
        F.regexp_replace(
            F.concat(base_dir, _extract_url_part(link, r"^([^?#]*)")), "^/", ""
        ),
        "/",
    )

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, "/[^/]*$", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", path)
            .otherwise(F.concat(path, F.lit("/"), segment))
        )

    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), F.concat(_extract_url_part(base, "^([^:]*:)"), link)
        )
        .when(link.startswith("#"), base)
        .when(
            link.startswith("?"), F.concat(_extract_url_part(base, "^([^?#]*)"), link)
        )
        .when(
            link != "",
            F.concat(
                origin,
                F.aggregate(segments, F.lit(""), resolve_segment),
                _extract_url_part(link, r"([?#].*)"),
            ),
        )
    )
