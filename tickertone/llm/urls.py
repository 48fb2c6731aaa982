"""Column expressions for parsing URLs and extracting canonical links and redirects from pages."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.schemas import require_columns

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Comments and scripts are matched outside the capture group so that tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_PATTERN = r"""(?is)^link.*\srel\s*=\s*(?:["'][^"']*\b)?canonical\b"""
_REFRESH_PATTERN = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]*)"""

# URL parts that redirects and canonical links usually strip: host prefixes, index files and tracking parameters.
_HOST_STRIP_PATTERN = r"^(?:.*@)?(?:(?:www|m)\.(?=[^.]+\.[^.]))?|\.?(?::80|:443)?$"
_PATH_STRIP_PATTERN = r"/(?:index\.(?:html?|php))?\z"
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|fbclid|gclid)=|^$"


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return ascii_lower(_extract_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path without the query or fragment; empty if the URL is null or has no ``://``."""
    return _extract_part(url, 2)


def extract_address(url: Column | str) -> Column:
    """Normalise a URL to host, path and query, dropping scheme, userinfo, default port and fragment. Null if hostless."""
    host = F.nullif(
        F.regexp_replace(extract_host(url), r"^.*@|:(80|443)$", ""), F.lit("")
    )
    return F.concat(
        host,
        F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/")),
        _extract_part(url, 3),
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return ``source`` and absolute ``target`` for each canonical link and meta refresh in pages (``url``, ``html``)."""
    require_columns(pages, ["url", "html"], "pages")
    tag = F.col("tag")
    link = F.when(
        tag.rlike(_CANONICAL_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
    )
    link = link.when(
        tag.rlike(_REFRESH_PATTERN), F.regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1)
    )
    return (
        pages.select(
            "url",
            F.explode(F.regexp_extract_all("html", F.lit(_HEAD_TAGS_PATTERN))).alias(
                "tag"
            ),
        )
        .select("url", F.replace(link, F.lit("&amp;"), F.lit("&")).alias("link"))
        .filter((F.col("link") != "") & ~F.col("link").startswith("#"))
        .select(
            F.col("url").alias("source"),
            _resolve_url(F.col("url"), F.col("link")).alias("target"),
        )
        .withColumn("target", _remove_dot_segments(F.col("target")))
    )


def infer_canonical_links(pages: DataFrame) -> DataFrame:
    """Return links (``source``, ``target``) from each non-canonical page ``url`` to its conventional canonical form.

    Canonicalisation strips ``www.`` or ``m.``, userinfo, the default port and a trailing dot from the host, a trailing
    slash or index file from the path, and tracking parameters from the query. Links never point to another site.
    """
    require_columns(pages, ["url"], "pages")
    parameters = F.filter(
        F.split(F.substr(_extract_part("url", 3), F.lit(2)), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.when(
        F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))
    ).otherwise("")
    host = F.regexp_replace(extract_host("url"), _HOST_STRIP_PATTERN, "")
    path = F.regexp_replace(extract_path("url"), _PATH_STRIP_PATTERN, "")
    is_canonical = (
        (host == extract_host("url"))
        & (path == extract_path("url"))
        & (query == _extract_part("url", 3))
    )
    target = F.concat(F.lit("https://"), host, path, query)
    return pages.filter((host != "") & ~is_canonical).select(
        F.col("url").alias("source"), target.alias("target")
    )


def _extract_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _extract_origin(url: Column) -> Column:
    return F.concat(
        F.substring_index(url, "://", 1), F.lit("://"), _extract_part(url, 1)
    )


def _resolve_url(base: Column, link: Column) -> Column:
    base_dir = F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"),
            F.concat(F.substring_index(base, "://", 1), F.lit(":"), link),
        )
        .when(link.startswith("/"), F.concat(_extract_origin(base), link))
        .when(
            link.startswith("?"),
            F.concat(_extract_origin(base), extract_path(base), link),
        )
        .otherwise(F.concat(_extract_origin(base), base_dir, F.lit("/"), link))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_extract(path, r"(?s)^(.*)/", 1)
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", path)
            .otherwise(F.concat(path, F.lit("/"), segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(extract_path(url), r"/\.\.?$", "$0/"), F.lit(2)), "/"
    )
    normalized_url = F.concat(
        _extract_origin(url),
        F.aggregate(segments, F.lit(""), apply_segment),
        _extract_part(url, 3),
    )
    return F.when(extract_path(url).contains("/."), normalized_url).otherwise(url)
