import random
import re
from urllib.parse import urljoin, urlsplit

import pytest

from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tickertone.llm import queries
from tickertone.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tickertone.llm.urls import extract_declared_links
from tickertone.sources.tables import create_local_dataframe


def run_url_filter(spark, urls, links=(), rules=queries.URL_RULES, **options):
    pages_df = with_conflicting_columns(
        create_local_dataframe(
            spark, enumerate(urls), {"page_id": "bigint", "url": "string"}
        )
    )
    links = create_local_dataframe(
        spark, links, {"source": "string", "target": "string"}
    )
    return sorted(
        apply_url_rules(
            pages_df,
            create_local_dataframe(spark, rules, RULES_SCHEMA),
            links,
            **options,
        ).collect()
    )


def reference_rule_match(url):
    """Return the URL's host, path, longest matching rule and its action, computed in pure Python."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), domain + prefix, action)
        for action, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    urls = [
        *(
            "https://WWW.Example.COM/en/1?x#y",
            "http://a.example.com/en/",
            "http://example.com/EN/",
            "http://com",
        ),
        *(
            "http://notexample.com/en/",
            "x://net/fr/a\nb",
            "http://É.net/es/",
            "http://a.net:81/es/",
            "://?/fr/",
        ),
        *(
            "http://a.org/?u=http://b.net/es/",
            "a.net/es/",
            "",
            None,
            None,
            "http://a.net/es/",
            "http://a.net/es/",
        ),
        "http://" + "a." * 20_000 + "net/fr/" + "b" * 100_000,
    ]
    expected = [
        (
            page_id,
            *reference_rule_match(url)[:3],
            reference_rule_match(url)[3] or "allow",
        )
        for page_id, url in enumerate(urls)
    ]
    assert [row[:5] for row in run_url_filter(spark, urls)] == expected


def test_block_propagation_matches_brute_force(spark):
    rng = random.Random(4)
    hosts = ["a.org"] * 8 + ["a.net", "www.example.com", "m.example.com"]
    urls = [
        f"https://{rng.choice(hosts)}/{rng.choice(['en', 'es'])}/{i}"
        for i in range(300)
    ]
    edges = [rng.sample(range(300), 2) for _ in range(140)]
    components = reference_connected_components(300, edges)
    actions = [reference_rule_match(url)[3] for url in urls]
    blocked = {
        component for component, action in zip(components, actions) if action == "block"
    }
    expected = [
        action or ("block" if component in blocked else "allow")
        for component, action in zip(components, actions)
    ]

    actual = run_url_filter(
        spark, urls[:200], [(urls[source], urls[target]) for source, target in edges]
    )
    assert [row.verdict for row in actual] == expected[:200]
    assert sum(row.inherited_rule is not None for row in actual) > 10


def test_explicit_allow_takes_precedence_and_optionally_covers_aliases(spark):
    allowed_url, unmatched_url, blocked_url = (
        "https://www.example.com/en/1",
        "https://a.org/1#top",
        "http://a.net/es/1",
    )
    links = [
        (allowed_url, "http://A.org:80/1"),
        ("http://a.org/1", blocked_url),
        (None, blocked_url),
        ("nonsense", None),
    ]
    urls = [allowed_url, unmatched_url, blocked_url, None]
    assert [row.verdict for row in run_url_filter(spark, urls, links)] == [
        "allow",
        "block",
        "block",
        "allow",
    ]
    rows_with_aliases_allowed = run_url_filter(
        spark, urls, links, allow_covers_aliases=True
    )
    assert [row.verdict for row in rows_with_aliases_allowed] == [
        "allow",
        "allow",
        "block",
        "allow",
    ]


def test_breaks_ties_with_allow_and_handles_edge_case_rules(spark):
    rules = [
        ("block", "A.org", None),
        ("ALLOW", "a.org", ""),
        ("block", "b.org", None),
        ("block", None, "/"),
    ]
    actual = run_url_filter(
        spark,
        ["http://a.org/x", "http://b.org", "http://c.org/"],
        rules=[*rules, (None, "c.org", "/")],
    )
    assert [(row.rule, row.verdict) for row in actual] == [
        ("a.org", "allow"),
        ("b.org", "block"),
        (None, "allow"),
    ]
    with pytest.raises(Exception, match="unknown action"):
        run_url_filter(spark, ["http://a.org/"], rules=[("deny", "a.org", "/")])
    with pytest.raises(Exception, match="over 127 labels"):
        run_url_filter(
            spark, ["http://a.org/"], rules=[("block", "a." * 127 + "org", "/")]
        )


def test_empty_tables(spark):
    assert run_url_filter(spark, []) == []
    assert run_url_filter(spark, ["http://a.net/es/"], rules=[])[0].verdict == "allow"


def test_declared_link_resolution_matches_urljoin(spark):
    base_url = "https://a.org/x/y/z.html?q=1"
    links = [
        "http://b.org/1?a=1&b=2",
        "//b.org/2",
        "/3",
        "4.html",
        "?q=2",
        "../5",
        "./6/../7/",
        "../../../8",
        "..",
    ]
    templates = [
        '<link rel="canonical" href="{}">',
        "<LINK HREF='{}' REL=canonical />",
        '<meta http-equiv="Refresh" content="0; URL={}">',
    ]
    pages = [
        (base_url, template.format(link.replace("&", "&amp;")))
        for link in links
        for template in templates
    ]
    ignored_html = [
        '<link rel="icon" href="/i">',
        f"<!-- {templates[0]} -->",
        f"<script>{templates[0]}</script>",
        "",
        None,
    ]
    pages += [
        (base_url, html) for html in (*ignored_html, "<link " * 50_000, "<!--" * 50_000)
    ]
    actual = extract_declared_links(
        create_local_dataframe(spark, pages, {"url": "string", "html": "string"})
    ).collect()
    assert sorted(actual) == sorted(
        (base_url, urljoin(base_url, link)) for link in links for _ in templates
    )


def canonical_form(url):
    parts = urlsplit(url)
    labels = parts.hostname.removesuffix(".").split(".")
    host = ".".join(
        labels[1:] if labels[0] in ("www", "m") and len(labels) > 2 else labels
    )
    query = "&".join(
        param
        for param in parts.query.split("&")
        if param and not param.startswith("utm_")
    )
    return f"https://{host}{parts.path.removesuffix('index.html').removesuffix('/')}?{query}".removesuffix(
        "?"
    )


def reference_verdicts(urls, links):
    """Return (host, path, rule, verdict) for each URL, propagating blocks through links and canonical URLs."""
    nodes = [
        *dict.fromkeys(
            [
                *urls,
                *map(canonical_form, urls),
                *(endpoint for link in links for endpoint in link),
            ]
        )
    ]
    edges = [*links, *((url, canonical_form(url)) for url in urls)]
    components = dict(
        zip(
            nodes,
            reference_connected_components(
                len(nodes), [map(nodes.index, edge) for edge in edges]
            ),
        )
    )
    blocked = {
        component
        for node, component in components.items()
        if reference_rule_match(node)[3] == "block"
    }
    propagated_verdicts = [
        "block" if components[url] in blocked else "allow" for url in urls
    ]
    return [
        (*reference_rule_match(url)[:3], reference_rule_match(url)[3] or verdict)
        for url, verdict in zip(urls, propagated_verdicts)
    ]


def test_query_matches_brute_force_with_declared_links_url_variants_and_redirects(
    spark, tmp_path
):
    rng = random.Random(6)
    hosts = [
        "a.net",
        "www.a.net",
        "a.net:443",
        "m.a.net.",
        "a.org",
        "www.a.org",
        "m.org",
        "www.example.com",
    ]
    suffixes = [
        "",
        "/",
        "/index.html",
        "?utm_source=feed",
        "?page=2&utm_medium=mail",
        "?page=2",
    ]
    urls = [
        *{
            f"https://{rng.choice(hosts)}/es/{rng.randrange(25)}{rng.choice(suffixes)}": 0
            for _ in range(260)
        }
    ]
    canonical_links = dict(rng.sample(urls, 2) for _ in range(12))
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(12)]
    rows = [
        (page_id, url, f"<link rel=canonical href='{canonical_links.get(url, '')}'>")
        for page_id, url in enumerate(urls)
    ]
    pages_df = create_local_dataframe(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    create_local_dataframe(
        spark, redirects, {"source": "string", "target": "string"}
    ).write.parquet(f"{tmp_path}/redirects.parquet")

    actual = sorted(queries.url_verdicts(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in actual] == reference_verdicts(
        urls, [*canonical_links.items(), *redirects]
    )
    assert sum(row.inherited_rule is not None for row in actual) > 30


def test_query_classifies_every_sample_page_without_python_udfs(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    urls = [
        url
        for _, url in sorted(
            spark.read.parquet(f"{sample_dir}/pages.parquet").drop("html").collect()
        )
    ]
    assert [row[1:5] for row in sorted(result_df.collect())] == reference_verdicts(
        urls, []
    )
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
