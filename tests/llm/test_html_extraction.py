import html
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, prose, with_conflicting_columns
from tests.llm.plain_wrapper import reference_extract_texts
from tests.llm.sites import (
    LAYOUTS,
    SITES,
    make_page_with_unique_anchors,
    make_site_page,
)
from tickertone.llm import queries
from tickertone.llm.html_extraction import align_shapes, extract_main_texts
from tickertone.llm.page_tree import Node, parse_page
from tickertone.llm.tree_matching import simple_tree_matching
from tickertone.llm.wrappers import serialize_shape
from tickertone.sources.tables import create_local_dataframe
from tickertone.sources.workspace import materialize


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
        )
    )


def test_tree_matching_agrees_with_recursive_definition():
    rng = random.Random(10)

    def make_random_tree(depth):
        node = Node(rng.choice("ab"))
        node.children = [
            make_random_tree(depth - 1)
            for _ in range(rng.randint(0, 4) if depth else 0)
        ]
        return node

    @cache
    def max_matches(left, right):
        if not left or not right:
            return 0
        head_score = (
            1 + max_matches(tuple(left[0].children), tuple(right[0].children))
            if left[0].tag == right[0].tag
            else 0
        )
        return max(
            head_score + max_matches(left[1:], right[1:]),
            max_matches(left[1:], right),
            max_matches(left, right[1:]),
        )

    for left_tree, right_tree in (
        (make_random_tree(3), make_random_tree(3)) for _ in range(200)
    ):
        matching = simple_tree_matching(left_tree, right_tree)
        assert len(matching) == max_matches((left_tree,), (right_tree,))
        for left_node, right_node in matching.items():
            positions = [
                right_node.children.index(matching[child])
                for child in left_node.children
                if child in matching
            ]
            assert left_node.tag == right_node.tag and positions == sorted(
                set(positions)
            )


def test_thousands_of_similar_siblings_are_fully_matched():
    siblings = "<div><p>a</p></div><div><ul>b</ul></div>" * 1000
    left, right = (
        parse_page(source).root
        for source in (f"<div>x</div>{siblings}", f"{siblings}<div><h2>y</h2></div>")
    )
    assert len(simple_tree_matching(left, right)) == 4001


@pytest.fixture(scope="module")
def extracted(spark):
    """Return the extracted texts of each synthetic site in page ID order, from a single run with one host per site."""
    hosts = {
        name: f"http://{site_index}.example/" for site_index, name in enumerate(SITES)
    }
    rows = [
        (page_id, hosts[name], source)
        for name, site in SITES.items()
        for page_id, (source, _) in enumerate(site)
    ]
    results = sorted(extract_main_texts(pages(spark, rows)).collect())
    return {
        name: [row.text for row in results if row.url == url]
        for name, url in hosts.items()
    }


@pytest.mark.parametrize("name", SITES)
def test_extracts_exact_article_text(extracted, name):
    assert extracted[name] == [article for _, article in SITES[name]]


def test_boilerplate_is_not_detected_from_a_single_page():
    assert (
        "Thanks for reading us."
        in reference_extract_texts([make_site_page("unmarked", 3)[0]])[0]
    )


def test_host_with_distinct_shapes_aligns_without_skew_and_with_few_slots(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shapes = [
        (0, i, i, serialize_shape(parse_page(make_page_with_unique_anchors(i)[0]).root))
        for i in range(1, 801)
    ]
    schema = dict.fromkeys(("host", "shape_hash", "content_hash"), "bigint") | {
        "shape": "string"
    }
    max_partition_sizes = []

    def materialize_and_record_size(df):
        materialized_df = materialize(
            df.withColumn("task", F.spark_partition_id()), "shapes"
        )
        max_partition_sizes.append(
            max(collect_row_counts(materialized_df.select("task")).values())
        )
        return materialized_df.drop("task")

    aligned = align_shapes(
        create_local_dataframe(spark, shapes, schema), materialize_and_record_size
    ).collect()
    assert (
        len(aligned) == len({shape for *_, shape in shapes}) == 800
        and max(max_partition_sizes) < 200
    )
    assert len({slot for row in aligned for slot in row.slots}) < 40


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <li> <td> <h1> <article> <nav> <a,href=x> </a> <svg> <br/> <!-- --> <![ < > &#x; x y".split()
            )
        ),
        max_size=4,
    )
)
def test_arbitrary_markup_yields_one_text_per_page(page_fragments):
    assert len(
        reference_extract_texts(
            "".join(parts).replace(",", " ") for parts in page_fragments
        )
    ) == len(page_fragments)


@pytest.mark.parametrize(
    "options", [{}, {"cohort_pages": 20}, {"cohort_chars": 100_000}]
)
def test_hosts_are_isolated_and_large_host_is_split(spark, options):
    sites = [
        (layout, seed)
        for layout in LAYOUTS
        for seed in range(1, 120 if layout == "unmarked" else 6)
    ]
    rows = [
        (i, f"http://{site}.example/{seed}", *make_site_page(site, seed))
        for i, (site, seed) in enumerate(sites)
    ]
    actual = extract_main_texts(
        pages(spark, [row[:3] for row in rows]), **options
    ).collect()
    assert sorted(actual) == [
        (page_id, url, article) for page_id, url, _, article in rows
    ]


@pytest.mark.parametrize(
    "options", [{}, {"cohort_pages": 2}, {"cohort_pages": 1000}, {"cohort_chars": 1}]
)
def test_infers_rare_template_from_three_pages_on_large_host(spark, options):
    site = [
        make_site_page("marked" if seed % 200 else "unmarked", seed)
        for seed in range(1, 601)
    ]
    rows = [
        (page_id, f"http://large.example/{page_id}", source)
        for page_id, (source, _) in enumerate(site)
    ]
    actual = extract_main_texts(pages(spark, rows), **options).collect()
    assert [row.text for row in sorted(actual)] == [article for _, article in site]


def test_host_spanning_partitions_matches_single_wrapper_reference(spark):
    def make_page_with_comments(seed):
        parts = [(prose(seed + i, 2), prose(-seed - i, 30)) for i in range(3)]
        sections = "".join(
            f'<div class="s"><h2>{heading}</h2><p>{text}</p></div>'
            for heading, text in parts
        )
        comments = "".join(
            f'<div class="k"><span>{heading}</span><p>{text * 4}</p></div>'
            for heading, text in parts
        )
        return f'<div class="x">{sections}</div><div class="y">{comments}</div>'

    sources = [
        make_site_page(layout, seed)[0] for layout in LAYOUTS for seed in range(1, 12)
    ]
    sources += [
        f"<div><h4>Today</h4></div>{make_site_page('title apart', seed)[0]}"
        for seed in range(20, 24)
    ]
    sources += [*map(make_page_with_comments, range(0, 50, 10)), *[sources[12]] * 100]
    rows = [
        (page_id, f"http://mixed.example/{page_id}", source)
        for page_id, source in enumerate(sources)
    ]
    actual = extract_main_texts(
        pages(spark, rows).repartition(7), cohort_pages=3
    ).collect()
    assert [row.text for row in sorted(actual)] == reference_extract_texts(sources)


def test_edge_case_rows(spark):
    long_article = [prose(seed, 20) for seed in range(20_000)]
    rows = [
        (1, None, None, ""),
        (None, "nonsense", "", ""),
        (2, "http://a.example/", "<nav>menu</nav>", ""),
        *[(3, "http://b.example/", "just text", "just text")] * 4,
        (
            4,
            "http://c.example/",
            "<p>" + "<p>".join(long_article),
            "\n".join(long_article),
        ),
        (5, "http://d.example/", "<div>" * 5000 + "deep", "deep"),
    ]
    expected_df = pages(
        spark, [(page_id, url, text) for page_id, url, _, text in rows]
    ).select("page_id", "url", "html")
    assert collect_row_counts(
        extract_main_texts(pages(spark, [row[:3] for row in rows]))
    ) == collect_row_counts(expected_df)
    assert extract_main_texts(pages(spark, [])).count() == 0


def test_query_extracts_article_element_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page.html)[1].replace("<b>", ""),
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.article_texts(spark, sample_dir).collect()) == sorted(
        expected
    )
