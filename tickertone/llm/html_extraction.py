"""Main content extraction for web pages, using wrapper induction over pages from the same host."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.llm import wrappers
from tickertone.llm.batches import as_strings, blocks
from tickertone.llm.page_tree import HINTED, Block, Page, parse_page
from tickertone.llm.urls import extract_host
from tickertone.operators.skew import join_skewed
from tickertone.schemas import require_columns
from tickertone.sources.workspace import RollingCheckpoint, materialize, staged

_PARSED_PAGE_SCHEMA = """shape string, shape_hash bigint, content_hash bigint, text string, node_nos array<int>,
    link_chars array<int>, sightings array<struct<
        node_no: int, text_hash: bigint, pages: int, comment_pages: int, chars: int, link_chars: int>>"""
_LANES = 4096


def extract_main_texts(
    pages: DataFrame, cohort_pages: int = 64, cohort_chars: int = 8 << 20
) -> DataFrame:
    """Extract the article from each page (``page_id``, ``url``, ``html``), returning ``page_id``, ``url``, ``text``.

    Each page is parsed once, in the task that reads it, and materialized to shared storage. ``align_shapes`` assigns
    each node a slot, and the texts in each slot are counted across all pages of the host. Constant text is treated as
    template. Menus and adverts also vary, so varying slots are dropped too if they are link lists, comment lists or
    outside the article element. Elements marked as boilerplate by their tag or role are also dropped, as are those
    hinted to be boilerplate by a full class name or id, unless the slot statistics identify them as the article or
    one of its sections. Without an ``article`` element, the article includes all of its ``main`` element and its
    sibling sections; ties between other containers go to the first. Blocks are joined with a single newline.

    A task processes batches of at most ``cohort_pages`` pages and ``cohort_chars`` UTF-8 bytes, or a single oversized
    page. Results do not depend on these limits or on partitioning.

    Pages are never truncated, regardless of length, depth or width. Null HTML and pages without an article produce
    empty text. Pages without a host are grouped as one host. A host with fewer than three distinct pages has no
    constant text and relies on the other rules. Duplicate rows each produce an output row but do not count towards
    template detection. Extra columns are dropped, and empty input produces empty output.
    """
    require_columns(pages, ["page_id", "url", "html"], "pages")
    pages = pages.selectExpr(
        "page_id", "CAST(url AS string)", "CAST(html AS string)"
    ).select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        F.xxhash64(extract_host("url")).alias("host"),
        "html",
    )

    def map_pages(
        df: DataFrame,
        keep_cols: list[str],
        input_cols: list[str],
        func: Callable,
        result_ddl: str,
    ) -> DataFrame:
        schema = StructType(
            [*df.select(keep_cols).schema, *StructType.fromDDL(result_ddl)]
        )
        arrow_schema = to_arrow_schema(schema)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(
                batches, input_cols[0], cohort_pages, cohort_chars
            ):
                results = map(func, *(as_strings(batch[name]) for name in input_cols))
                yield _to_record_batch(
                    [*(batch[name].to_pylist() for name in keep_cols), *zip(*results)],
                    arrow_schema,
                )

        return df.select(*keep_cols, *input_cols).mapInArrow(process_batches, schema)

    parsed = materialize(
        map_pages(
            pages,
            ["page_id", "url", "host"],
            ["html"],
            _parse_page,
            _PARSED_PAGE_SCHEMA,
        ),
        "parsed-pages",
    )
    with RollingCheckpoint() as checkpoint:
        shapes = align_shapes(parsed, checkpoint.pass_on)
        with staged(_aggregate_slot_totals(parsed, shapes)) as totals:
            slot_stats = materialize(
                _group_stats_by_shape(shapes, totals), "slot-facts"
            )
    enriched = parsed.join(slot_stats, ["host", "shape_hash"], "left").withColumn(
        "details",
        F.to_json(
            F.struct("node_nos", "link_chars", "facts"), {"ignoreNullFields": "true"}
        ),
    )
    return map_pages(
        enriched,
        ["page_id", "url"],
        ["text", "shape", "details"],
        _extract_article,
        "text string",
    )


def align_shapes(
    parsed: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign ``slots`` to each distinct shape per host, given ``host``, ``shape``, ``shape_hash``, ``content_hash``.

    Each shape is aligned to a reference shape, the most typical one of its host. Shapes that differ from it in the
    same main part share a layout, and are aligned again to the most typical shape of that layout. A task therefore
    holds only two trees at a time, and a host's shapes can be distributed across any number of tasks. ``checkpoint``
    persists the result of each step.
    """
    shapes = checkpoint(_profile_shapes(parsed)).selectExpr(
        "*", "0L AS layout", "CAST(NULL AS array<bigint>) AS slots"
    )
    host_aligned = checkpoint(_match_to_reference_shapes(shapes))
    return checkpoint(
        _match_to_reference_shapes(host_aligned).select("host", "shape_hash", "slots")
    )


def _parse_page(html: str) -> tuple:
    page = wrappers.drop_marked_blocks(parse_page(html))
    shape = wrappers.serialize_shape(page.root)
    text = "\n".join(block.text for block in page.blocks)
    # Exclude hinted boilerplate from the content hash, since duplicate pages may have different adverts.
    content = "\n".join(
        block.text for block in wrappers.drop_marked_blocks(page, HINTED).blocks
    )
    node_indices = {node: node_idx for node_idx, node in enumerate(page.root.walk())}
    block_metadata = [node_indices[block.node] for block in page.blocks], [
        block.link_chars for block in page.blocks
    ]
    return (
        shape,
        wrappers.text_hash(shape),
        wrappers.text_hash(content),
        text,
        *block_metadata,
        wrappers.extract_text_occurrences(page),
    )


def _extract_article(text: str, shape: str, details: str) -> tuple[str]:
    root = wrappers.parse_shape(shape)
    metadata = json.loads(details)
    nodes = list(root.walk())
    stats_by_node = defaultdict(wrappers.SlotStats)
    for slot in metadata.get("facts", ()):
        node = nodes[slot.pop("node_no")]
        constant_hashes = set(slot.pop("constant", ()))
        stats_by_node[node] = wrappers.SlotStats(**slot, constant=constant_hashes)
    block_nodes = (nodes[node_idx] for node_idx in metadata["node_nos"])
    page = Page(
        root, list(map(Block, block_nodes, text.split("\n"), metadata["link_chars"]))
    )
    return ("\n".join(wrappers.extract_article_blocks(page, stats_by_node)),)


def _profile_shapes(parsed: DataFrame) -> DataFrame:
    """Return each distinct shape with its ``typicality`` score and the node names that occur on no other page.

    Those unique names are ignored during alignment. A name raises the score in proportion to how far its frequency
    is above half of the host's pages, and lowers it in proportion to how far it is below.
    """
    shape_keys = ["host", "shape_hash"]
    page_counts = parsed.groupBy(*shape_keys).agg(
        F.count_distinct("content_hash").alias("pages")
    )
    shapes = (
        parsed.select(*shape_keys, "shape").distinct().join(page_counts, shape_keys)
    )
    names = F.array_distinct(
        F.transform(F.from_json("shape", "array<array<string>>"), lambda node: node[1])
    )
    shape_names = shapes.select(*shape_keys, "pages", F.explode(names).alias("name"))
    name_counts = shape_names.groupBy("host", "name").agg(F.sum("pages").alias("users"))
    # Every page's root has the empty name, so max(users) equals the host's page count.
    profiles = (
        join_skewed(shape_names, name_counts, ["host", "name"])
        .groupBy(*shape_keys)
        .agg(
            (2 * F.sum("users") - F.count("*") * F.max("users")).alias("typicality"),
            F.collect_list(F.when(F.col("users") == 1, F.col("name"))).alias(
                "own_names"
            ),
        )
    )
    return shapes.join(profiles, shape_keys)


def _match_to_reference_shapes(shapes: DataFrame) -> DataFrame:
    """Align each shape to the most typical shape of its layout, and update its ``slots`` and ``layout``."""

    @F.arrow_udf("slots array<bigint>, layout bigint")
    def align(trees: pa.Array, reference_trees: pa.Array) -> pa.Array:
        results = []
        for pair in zip(trees, reference_trees):
            current, reference = (scalar.as_py() for scalar in pair)
            roots = [
                wrappers.parse_shape(record["shape"], set(record["own_names"]))
                for record in (current, reference)
            ]
            results.append(wrappers.align_tree(*roots, reference["slots"]))
        return pa.array(
            results, pa.struct({"slots": pa.list_(pa.int64()), "layout": pa.int64()})
        )

    layout_keys = ["host", "layout"]
    tree = F.struct("shape", "own_names", "slots")
    references = shapes.groupBy(*layout_keys).agg(
        F.max_by(tree, F.struct("typicality", "pages", "shape_hash")).alias("guide")
    )
    # Salt the join to avoid skew on large hosts, replicating each reference to every salt bucket its layout uses.
    salted_shapes = shapes.withColumn("lane", F.pmod("shape_hash", _LANES))
    salted_references = (
        salted_shapes.select(*layout_keys, "lane")
        .distinct()
        .join(references, layout_keys)
    )
    aligned = salted_shapes.join(salted_references, [*layout_keys, "lane"]).withColumn(
        "alignment", align(tree, "guide")
    )
    return aligned.select(*shapes.drop("slots", "layout").columns, "alignment.*")


def _aggregate_slot_totals(parsed: DataFrame, shapes: DataFrame) -> DataFrame:
    """Aggregate sizes and constant texts by host and slot, for slots that contain text. Duplicate pages count once."""

    def with_slot(occurrence: Column) -> Column:
        return occurrence.withField("slot", F.get("slots", occurrence["node_no"]))

    occurrences = (
        parsed.groupBy("host", "content_hash")
        .agg(F.min(F.struct("shape_hash", "sightings")).alias("witness"))
        .select("host", "witness.*")
        .join(shapes, ["host", "shape_hash"])
        .select("host", F.inline(F.transform("sightings", with_slot)))
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("pages", "comment_pages", "chars", "link_chars")
    ]
    sizes = occurrences.groupBy("host", "slot").agg(*sum_exprs)
    constant_texts = (
        occurrences.groupBy("host", "slot", "text_hash")
        .agg(
            F.count("*").alias("witnesses"),
            F.expr("sum(chars - link_chars)").alias("plain_chars"),
        )
        .where(F.col("witnesses") >= wrappers.MIN_SUPPORT)
        .join(sizes, ["host", "slot"])
        .where(F.col("witnesses") >= wrappers.CONSTANT_SHARE * F.col("pages"))
        .groupBy("host", "slot")
        .agg(
            F.collect_list("text_hash").alias("constant"),
            F.sum("plain_chars").alias("constant_chars"),
        )
    )
    varying_chars = F.expr("chars - link_chars - coalesce(constant_chars, 0)")
    return sizes.join(constant_texts, ["host", "slot"], "left").withColumn(
        "varying_chars", varying_chars
    )


def _group_stats_by_shape(shapes: DataFrame, totals: DataFrame) -> DataFrame:
    nodes = shapes.select(
        "host", "shape_hash", F.posexplode("slots").alias("node_no", "slot")
    )
    return (
        nodes.join(totals, ["host", "slot"])
        .groupBy("host", "shape_hash")
        .agg(
            F.collect_list(F.struct("node_no", *wrappers.SlotStats._fields)).alias(
                "facts"
            )
        )
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], text: str, max_rows: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            remaining = batch.slice(start, max_rows)
            for block in blocks(remaining[text], max_bytes):
                yield remaining.slice(0, len(block))
                remaining = remaining.slice(len(block))


def _to_record_batch(columns: Iterable[Iterable], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, dtype) for values, dtype in zip(columns, schema.types)],
        schema=schema,
    )
