"""Extract the main text of web pages by removing site boilerplate.

Based on Gibson, Punera and Tomkins, "The volume and evolution of web page templates" (2005). Each
page is parsed once into blocks with subtree hashes. Spark counts the hashes per host and removes
subtrees that appear on many of a host's pages, or on most of its pages with the same layout,
regardless of their markup. Menus and adverts that vary between pages cannot be detected by
frequency, so elements marked up as such are dropped during parsing.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    size,
    struct,
    when,
)

from giftledger.llm.batches import ColumnBatch, map_batches
from giftledger.llm.markup import extract_text_blocks
from giftledger.llm.storage import materialize
from giftledger.operators.skew import skewed_join

HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"

# Sentinel layout for host-level aggregates across all layouts.
ALL_LAYOUTS = -1

_PARSED_SCHEMA = (
    "page_id long, url string, host string, layout long, has_article boolean,"
    " blocks array<struct<text: string, subtree: long>>"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for treating a subtree as part of its host's template.

    A subtree must meet the page count and fraction thresholds at either the host or layout level.

    Attributes:
        min_pages: Minimum number of distinct pages on the host. Duplicate pages count once.
        min_share: Minimum fraction of the host's pages, allowing for sites with several layouts.
        min_share_in_article: Replaces ``min_share`` inside article markup, where repeated content
            is more likely to be a quotation.
        min_share_in_layout: Minimum fraction of the host's pages with the same layout and declared
            language, however small a part of the host they are.
        min_pages_in_layout: Minimum number of pages within that layout, since a few revisions of
            one story can form a layout of their own.
    """

    min_pages: int = 5
    min_share: float = 0.25
    min_share_in_article: float = 0.6
    min_share_in_layout: float = 0.6
    min_pages_in_layout: int = 20


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page into its ``host``, ``layout``, text ``blocks`` and ``has_article`` flag."""

    def parse_batch(batch: pa.RecordBatch) -> ColumnBatch:
        parsed = (extract_text_blocks(html or "") for html in batch["html"].to_pylist())
        has_article, blocks, layout = zip(*parsed)
        passthrough_cols = {name: batch[name] for name in ("page_id", "url", "host")}
        return passthrough_cols | {
            "has_article": has_article,
            "blocks": blocks,
            "layout": layout,
        }

    host = nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit(""))
    input_df = pages_df.select(
        col("page_id").cast("long"), "url", host.alias("host"), "html"
    )
    return map_batches(input_df, parse_batch, _PARSED_SCHEMA)


def learn_templates(
    parsed_df: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Find the template subtrees of each host and layout.

    Returns one row per host and layout with a template, where ``shares`` maps each frequent subtree
    to the fraction of pages containing it. Host-level rows use the layout ``ALL_LAYOUTS``. Whatever
    the host's size, the map size is bounded by the mean blocks per page divided by the minimum share.
    """
    distinct_pages_df = (
        parsed_df.filter("host IS NOT NULL")
        .select("host", "layout", array_distinct("blocks.subtree").alias("subtrees"))
        .filter("size(subtrees) > 0")
        .groupBy("host", "subtrees")
        .agg(F.min("layout").alias("layout"))
        .withColumn("layout", explode(array("layout", lit(ALL_LAYOUTS))))
    )
    group_keys = ["host", "layout"]
    is_host_level = col("layout") == ALL_LAYOUTS
    min_pages = when(is_host_level, thresholds.min_pages).otherwise(
        thresholds.min_pages_in_layout
    )
    min_share = when(
        is_host_level, min(thresholds.min_share, thresholds.min_share_in_article)
    )
    page_counts_df = distinct_pages_df.groupBy(*group_keys).agg(
        count("*").alias("all_pages")
    )
    return (
        distinct_pages_df.select(*group_keys, explode("subtrees").alias("subtree"))
        .groupBy(*group_keys, "subtree")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
        .join(page_counts_df, group_keys)
        .withColumn("share", col("pages") / col("all_pages"))
        .filter(col("share") >= min_share.otherwise(thresholds.min_share_in_layout))
        .groupBy(*group_keys)
        .agg(map_from_entries(collect_list(struct("subtree", "share"))).alias("shares"))
    )


def extract_main_text(
    pages_df: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``), one block per line.

    Null or empty HTML yields empty text, and a page without a host has no template. An article
    whose blocks all match the template is treated as popular content and retained. Each input row
    yields one output row, including duplicates and rows with a null id. Other columns are ignored.
    If a page is truncated inside a tag or comment, that fragment is dropped, as in a browser.

    Returns:
        ``page_id``, ``url``, ``text`` and ``template_blocks`` (the number of blocks removed).
    """
    parsed_df = materialize(parse_pages(pages_df), "page-blocks")
    templates_df = materialize(learn_templates(parsed_df, thresholds), "site-templates")

    share_threshold = when(col("has_article"), thresholds.min_share_in_article)
    share_threshold = share_threshold.otherwise(thresholds.min_share)

    def is_content_block(block: Column) -> Column:
        host_share = coalesce(col("shares")[block["subtree"]], lit(-1))
        return (host_share < share_threshold) & col("layout_shares")[
            block["subtree"]
        ].isNull()

    host_templates_df = templates_df.filter(col("layout") == ALL_LAYOUTS).drop("layout")
    layout_templates_df = templates_df.filter(col("layout") != ALL_LAYOUTS)
    layout_templates_df = layout_templates_df.withColumnRenamed(
        "shares", "layout_shares"
    )
    with_shares_df = skewed_join(
        parsed_df, host_templates_df, ["host"], "page_id", "left"
    )
    content_blocks = when(
        expr("has_article AND size(own) = 0"), col("blocks")
    ).otherwise(col("own"))
    return (
        skewed_join(
            with_shares_df, layout_templates_df, ["host", "layout"], "page_id", "left"
        )
        .withColumn("own", F.filter("blocks", is_content_block))
        .select(
            "page_id",
            "url",
            array_join(content_blocks["text"], "\n").alias("text"),
            (size("blocks") - size(content_blocks)).alias("template_blocks"),
        )
    )
