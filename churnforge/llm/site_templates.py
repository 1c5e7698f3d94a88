"""Extract the main text of web pages by removing site boilerplate.

The first pass hashes each page's subtrees and counts how many pages of the same host contain each one. Recurring
subtrees form the host's template, which the second pass removes. Counting cannot detect boilerplate that differs on
every page, such as reader comments, or any on a host with only a page or two. To cover those cases, the remaining
text is filtered by page markup: `nav`, `aside`, `form`, class names like `comments`, `article`, `main` and the title.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.documents import with_struct_fields
from churnforge.llm.html_tree import ARTICLE, CHROME, MAIN, Page, Subtree
from churnforge.llm.urls import url_host
from churnforge.llm.words import list_array, struct_array, text_udf
from churnforge.operators.joins import join_lookup
from churnforge.operators.selection import unique_column_name
from churnforge.runtime.scratch import materialize

_OUTLINE_TYPE = "content bigint, subtrees array<struct<slot: bigint, digest: bigint, in_article: boolean, chars: int>>"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for treating a subtree as part of its host's template. Pages with the same main text count once.

    A subtree must appear on at least `min_pages` pages and on `min_share` of the host's pages, or `min_article_share`
    if it is inside a marked article. Ads and teasers rotate, so `min_rotating_share` is enough in a layout slot
    where at least `rotating_text_share` of the text recurs. Outside the article, appearing on `enough_pages` pages
    overrides the share thresholds, regardless of host size.
    """

    min_pages: int = 3
    min_share: float = 0.5
    min_article_share: float = 0.9
    min_rotating_share: float = 0.01
    rotating_text_share: float = 0.7
    enough_pages: int = 20


def find_templates(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return one `host, digest, sitewide` row per template subtree, detected from the pages' `url` and `html`.

    `sitewide` templates appear on a fixed share of the host's pages, so their number does not grow with host size.
    The others only meet the `enough_pages` threshold, so their number per host is unbounded.
    """
    with_host = pages.select(url_host(F.col("url")).alias("host"), "html").filter(
        "host != ''"
    )
    outlines = with_struct_fields(
        with_host, text_udf(_build_outlines, _OUTLINE_TYPE)("html")
    ).filter("size(subtrees) > 0")
    unique_pages = materialize(
        outlines.groupBy("host", "content").agg(F.min("subtrees").alias("subtrees")),
        "subtrees",
    )

    occurrences = unique_pages.select("host", F.inline("subtrees")).groupBy(
        "host", "slot", "digest"
    )
    subtree_stats = occurrences.agg(
        F.count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        F.bool_or("in_article").alias("in_article"),
    )
    # Non-recurring subtrees are only needed for their slot's total character count.
    recurring_key = F.when(
        F.col("pages") >= rules.min_pages, F.struct("digest", "pages", "in_article")
    )
    grouped = subtree_stats.groupBy("host", "slot", recurring_key.alias("recurring"))
    subtree_stats = materialize(
        grouped.agg(F.sum("chars").alias("chars")), "subtree-counts"
    )
    recurring_share = F.sum(
        F.when(F.col("recurring").isNotNull(), F.col("chars"))
    ) / F.sum("chars")
    slots = subtree_stats.groupBy("host", "slot").agg(
        (recurring_share >= rules.rotating_text_share).alias("rotates")
    )

    recurring = subtree_stats.filter("recurring IS NOT NULL").select(
        "host", "slot", "recurring.*"
    )
    recurring = join_lookup(
        recurring, slots.filter("rotates"), ["host", "slot"], "left"
    )
    recurring = join_lookup(
        recurring,
        unique_pages.groupBy("host").agg(F.count("*").alias("host_pages")),
        ["host"],
    )
    required_share = (
        F.when(F.col("in_article"), rules.min_article_share)
        .when(F.col("rotates"), rules.min_rotating_share)
        .otherwise(rules.min_share)
    )
    is_sitewide = F.col("pages") >= required_share * F.col("host_pages")
    templates = recurring.filter(
        is_sitewide | (~F.col("in_article") & (F.col("pages") >= rules.enough_pages))
    )
    return materialize(
        templates.groupBy("host", "digest").agg(
            F.bool_or(is_sitewide).alias("sitewide")
        ),
        "templates",
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame, use_markup: bool = True
) -> DataFrame:
    """Add each page's main `text` and `n_template_chars`, the number of characters removed by its host's templates.

    The text contains the remaining blocks in page order, one per line, with character references decoded and
    whitespace collapsed to single spaces. A `br` ends a block. Templates never remove the majority of a marked
    article, no matter how many near-duplicates the host has. If no article is marked, non-sitewide templates never
    remove the majority of the remaining text, since they may be a story shared by several pages. If `use_markup` is
    false, only templates are used.

    Null or empty HTML produces empty text, and malformed HTML is parsed on a best-effort basis. A page with a null
    URL or no host has no templates. Duplicate rows get the same text. Empty input produces empty output.
    """
    host_col, page_col, sitewide_col, local_col = (
        unique_column_name(name, pages)
        for name in ("host", "page", "templates", "local")
    )
    host_templates = (
        templates.filter("sitewide")
        .groupBy("host")
        .agg(F.collect_list("digest"))
        .toDF(host_col, sitewide_col)
    )
    joined = pages.withColumns(
        {host_col: url_host(F.col("url")), page_col: F.xxhash64("html")}
    )
    joined = join_lookup(
        joined,
        _local_templates(pages, templates).toDF(host_col, page_col, local_col),
        [host_col, page_col],
        "left",
    )
    joined = join_lookup(joined, host_templates, [host_col], "left")
    extract_udf = text_udf(
        partial(_extract_texts, use_markup), "text string, n_template_chars bigint"
    )
    return with_struct_fields(
        joined, extract_udf("html", sitewide_col, local_col)
    ).drop(host_col, page_col, sitewide_col, local_col)


def _local_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return `host, page, digests`: the non-sitewide templates in each page, keyed by a hash of its HTML.

    Joining on individual digests bounds each list by the size of its page. Only hosts with such templates are parsed.
    """
    local = templates.filter("NOT sitewide").select("host", "digest")
    with_host = pages.select(url_host(F.col("url")).alias("host"), "html")
    with_host = join_lookup(
        with_host, local.select("host").distinct(), ["host"], "semi"
    )
    digests = text_udf(_subtree_digests, "array<bigint>")("html").alias("digests")
    page_digests = materialize(
        with_host.select("host", F.xxhash64("html").alias("page"), digests),
        "page-digests",
    )
    subtrees = page_digests.select("host", "page", F.explode("digests").alias("digest"))
    matched = join_lookup(subtrees, local, ["host", "digest"], "semi")
    return matched.groupBy("host", "page").agg(F.collect_set("digest").alias("digests"))


def _subtree_blocks(subtrees: list[Subtree]) -> set[int]:
    blocks, max_stop = set(), 0
    for start, stop in sorted((subtree.first, subtree.stop) for subtree in subtrees):
        blocks.update(range(max(start, max_stop), stop))
        max_stop = max(max_stop, stop)
    return blocks


def _count_block_chars(page: Page, blocks: set[int]) -> int:
    return sum(len(page.blocks[block]) for block in blocks)


def _classify_blocks_by_markup(page: Page) -> tuple[set[int], set[int]]:
    """Return the article blocks, if any, and the boilerplate blocks, according to the page's markup."""
    titles = [tree for tree in page.subtrees if tree.tag == "h1"]
    content_markers = titles + [tree for tree in page.subtrees if tree.role == MAIN]

    def is_layout_wrapper(tree: Subtree) -> bool:
        """Return whether the subtree only wraps the page, as a form or a `div` named after its sidebar may."""
        is_large_container = (
            tree.tag in ("div", "form") and 2 * page.chars(tree) > page.ends[-1]
        )
        return is_large_container and any(
            tree.first <= marker.first < tree.stop for marker in content_markers
        )

    boilerplate = _subtree_blocks(
        [
            tree
            for tree in page.subtrees
            if tree.role == CHROME and not is_layout_wrapper(tree)
        ]
    )
    for role in (ARTICLE, MAIN):
        role_blocks = _subtree_blocks(
            [tree for tree in page.subtrees if tree.role == role]
        )
        if article := role_blocks - boilerplate:
            # The title may be in the article's own header, just above the body text.
            leading_titles = (
                _subtree_blocks(titles) & role_blocks & set(range(min(article) + 1))
            )
            return article | set(sorted(leading_titles)[-1:]), boilerplate
    return set(), boilerplate


def _infer_article_blocks(page: Page, remaining: set[int]) -> set[int]:
    """Infer the article from the remaining blocks of a page without article markup.

    Link-only blocks are treated as menus. If an ancestor of the title contains most of the other text, the article
    consists of that element plus any other blocks in the same layout slots.
    """
    titles = (
        _subtree_blocks([tree for tree in page.subtrees if tree.tag == "h1"])
        & remaining
    )
    prose = {block for block in remaining if not page.links[block]} | titles
    char_offsets = list(
        accumulate(
            (len(text) * (block in prose) for block, text in enumerate(page.blocks)),
            initial=0,
        )
    )
    title = min(titles, default=-1)
    # Subtrees are listed in post-order, so the innermost comes first.
    for container in page.subtrees:
        if (
            container.first <= title < container.stop - 1
            and 2 * (char_offsets[container.stop] - char_offsets[container.first])
            > char_offsets[-1]
        ):
            slots = {
                tree.slot
                for tree in page.subtrees
                if container.first <= tree.first and tree.stop <= container.stop
            }
            return prose & _subtree_blocks(
                [tree for tree in page.subtrees if tree.slot in slots]
            )
    return prose


def _build_outlines(documents: list[bytes]) -> pa.Array:
    """Return each page's distinct subtrees and `content`, a hash of its main text used to deduplicate pages."""
    content_hashes, subtree_counts, rows = [], [], []
    for html in documents:
        page = Page(html.decode(errors="replace"))
        article, boilerplate = _classify_blocks_by_markup(page)
        main_blocks = sorted(article or set(range(len(page.blocks))) - boilerplate)
        content_hashes.append(
            xxhash.xxh3_64_intdigest(
                "\n".join(page.blocks[block] for block in main_blocks).encode()
            )
        )
        unique_subtrees = {tree.digest: tree for tree in page.subtrees}.values()
        subtree_counts.append(len(unique_subtrees))
        rows += [
            (tree.slot, tree.digest, tree.first in article, page.chars(tree))
            for tree in unique_subtrees
        ]
    slot, digest, in_article, chars = (
        np.array(rows, np.uint64).reshape(-1, 4).view(np.int64).T
    )
    subtrees = struct_array(
        slot=slot,
        digest=digest,
        in_article=in_article > 0,
        chars=chars.astype(np.int32),
    )
    return struct_array(
        content=np.array(content_hashes, np.uint64).view(np.int64),
        subtrees=list_array(subtree_counts, subtrees),
    )


def _subtree_digests(documents: list[bytes]) -> pa.Array:
    page_digests = [
        {tree.digest for tree in Page(html.decode(errors="replace")).subtrees}
        for html in documents
    ]
    values = np.array(
        [digest for digests in page_digests for digest in digests], np.uint64
    ).view(np.int64)
    return list_array([len(digests) for digests in page_digests], values)


def _match_template_blocks(page: Page, templates: pa.ListScalar) -> set[int]:
    digests = (
        set(templates.values.to_numpy().view(np.uint64).tolist())
        if templates.is_valid
        else set()
    )
    return _subtree_blocks([tree for tree in page.subtrees if tree.digest in digests])


def _extract_texts(
    use_markup: bool, documents: list[bytes], sitewide: pa.Array, local: pa.Array
) -> pa.Array:
    texts, template_sizes = [], []
    for html, sitewide_digests, local_digests in zip(documents, sitewide, local):
        page = Page(html.decode(errors="replace"))
        template_blocks = _match_template_blocks(page, sitewide_digests)
        candidates, article = set(range(len(page.blocks))), set()
        if use_markup:
            article, boilerplate = _classify_blocks_by_markup(page)
            if 2 * _count_block_chars(
                page, template_blocks & article
            ) > _count_block_chars(page, article):
                template_blocks -= article
            candidates = article or _infer_article_blocks(
                page, candidates - boilerplate - template_blocks
            )
        local_blocks = _match_template_blocks(page, local_digests) - article
        remaining = candidates - template_blocks
        template_blocks |= (
            local_blocks - remaining
            if 2 * _count_block_chars(page, local_blocks & remaining)
            > _count_block_chars(page, remaining)
            else local_blocks
        )
        texts.append(
            "\n".join(
                page.blocks[block] for block in sorted(candidates - template_blocks)
            )
        )
        template_sizes.append(_count_block_chars(page, template_blocks))
    return struct_array(
        text=pa.array(texts, pa.string()), n_template_chars=np.array(template_sizes)
    )
