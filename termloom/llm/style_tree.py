"""
Main text extraction from web pages using a site style tree (Yi, Liu and Li 2003).

The DOMs of each host are merged so that elements with the same path become one node. The site template has the same
structure and text on every page, while the article varies. A node is therefore important if its presentation has high
entropy across pages and each of its text blocks appears on few of them. The tree is a table of nodes built by
aggregation, so even a very large host is distributed across the cluster.

Extraction starts from a page's *main branch*, the one that contributes most of the site's unique text. Nearby
branches are kept if they have comparable importance, and template blocks are removed even inside the article.

Markup serves as a prior, because entropy is uninformative for a single-page site and cannot distinguish an article
from its comments. Site statistics override it in both directions: a declared article that never changes is dropped,
and declared boilerplate that contains the site's content is kept. Comments need no markup, since they are detected as
runs of similar siblings.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.batches import map_slices, rows_to_columns, to_python
from termloom.llm.html_blocks import (
    CONTENT,
    FURNITURE,
    LIST_AND_TABLE_TAGS,
    SUSPECT,
    Block,
    Element,
    parse_page,
)
from termloom.llm.url_filter import url_host
from termloom.plans.joins import lookup_join
from termloom.plans.sized import Sized, checkpoint, repartition_small_input

# A branch is kept if its weighted importance is at least this fraction of the main branch's importance.
THRESHOLD = 0.5
# Weight of presentation in a node's importance; content gets the remainder.
PRESENTATION_SHARE = 0.2
# A template block appears on at least this fraction of the pages containing its family, smoothed with a pseudocount.
TEMPLATE_SHARE, PRIOR_PAGES = 0.8, 2
# Minimum number of pages needed to override markup that labels a node as boilerplate.
EVIDENCE_PAGES = 5

# Importance weights for boilerplate, suspected boilerplate, and blocks adjacent to the article.
FURNITURE_WEIGHT = 0.4
SUSPECT_WEIGHT = 2 / 3
FRINGE_WEIGHT = 2 / 3
# Main branch scoring: the exponent on the prior, and the multiplier for text in <article> or <main>.
PRIOR_POWER, DECLARED_ODDS = 3, 4
# A node flagged on over this fraction of its pages is penalized on all, so threads elsewhere identify a lone comment.
DOUBTED_SHARE = 1 / 3
# Maximum length of a comment signature (author name or date).
SIGNATURE_CHARACTERS = 40

_OUTLINE_SCHEMA = (
    "site long, main_hash long, branches array<struct<node: long, family: long, kind: long, style: long, "
    "landmark: string, first: int, end: int, characters: long, unlinked: long, prose: long, doubts: int, "
    "suspicions: int>>, blocks array<struct<branch: int, hash: long, is_repeat: boolean, heading: int, text: string>>"
)


def main_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = repartition_small_input(spark.read.parquet(f"{table_dir}/pages.parquet"))
    return extract_main_text(pages)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``[page_id, url, text, n_chars]`` for each row of `pages`.

    The text has one line per retained block, with character references decoded and whitespace collapsed; ``<br>`` also
    ends a block. It is empty for null HTML and for pages that are entirely boilerplate or template. Ties for the main
    branch are broken by document order. Pages are deduplicated by main text when building the site's tree, so
    duplicates do not make an article look like template. A page whose URL is null or has no host is treated as its own
    site. Null and duplicate ids pass through. Pages are never truncated. Other columns are ignored regardless of name,
    and empty input returns no rows.
    """
    outlines = outline_pages(pages)
    summaries = checkpoint(summarize_outlines(outlines)).frame
    with_stats = lookup_join(
        outlines,
        _collect_layout_stats(summaries, build_site_style_tree(summaries)),
        "layout",
        load="pages",
    )

    def extract_batch(batch: pa.RecordBatch) -> list[list]:
        page_rows = zip(
            *(to_python(batch[name]) for name in ("branches", "verdicts", "blocks"))
        )
        return [[_Page(*page).main_text(threshold) for page in page_rows]]

    projected = with_stats.select("page_id", "url", "branches", "verdicts", "blocks")
    texts = map_slices(projected, extract_batch, "text string", keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def outline_pages(pages: DataFrame) -> DataFrame:
    """Return ``[page_id, url]``, the `outline_page` fields, and a ``layout`` hash of each page's nodes."""

    def outline_batch(batch: pa.RecordBatch) -> list[list]:
        host_html_pairs = zip(
            to_python(batch["host"]), to_python(batch["html"].fill_null(""))
        )
        return rows_to_columns(
            [outline_page(host or html, html) for host, html in host_html_pairs], 4
        )

    host_col = url_host(F.make_valid_utf8("url"))
    with_host = pages.select(
        "page_id",
        "url",
        host_col.alias("host"),
        F.make_valid_utf8("html").alias("html"),
    )
    outlines = map_slices(
        with_host, outline_batch, _OUTLINE_SCHEMA, keep=["page_id", "url"]
    )
    return outlines.withColumn("layout", F.xxhash64("branches.node"))


def summarize_outlines(outlines: DataFrame) -> DataFrame:
    """Select the `outline_pages` columns the tree needs, replacing each block's text with its ``characters`` count."""
    block_summaries = F.transform(
        "blocks",
        lambda block: block.withField("characters", F.length(block["text"])).dropFields(
            "text"
        ),
    )
    return outlines.select(
        "site", "main_hash", "layout", "branches", block_summaries.alias("blocks")
    )


def build_site_style_tree(summaries: DataFrame) -> Sized:
    """Aggregate each site's pages into one row per ``node`` that has text, with the columns of `NodeStats`.

    Presentation importance is the entropy of a node's styles, using its page count as the log base. A block that occurs
    on c of a site's n pages has entropy log c / log n, and content importance is 1 minus the character-weighted mean of
    that entropy over the node. Both range from 0 to 1, and equal 1 when there is only one page.
    """
    deduplicated = summaries.groupBy("site", "main_hash").agg(
        F.min(F.struct("branches", "blocks")).alias("page")
    )
    pages = checkpoint(deduplicated.select("site", "page.*")).frame
    page_families = pages.select(
        "site", F.explode(F.array_distinct("branches.family")).alias("family")
    )
    families = checkpoint(
        page_families.groupBy("site", "family").agg(F.count("*").alias("family_pages"))
    )
    # The body element's family hash equals the site hash.
    sites = families.where(F.col("family") == F.col("site")).select(
        "site", F.col("family_pages").alias("site_pages")
    )

    page_count = F.col("seen")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("characters", "prose", "doubts", "suspicions")
    ]
    branches = pages.select("site", F.inline("branches")).where(F.col("characters") > 0)
    styles = branches.groupBy("site", "node", "landmark", "style").agg(
        F.count("*").alias("seen"), *sum_exprs
    )
    nodes = styles.groupBy("site", "node", "landmark").agg(
        F.sum(page_count).alias("pages"),
        F.sum(page_count * F.ln(page_count)).alias("alike"),
        *sum_exprs,
    )
    content = F.round(1 - F.zeroifnull("repeated") / F.col("characters"), 9)
    joined = nodes.join(
        _repeated_content(pages, families, sites).hint("merge"), "node", "left"
    )
    nodes = checkpoint(joined.withColumn("content", content))

    unique_prose = F.col("content") * F.col("prose")
    site_totals = lookup_join(
        nodes.frame.groupBy("site").agg(F.sum(unique_prose).alias("site_news")),
        sites,
        "site",
        load="site_pages",
    )
    share = F.zeroifnull(
        F.try_divide(
            unique_prose / F.col("pages"), F.col("site_news") / F.col("site_pages")
        )
    )
    presentation = 1 - F.zeroifnull(
        F.try_divide("alike", F.col("pages") * F.ln("pages"))
    )
    importance = PRESENTATION_SHARE * presentation + (1 - PRESENTATION_SHARE) * F.col(
        "content"
    )
    # If the article itself is almost entirely repeated, the pages are near-duplicates and its text is not template.
    is_near_duplicate = (F.col("content") < 1 - TEMPLATE_SHARE) & (
        (share > 0.5) | (F.col("landmark") != "")
    )

    def compute_penalty(weight: float, count_column: str) -> Column:
        return F.pow(
            F.lit(weight), F.ceil(F.col(count_column) / F.col("pages") - DOUBTED_SHARE)
        )

    tree = lookup_join(
        nodes.frame, sites.derive(site_totals), "site", load="site_pages"
    ).select(
        "node",
        "pages",
        F.round(presentation, 9).alias("presentation"),
        F.round(importance, 9).alias("importance"),
        F.round(share, 9).alias("share"),
        (
            compute_penalty(FURNITURE_WEIGHT, "doubts")
            * compute_penalty(SUSPECT_WEIGHT, "suspicions")
        ).alias("prior"),
        F.when(~is_near_duplicate, F.col("template")).alias("template"),
    )
    return nodes.derive(tree)


def _repeated_content(pages: DataFrame, families: Sized, sites: Sized) -> DataFrame:
    """Return ``[node, repeated, template]``: the character-weighted sum of block entropies, and template block hashes.

    Blocks are counted per family, so a block still matches when an optional sibling shifts its position.
    """

    def add_branch_keys(block: Column) -> Column:
        branch = F.col("branches")[block["branch"]]
        return block.withField("node", branch["node"]).withField(
            "family", branch["family"]
        )

    page_count = F.col("seen")
    blocks = pages.select("site", F.inline(F.transform("blocks", add_branch_keys)))
    block_counts = (
        blocks.where(~F.col("is_repeat"))
        .groupBy("site", "family", "hash")
        .agg(F.count("*").alias("seen"))
    )
    with_family_pages = lookup_join(
        block_counts.where(page_count > 1),
        families,
        ["site", "family"],
        load="family_pages",
    )
    is_template = (
        page_count >= TEMPLATE_SHARE * (F.col("family_pages") + PRIOR_PAGES)
    ) & (page_count**2 >= F.col("site_pages"))
    repeated_blocks = lookup_join(
        with_family_pages, sites, "site", load="site_pages"
    ).select(
        "family",
        "hash",
        page_count,
        (F.ln(page_count) / F.ln("site_pages")).alias("entropy"),
        is_template.alias("is_template"),
    )
    by_node = lookup_join(
        blocks, checkpoint(repeated_blocks), ["family", "hash"], load="seen"
    ).groupBy("node")
    return by_node.agg(
        F.sum(F.col("characters") * F.col("entropy")).alias("repeated"),
        F.collect_set(F.when(F.col("is_template"), F.col("hash"))).alias("template"),
    )


def _collect_layout_stats(summaries: DataFrame, tree: Sized) -> Sized:
    """Return ``[layout, pages, verdicts]``: each layout's page count and its node statistics in branch order."""
    layouts = summaries.groupBy("layout", F.col("branches.node").alias("nodes")).agg(
        F.count("*").alias("uses")
    )
    layout_nodes = layouts.select(
        "layout", "uses", F.posexplode_outer("nodes").alias("place", "node")
    )
    node_stats = F.struct(
        *(F.zeroifnull(name).alias(name) for name in NodeStats._fields[:-1]), "template"
    ).alias("verdict")
    ordered_stats = F.sort_array(F.collect_list(F.struct("place", node_stats)))[
        "verdict"
    ].alias("verdicts")
    joined = lookup_join(layout_nodes, tree, "node", "left", load="pages")
    return checkpoint(
        joined.groupBy("layout").agg(F.max("uses").alias("pages"), ordered_stats)
    )


class NodeStats(NamedTuple):
    """Site-level statistics for a style tree node.

    :param share: the node's unique prose per page, relative to the total for an average page of the site.
    :param prior: the weight derived from its markup.
    :param template: the hashes of its template blocks.
    """

    pages: int
    presentation: float
    importance: float
    share: float
    prior: float
    template: list[int]


class Branch(NamedTuple):
    """An element whose subtree contains text, spanning the blocks from `first` to `end` (exclusive).

    :param node: a hash of the site and the element's path, identifying its node in the style tree.
    :param family: a hash shared by all elements whose paths have the same tags and names.
    :param kind: a hash shared by siblings in a family; unnamed siblings must also have the same first child tag.
    :param style: a hash of its child tags.
    :param landmark: ``article`` or ``main`` if it is such an element or is nested in one, otherwise empty.
    :param characters: the length of its own blocks. `unlinked` excludes link text, and `prose` also excludes headings.
    :param doubts: the number of boilerplate elements on its path. `suspicions` is 1 if any is suspected boilerplate.
    """

    node: int
    family: int
    kind: int
    style: int
    landmark: str
    first: int
    end: int
    characters: int
    unlinked: int
    prose: int
    doubts: int
    suspicions: int


class Leaf(NamedTuple):
    """A text block and its branch index. `is_repeat` marks text already seen in the same family on this page."""

    branch: int
    hash: int
    is_repeat: bool
    heading: int
    text: str


class _Page:
    """A page outline with the style tree statistics for each branch."""

    def __init__(
        self,
        branches: Sequence[tuple],
        node_stats: Sequence[tuple],
        leaves: Sequence[tuple],
    ):
        self.branches = list(map(Branch._make, branches))
        self.verdicts = list(map(NodeStats._make, node_stats))
        self.leaves = list(map(Leaf._make, leaves))
        template_keys = {
            (idx, block_hash)
            for idx, stats in enumerate(self.verdicts)
            for block_hash in stats.template
        }
        self.is_new = [
            (leaf.branch, leaf.hash) not in template_keys for leaf in self.leaves
        ]

    def main_text(self, threshold: float) -> str:
        main_idx = self._main_branch()
        if main_idx is None:
            return ""
        main_stats = self.verdicts[main_idx]
        headline_idx = self._headline(main_idx)
        span, outer_span = self._extent(main_idx, headline_idx)

        def weighted_importance(leaf_idx: int, branch_idx: int) -> float:
            branch = self.branches[branch_idx]
            stats = self.verdicts[branch_idx]
            importance = (
                stats.importance / main_stats.importance
                if stats.importance < main_stats.importance
                else 1
            )
            if branch_idx == main_idx or leaf_idx == headline_idx:
                return importance
            is_continuation = (
                not self.branches[main_idx].landmark
                and 2 * stats.share >= main_stats.share
            )
            proximity = (
                1
                if leaf_idx in span
                else FRINGE_WEIGHT if leaf_idx in outer_span or is_continuation else 0
            )
            return (
                importance
                * proximity
                * min(stats.prior / main_stats.prior, 1)
                * branch.unlinked
                / branch.characters
            )

        lines, is_next_kept = [], False
        for leaf_idx, leaf in reversed(list(enumerate(self.leaves))):
            # Articles may share a subheading, so a template subheading is eligible if the block after it is kept.
            is_eligible = self.is_new[leaf_idx] or (leaf.heading > 1 and is_next_kept)
            if (
                is_next_kept := is_eligible
                and weighted_importance(leaf_idx, leaf.branch) >= threshold
            ):
                lines.append(leaf.text)
        return "\n".join(reversed(lines))

    def _main_branch(self) -> int | None:
        """Find the branch contributing the most unique text, summed over same-kind siblings and weighted by prior."""
        content_leaves = [
            leaf for leaf, is_new in zip(self.leaves, self.is_new) if is_new
        ]
        paragraph_counts = Counter(
            leaf.branch for leaf in content_leaves if not leaf.heading
        )
        branch_indices = sorted({leaf.branch for leaf in content_leaves})
        share_by_kind = Counter()
        scores = {}
        for idx in branch_indices:
            share_by_kind[self.branches[idx].kind] += self.verdicts[idx].share
        for idx in branch_indices:
            branch = self.branches[idx]
            stats = self.verdicts[idx]
            has_enough_pages = stats.pages >= EVIDENCE_PAGES
            overrides_markup = has_enough_pages and share_by_kind[branch.kind] > 0.5
            if (branch.unlinked or branch.landmark) and (
                stats.prior > FURNITURE_WEIGHT or overrides_markup
            ):
                # A node with a single paragraph on every page may be just the article's lead.
                is_lead = (
                    has_enough_pages
                    and not stats.presentation
                    and paragraph_counts[idx] == 1
                )
                prior = min(stats.prior, SUSPECT_WEIGHT if is_lead else 1)
                odds = prior**PRIOR_POWER * (DECLARED_ODDS if branch.landmark else 1)
                scores[idx] = (
                    odds * share_by_kind[branch.kind],
                    odds,
                    stats.share,
                    stats.importance,
                )
        return max(
            (idx for idx in scores if scores[idx][1]), key=scores.get, default=None
        )

    def _headline(self, main_idx: int) -> int | None:
        """Find the first non-template h1, or else h2, up to the end of the main branch, preferring one in a landmark."""

        def is_candidate(level: int, stats: NodeStats) -> bool:
            overrides_markup = level == 1 and stats.pages >= EVIDENCE_PAGES
            return stats.importance > 0.5 and (
                stats.prior > FURNITURE_WEIGHT or overrides_markup
            )

        headings = [
            (leaf.heading, not self.branches[leaf.branch].landmark, idx)
            for idx, leaf in enumerate(self.leaves[: self.branches[main_idx].end])
            if leaf.heading in (1, 2)
            and self.is_new[idx]
            and is_candidate(leaf.heading, self.verdicts[leaf.branch])
        ]
        return min(headings)[-1] if headings else None

    def _extent(self, main_idx: int, headline_idx: int | None) -> tuple[range, range]:
        """Return the block range from the headline through the main text, and that of its smallest enclosing element.

        Without a headline, the element enclosing the main branch is used. A declared article is used in full.
        """
        main = self.branches[main_idx]
        ancestors = [
            branch
            for branch in self.branches[: main_idx + 1]
            if branch.first <= main.first and main.end <= branch.end
        ]
        ancestors = [branch for branch in ancestors if branch.landmark == main.landmark]
        content_indices = [
            idx
            for idx, leaf in enumerate(self.leaves)
            if self.is_new[idx] and self.branches[leaf.branch].kind == main.kind
        ]
        if main.landmark == "article":
            return range(
                min(ancestors[0].first, content_indices[0]),
                max(ancestors[0].end, content_indices[-1] + 1),
            ), range(0)
        span = range(
            (
                content_indices[0]
                if headline_idx is None
                else min(max(headline_idx, ancestors[0].first), content_indices[0])
            ),
            content_indices[-1] + 1,
        )
        ancestors = ancestors[:-1] or ancestors if headline_idx is None else ancestors
        enclosing = [
            branch
            for branch in ancestors
            if branch.first <= span.start and span.stop <= branch.end
        ] or ancestors
        return span, range(enclosing[-1].first, enclosing[-1].end)


def outline_page(site: str, html: str) -> tuple[int, int, list[Branch], list[Leaf]]:
    """Parse a page into its site hash, candidate main text hash, branches (parents first) and text blocks."""
    elements, blocks = parse_page(html)
    characters, unlinked, prose, ends = ([0] * len(elements) for _ in range(4))
    starts = [len(blocks)] * len(elements)
    for block_idx, (element_idx, text, link_characters, _, heading) in enumerate(
        blocks
    ):
        characters[element_idx] += len(text)
        unlinked[element_idx] += len(text) - link_characters
        prose[element_idx] += 0 if heading else len(text) - link_characters
        starts[element_idx], ends[element_idx] = (
            min(starts[element_idx], block_idx),
            block_idx + 1,
        )
    for element_idx in range(len(elements) - 1, 0, -1):
        parent = elements[element_idx].parent
        starts[parent], ends[parent] = min(starts[parent], starts[element_idx]), max(
            ends[parent], ends[element_idx]
        )

    ranges = list(zip(starts, ends))
    paths = _compute_node_paths(site, elements, ends)
    signals = _compute_boilerplate_signals(elements, blocks, ranges, unlinked)
    branch_indices = {
        element_idx: branch_idx for branch_idx, element_idx in enumerate(paths)
    }
    branches = []
    for element_idx, path in paths.items():
        style, (landmark, *boilerplate_counts) = (
            _hash(" ".join(elements[element_idx].style)),
            signals[element_idx],
        )
        char_counts = characters[element_idx], unlinked[element_idx], prose[element_idx]
        branches.append(
            Branch(
                *path,
                style,
                landmark,
                *ranges[element_idx],
                *char_counts,
                *boilerplate_counts,
            )
        )

    leaves = []
    seen = set()
    main_text_keys = []
    max_prose = max(prose)
    for element_idx, text, _, _, heading in blocks:
        branch = branches[branch_indices[element_idx]]
        block_hash = _hash(text)
        leaves.append(
            Leaf(
                branch_indices[element_idx],
                block_hash,
                (branch.family, block_hash) in seen,
                heading,
                text,
            )
        )
        seen.add((branch.family, block_hash))
        if not branch.doubts or branch.prose == max_prose:
            main_text_keys.append((branch.node, block_hash))
    return _hash(site), _hash(repr(main_text_keys)), branches, leaves


def _compute_node_paths(
    site: str, elements: Sequence[Element], has_text: Sequence[int]
) -> dict[int, tuple[int, int, int]]:
    """Compute the node, family and kind hashes of each element that contains text.

    Siblings are aligned by style: the n-th sibling of a kind maps to the same node on every page. Digits are stripped
    from names, since they usually identify the page rather than a part of its layout.
    """
    paths = {0: (_hash(site),) * 3} if has_text[0] else {}
    kind_counts = Counter()
    for idx, element in enumerate(elements):
        if idx and has_text[idx]:
            node, family, _ = paths[element.parent]
            label = element.tag + " " + re.sub(r"\d+", "", element.names)
            kind = _hash(f"{node} {label} {not element.names and element.style[:1]}")
            kind_counts[kind] += 1
            paths[idx] = (
                _hash(f"{kind} {kind_counts[kind]}"),
                _hash(f"{family} {label}"),
                kind,
            )
    return paths


def _compute_boilerplate_signals(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    ranges: Sequence[tuple[int, int]],
    unlinked: Sequence[int],
) -> list[tuple[str, int, int]]:
    """Return ``(landmark, doubts, suspicions)`` per element, ignoring boilerplate markup that wraps the main text."""
    subtree_chars = _subtree_sums(elements, unlinked)
    h1_counts = _subtree_sums(elements, ["h1" in element.style for element in elements])
    landmarks = [_landmark(element) for element in elements]
    landmark_counts = _subtree_sums(
        elements,
        [
            tag == "main" or bool(tag and n_h1)
            for tag, n_h1 in zip(landmarks, h1_counts)
        ],
    )
    comment_labels = dict(_find_comment_elements(elements, blocks, ranges))

    signals, in_content = [("", 0, 0)], [False]
    for idx, element in enumerate(elements[1:], 1):
        in_content.append(
            in_content[element.parent]
            or bool(landmarks[idx])
            or element.meaning == CONTENT
        )
        is_header = not in_content[idx] and "header" in re.findall(
            "[a-z]+", f"{element.tag} {element.names}"
        )
        label = (
            FURNITURE if is_header else max(element.meaning, comment_labels.get(idx, 0))
        )
        wraps_main_text = landmark_counts[idx] or (
            h1_counts[idx] and 2 * subtree_chars[idx] > subtree_chars[0]
        )
        # Sections are often named after their heading, so their names can look like boilerplate by accident.
        is_section = element.style[:1] in (["h2"], ["h3"])
        landmark, boilerplate_count, is_suspect = signals[element.parent]
        boilerplate_count += label == FURNITURE and not wraps_main_text
        is_suspect |= label == SUSPECT and not wraps_main_text and not is_section
        signals.append((landmarks[idx] or landmark, boilerplate_count, is_suspect))
    return signals


def _find_comment_elements(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    ranges: Sequence[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Yield the index and label of likely comments: similar siblings without headings, after their parent's last prose.

    The label is `FURNITURE` if every sibling has a signature (short leading text or a short last block), else `SUSPECT`.
    """
    heading_counts = _subtree_sums(
        elements,
        [not {"h1", "h2", "h3"}.isdisjoint(element.style) for element in elements],
    )
    last_prose_idx = {
        block.element: idx
        for idx, block in enumerate(blocks)
        if len(block.text) > SIGNATURE_CHARACTERS
    }
    sibling_groups = defaultdict(list)
    for idx, element in enumerate(elements):
        if ranges[idx][1] and element.tag not in LIST_AND_TABLE_TAGS:
            sibling_groups[
                element.parent,
                element.tag,
                re.sub(r"\d+", "", element.names.partition(" ")[0]),
            ].append(idx)

    def has_signature(start: int, end: int) -> bool:
        if end - start == 1:
            return blocks[start].lead <= min(
                SIGNATURE_CHARACTERS, len(blocks[start].text) // 2
            )
        return (
            min(blocks[start].lead, len(blocks[end - 1].text)) <= SIGNATURE_CHARACTERS
        )

    for (parent, *_), group in sibling_groups.items():
        if (
            len(group) > 1
            and last_prose_idx.get(parent, -1) < ranges[group[0]][0]
            and not any(heading_counts[idx] for idx in group)
        ):
            label = (
                FURNITURE
                if all(has_signature(*ranges[idx]) for idx in group)
                else SUSPECT
            )
            yield from ((idx, label) for idx in group)


def _landmark(element: Element) -> str:
    if element.tag in ("article", "main"):
        return element.tag
    return (
        "main"
        if element.tag in ("div", "section") and "main" in element.names.split()
        else ""
    )


def _subtree_sums(elements: Sequence[Element], values: Sequence[int]) -> list[int]:
    sums = list(values)
    for idx in range(len(elements) - 1, 0, -1):
        sums[elements[idx].parent] += sums[idx]
    return sums


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1
