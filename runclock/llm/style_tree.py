"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The DOMs of a host's pages are merged: elements with the same path become one node of the site's
tree. A node's importance, from 0 to 1, is based on two entropies:

- *presentation*: how much the sequence of its children varies across pages;
- *content*: one minus how evenly its text is distributed across pages. Link text and elements that
  the markup identifies as boilerplate have zero importance. This handles cases that entropy cannot,
  such as reader comments, rotating ads and single-page hosts.

Subtrees with low importance throughout are then pruned from each page. An important subtree is
pruned only if it is a sibling of the main content and looks like a comment thread, a teaser list or
an isolated line.

The trees are built by aggregation as a table with one row per node, so a host's pages are never
collected in one place. Pruning is computed once per *layout*, meaning a page's set of nodes.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct

from runclock.functions.expressions import named
from runclock.llm.batches import decoded, map_rows
from runclock.llm.dom import BARE_TEXT, GROUP_TAGS, LAYOUT_TAGS, Page
from runclock.operators.skew import join_skewed_groups
from runclock.sources.scratch import materialize

_HOST = re.compile(
    r"(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
# Without a class, these elements belong to the surrounding text and are not evaluated separately.
_FLOW_TAGS = GROUP_TAGS | {"header", "section", "table", "td"}
_CONTAINER_TAGS = LAYOUT_TAGS - {"table"} | {BARE_TEXT}
_SERIES_TAGS = frozenset({"article", "section"})
# Entry tags and minimum entry count for detecting a comment thread or teaser list.
_ENTRY_TAGS = frozenset({"article", "div", "li"})
_MIN_ENTRIES = 3
_LINE_LENGTH = 80
_OUTLINE_SCHEMA = (
    "page bigint, layout binary, "
    "nodes array<struct<place: int, parent: int, tag: string, name: string, furniture: boolean, "
    "node: bigint, style: bigint, one_line: boolean>>, "
    "features array<struct<node: bigint, feature: bigint, length: int, weight: int>>"
)


@dataclass(frozen=True)
class PruningConfig:
    """Settings for importance scoring and pruning.

    Attributes:
        min_importance: a subtree is noise if all its nodes score below this threshold.
        attenuation: for a node with s styles, content has weight ``attenuation ** s`` in its
            importance, and presentation has the remaining weight.
        main_share: a subtree is main content if it has the title or at least this share of the text.
        own_share: overrides ``main_share`` when the parent directly contains at least this share of
            the text, as an article body does.
        use_markup: whether to use tags and class names such as ``nav`` and ``comments`` as hints.
    """

    min_importance: float = 0.4
    attenuation: float = 0.9
    main_share: float = 0.6
    own_share: float = 0.1
    use_markup: bool = True


@dataclass
class _Branch:
    """A layout node with its site-level statistics and aggregates over its subtree.

    ``information`` is the importance-weighted text length. ``prose`` is the portion that is running
    text directly within the node, and ``peak`` is the maximum ``prose`` in the subtree.
    ``one_line`` is true if the node has no paragraph markup and at most one line of text on every
    page.
    """

    place: int
    parent: int
    tag: str
    name: str
    furniture: bool
    styles: int
    presentation: float
    content: float
    own_length: float
    one_line: bool
    children: list["_Branch"] = field(default_factory=list)
    length: float = 0.0
    information: float = 0.0
    prose: float = 0.0
    peak: float = 0.0
    titled: bool = False
    importance: float = 0.0
    noisy: bool = False


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return page_id, url and the main ``text`` for each row of ``pages`` (page_id, url, html).

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in
    page order. Null or empty html returns empty text. A page without a host is treated as its own
    site. Ids may be null or duplicated. Duplicate pages each get an output row but count once in
    the site's tree. Other columns are ignored, and empty input returns no rows.
    """

    def extract_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            page, node_ids = _read(url, html, config)
            blocks = [(block.node, block.text) for block in page.blocks]
            yield page_id, url, _hash_layout(node_ids), blocks

    def compute_masks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for layout, nodes in rows:
            yield layout, _compute_main_text_mask(
                [_Branch(**node) for node in nodes], config
            )

    outlines = _build_page_outlines(pages, config)
    structure_cols = ["place", "parent", "tag", "name", "furniture"]
    layout_nodes = (
        outlines.select("layout", inline("nodes")).drop("style", "one_line").distinct()
    )
    node_struct = struct(
        *structure_cols, "styles", "presentation", "content", "own_length", "one_line"
    )
    layouts = (
        join_skewed_groups(layout_nodes, _build_site_style_trees(outlines), ["node"])
        .groupBy("layout")
        .agg(sort_array(collect_list(node_struct)))
    )
    layout_masks = materialize(
        map_rows(layouts, compute_masks, "layout binary, kept array<boolean>"), "kept"
    )
    blocks = map_rows(
        pages.select(col("page_id").cast("bigint"), "url", col("html").cast("binary")),
        extract_blocks,
        "page_id bigint, url string, layout binary, blocks array<struct<place: int, text: string>>",
    )
    text_expr = "array_join(filter(blocks, block -> kept[block.place]).text, ' ')"
    return blocks.join(layout_masks, "layout").select(
        "page_id", "url", *named(text=text_expr)
    )


def _hash(value: object) -> int:
    return xxhash.xxh3_64_intdigest(str(value).encode()) - 2**63


def _hash_layout(node_ids: list[int]) -> bytes:
    return xxhash.xxh3_128_digest(str(node_ids).encode())


def _read(
    url: str | None, html: bytes | None, config: PruningConfig
) -> tuple[Page, list[int]]:
    """Parse a page and return it with the site tree node id for each of its nodes.

    Named elements are identified by name. Unnamed elements are identified by position, which is
    comparable across pages only if their siblings also match.
    """
    page = Page(decoded(html))
    sibling_tags: list[list[str]] = [[] for _ in page.nodes]
    for node in page.nodes[1:]:
        node.furniture = config.use_markup and (
            node.furniture or page.nodes[node.parent].furniture
        )
        if not node.name:
            sibling_tags[node.parent].append(node.tag)
    sibling_hashes = [_hash(tags) if tags else 0 for tags in sibling_tags]
    node_ids = [_hash(_HOST.match((url or "").strip().lower())[1] or html)]
    path_counts: Counter[tuple] = Counter()
    for node in page.nodes[1:]:
        path_key = (
            node_ids[node.parent],
            node.tag,
            node.name or sibling_hashes[node.parent],
            node.furniture,
        )
        path_counts[path_key] += 1
        node_ids.append(_hash((path_key, path_counts[path_key])))
    return page, node_ids


def _build_page_outlines(pages: DataFrame, config: PruningConfig) -> DataFrame:
    """Return the layout, nodes and text block hashes of each distinct page, without its text."""

    def build_outlines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for url, html in rows:
            page, node_ids = _read(url, html, config)
            nodes, features, lengths = [], {}, Counter()
            for block in page.blocks:
                lengths[block.node] += len(block.text)
                weight = 0 if page.nodes[block.node].furniture else block.unlinked
                features[node_ids[block.node], _hash(block.text)] = (
                    len(block.text),
                    weight,
                )
            for index, node in enumerate(page.nodes):
                structure = (index, node.parent, node.tag, node.name, node.furniture)
                is_one_line = not node.style and lengths[index] <= _LINE_LENGTH
                nodes.append(
                    (*structure, node_ids[index], _hash(node.style), is_one_line)
                )
            content_keys = [key for key, (_, weight) in features.items() if weight]
            feature_rows = [(*key, *sizes) for key, sizes in features.items()]
            yield _hash(content_keys), _hash_layout(node_ids), nodes, feature_rows

    outlines = map_rows(
        pages.select("url", col("html").cast("binary")), build_outlines, _OUTLINE_SCHEMA
    )
    distinct_outlines = outlines.groupBy("page", "layout").agg(
        *named(first="min(struct(nodes, features))")
    )
    return materialize(distinct_outlines.select("layout", "first.*"), "outlines")


def _build_site_style_trees(outlines: DataFrame) -> DataFrame:
    """Compute each site node's style count, importance scores and mean direct text length per page.

    Both entropies use the node's page count as the logarithm base. Content entropy adds one page
    as smoothing, so agreement among a few pages is weaker evidence than agreement among many.
    """
    style_stats = (
        outlines.select(inline("nodes"))
        .groupBy("node", "style")
        .agg(*named(pages="count(*)", one_line="bool_and(one_line)"))
        .selectExpr("node", "pages", "pages * ln(pages) AS sameness", "one_line")
    )
    spread_expr = "sum(weight) * ln(count(*))"
    feature_stats = (
        outlines.select(inline("features"))
        .groupBy("node", "feature")
        .agg(*named(length="sum(length)", weight="sum(weight)", spread=spread_expr))
    )
    page_count = "sum(pages)"
    return (
        style_stats.unionByName(feature_stats.drop("feature"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *named(
                styles="count(pages)",
                presentation=f"coalesce(1 - try_divide(sum(sameness), {page_count} * ln({page_count})), 1)",
                content=f"coalesce((sum(weight) - sum(spread) / ln({page_count} + 1)) / sum(length), 0)",
                own_length=f"coalesce(sum(length), 0) / {page_count}",
                one_line="bool_and(one_line)",
            )
        )
    )


def _compute_branch_stats(branch: _Branch, config: PruningConfig) -> None:
    """Update a branch's statistics in place from those of its children."""
    if config.use_markup and branch.tag == "article" and not branch.furniture:
        branch.content = max(branch.content, config.min_importance)
    own_information = branch.own_length * branch.content
    branch.length = branch.own_length + sum(child.length for child in branch.children)
    weighted_length = own_information + sum(
        child.length * child.importance for child in branch.children
    )
    content_weight = config.attenuation**branch.styles
    if branch.length:
        branch.importance = (
            1 - content_weight
        ) * branch.presentation + content_weight * weighted_length / branch.length
    below_threshold = max(branch.importance, branch.content) < config.min_importance
    branch.noisy = branch.furniture or (
        below_threshold and all(child.noisy for child in branch.children)
    )
    if not branch.noisy:
        children = branch.children
        branch.information = own_information + sum(
            child.information for child in children
        )
        paragraphs = (child for child in children if child.tag not in LAYOUT_TAGS)
        branch.prose = own_information + sum(child.information for child in paragraphs)
        branch.peak = max([branch.prose, *(child.peak for child in children)])
        branch.titled = branch.tag == "h1" or any(child.titled for child in children)


def _find_main_content_children(
    branch: _Branch, config: PruningConfig
) -> list[_Branch]:
    """Return the children containing the main content, or an empty list if it is at this level.

    Selects the child with the longest run of prose, children with the same markup, and children
    that mostly consist of one run of similar length. Comments and teasers, in contrast, consist of
    many short runs.
    """
    containers = [
        child
        for child in branch.children
        if child.tag in LAYOUT_TAGS and not child.noisy
    ]
    if (
        branch.prose >= max((child.peak for child in containers), default=0)
        or branch.own_length * branch.content >= config.own_share * branch.information
        or (config.use_markup and branch.tag == "article")
    ):
        return []
    best = max(containers, key=lambda child: child.peak)
    in_series = best.name or best.tag in _SERIES_TAGS
    main_nodes = [
        child
        for child in containers
        if child is best
        or (in_series and (child.tag, child.name) == (best.tag, best.name))
        or 2 * child.peak > max(best.peak, child.information)
    ]
    main_information = sum(child.information for child in main_nodes)
    return (
        main_nodes
        if best.titled or main_information >= config.main_share * branch.information
        else []
    )


def _group_similar_children(branch: _Branch) -> dict[tuple[str, str], list[_Branch]]:
    """Group a branch's non-noisy children by tag and name."""
    groups = defaultdict(list)
    for child in branch.children:
        if not child.noisy:
            groups[child.tag, child.name].append(child)
    return groups


def _find_boilerplate_siblings(
    wrapper: _Branch, main_nodes: list[_Branch]
) -> Iterator[_Branch]:
    """Yield siblings of ``main_nodes`` that are comment threads, teaser lists or isolated lines.

    Threads and teaser lists have many short entries with the same markup, distinct from the markup
    repeated within ``main_nodes``, and at most one line of other text as a heading. Other siblings
    may continue the main text, so they are kept.
    """
    main_indices = {node.place for node in main_nodes}
    peak = max(node.peak for node in main_nodes)
    main_group_keys = {
        key
        for node in main_nodes
        for key, group in _group_similar_children(node).items()
        if len(group) > 1
    }
    for sibling in wrapper.children:
        if (
            sibling.place in main_indices
            or sibling.titled
            or sibling.tag not in _CONTAINER_TAGS
        ):
            continue
        non_entry_nodes, has_entries = [sibling], False
        for current in non_entry_nodes:
            for (tag, name), group in _group_similar_children(current).items():
                is_repeated = tag in _ENTRY_TAGS and len(group) >= _MIN_ENTRIES
                is_short = (
                    2 * sum(node.information for node in group) <= len(group) * peak
                )
                if is_repeated and is_short and (tag, name) not in main_group_keys:
                    has_entries = True
                else:
                    non_entry_nodes += group
        if has_entries:
            if (
                sum(node.own_length * node.content for node in non_entry_nodes)
                <= _LINE_LENGTH
            ):
                yield sibling
        elif [node.one_line for node in non_entry_nodes if node.own_length] == [True]:
            yield sibling


def _compute_main_text_mask(
    branches: list[_Branch], config: PruningConfig
) -> list[bool]:
    """Return a boolean mask of the layout nodes whose direct text is main text."""
    for branch in reversed(branches):
        _compute_branch_stats(branch, config)
        if branch.parent >= 0:
            branches[branch.parent].children.append(branch)

    # Descend through wrapper elements while a single child contains the main text.
    wrapper_indices, boilerplate_indices, main_nodes = set(), set(), branches[:1]
    while len(main_nodes) == 1 and (
        main_children := _find_main_content_children(main_nodes[0], config)
    ):
        wrapper_indices.add(main_nodes[0].place)
        boilerplate_indices |= {
            node.place
            for node in _find_boilerplate_siblings(main_nodes[0], main_children)
        }
        main_nodes = main_children

    selected_indices = set() if branches[0].noisy else {0}
    for branch in branches[1:]:
        in_text = branch.parent > 0 and branch.parent not in wrapper_indices
        is_flow_content = (
            in_text
            and branch.tag in _FLOW_TAGS
            and not (branch.name or branch.furniture)
        )
        should_keep = branch.place not in boilerplate_indices and (
            is_flow_content or not branch.noisy
        )
        if should_keep and branch.parent in selected_indices:
            selected_indices.add(branch.place)
    selected_indices -= {
        index
        for index in wrapper_indices
        if branches[index].content < config.min_importance
    }
    return [branch.place in selected_indices for branch in branches]
