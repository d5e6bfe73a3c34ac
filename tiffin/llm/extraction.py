"""Main-text extraction from web pages, formulated as a minimum cut.

A log-linear classifier scores each block of a page with its log-odds of being content, which sets
the capacity of its edge to the content or boilerplate terminal. Edges between adjacent or sibling
blocks penalize labelling them differently. The minimum cut is then the lowest-cost labelling of
the whole page: a short line is kept inside an article but dropped when surrounded by links.
Pages are independent, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from tiffin.llm.frames import sanitize_text, stored
from tiffin.llm.page_blocks import Block, Element, parse_blocks

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog disclaimer discussion footer gdpr header login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo recommended related replies reply"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " topbar widget".split()
)

# Keywords that indicate the main content container, which often holds more than the article.
_MAIN_NAMES = frozenset("article content entry main post story".split())

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | {"blockquote", "p", "pre"}
_SENTENCE_ENDS = tuple('.!?…。！？"”»')

# Feature weights for a block's log-odds of being content. These defaults are hand-tuned;
# `fit_block_weights` learns weights from labelled pages.
BLOCK_WEIGHTS = {
    "bias": -5.5,
    "log_chars": 0.7,
    "link_share": -7.0,
    "ends_sentence": 0.5,
    "prose_tag": 1.0,
    "title": 2.5,
    "in_chrome": -20.0,
    "in_article": 5.5,
    "in_main": 2.5,
    "beside_article": -4.0,
    "in_densest": 3.5,
    "copyright": -3.0,
}

# Scale factor for converting log-odds to integer edge capacities.
_SCALE = 100


def _find_title_containers(elements: list[Element]) -> set[Element]:
    """Return all <h1> and <main> elements and their ancestors."""
    containers = {element for element in elements if element.tag in ("h1", "main")}
    for element in reversed(elements[1:]):
        if element in containers:
            containers.add(element.parent)
    return containers


def _find_boilerplate_markers(
    elements: list[Element], blocks: list[Block], title_containers: set[Element]
) -> dict[Element, frozenset[str]]:
    """Return the tags and names that mark each element as boilerplate, skipping false positives.

    A wrapper such as <div class="with-sidebar"> is detected because it contains the title and most
    of the page text. Names on a heading or a titled article describe its topic, not its role.
    """
    char_counts, markers = Counter(), {}
    for block in blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
    for element in elements:
        has_most_text = 2 * char_counts[element] > char_counts[elements[0]]
        is_wrapper = element in title_containers and (
            has_most_text or element.tag in ("article", "main")
        )
        tag_markers = _BOILERPLATE_TAGS & {element.tag}
        if is_wrapper or element.tag in _HEADINGS:
            markers[element] = tag_markers - {"form"}
        else:
            markers[element] = tag_markers | (element.names & _BOILERPLATE_NAMES)
    return markers


def _classify_zones(elements: list[Element], blocks: list[Block]) -> dict[Element, str]:
    """Classify each element by its markup as `chrome` (boilerplate), `article`, `main` or none."""
    title_containers = _find_title_containers(elements)
    markers = _find_boilerplate_markers(elements, blocks, title_containers)

    def assign_zones(
        name: str, is_zone_root: Callable[[Element], object]
    ) -> dict[Element, str]:
        zones = {elements[0]: ""}
        for element in elements[1:]:
            zone = zones[element] = zones[element.parent]
            is_zone_header = (
                zone == name
                and markers[element] == {"header"}
                and element in title_containers
            )
            if element.tag in ("html", "body") or is_zone_header:
                continue
            if markers[element]:
                zones[element] = "chrome"
            elif not zone and is_zone_root(element):
                zones[element] = name
        return zones

    # Use the most specific rule whose zone covers enough of the page's non-link text.
    for name, is_zone_root in (
        (
            "article",
            lambda element: element.tag == "article" and element in title_containers,
        ),
        ("article", lambda element: element.tag == "article"),
        ("main", lambda element: element.tag == "main" or element.names & _MAIN_NAMES),
    ):
        zones, non_link_chars = assign_zones(name, is_zone_root), Counter()
        for block in blocks:
            non_link_chars[zones[block.element]] += len(block.text) - block.link_chars
        if 4 * non_link_chars[name] > non_link_chars[""]:
            return zones
    return assign_zones("main", lambda element: False)


def _find_densest_subtree(
    elements: list[Element], blocks: Iterable[Block]
) -> set[Element]:
    """Return the subtree whose root scores highest on child and grandchild non-link text."""
    scores = Counter()
    for block in blocks:
        container = block.element.parent or block.element
        scores[container] += len(block.text) - block.link_chars
        scores[container.parent or container] += (
            len(block.text) - block.link_chars
        ) * 0.6
    subtree = {element for element, _ in scores.most_common(1)}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def extract_block_features(
    elements: list[Element], blocks: list[Block]
) -> Iterator[dict[str, float]]:
    """Yield the classifier features for each block of a page."""
    zones = _classify_zones(elements, blocks)
    content_zone = next(
        (zone for zone in zones.values() if zone in ("article", "main")), ""
    )
    densest = _find_densest_subtree(
        elements, (block for block in blocks if zones[block.element] == content_zone)
    )
    for block in blocks:
        zone = zones[block.element]
        yield {
            "bias": 1,
            "log_chars": math.log(min(len(block.text), 1000)),
            "link_share": block.link_chars / len(block.text),
            "ends_sentence": block.text.endswith(_SENTENCE_ENDS),
            "prose_tag": block.element.tag in _PROSE_TAGS,
            "title": block.element.tag == "h1",
            "in_chrome": zone == "chrome",
            "in_article": zone == "article",
            "in_main": zone == "main",
            "beside_article": bool(content_zone) and not zone,
            "in_densest": zone == "article" or block.element in densest,
            "copyright": not zone and "©" in block.text,
        }


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance


def _smoothness_edges(
    blocks: list[Block], smoothness: float
) -> Iterator[tuple[int, int, int]]:
    """Yield edges between adjacent blocks (weighted by inverse tree distance) and siblings."""
    for i, (block, next_block) in enumerate(pairwise(blocks)):
        distance = max(2, _tree_distance(block.element, next_block.element))
        yield i, i + 1, round(_SCALE * smoothness * 2 / distance)
    last_child = {}
    for i, block in enumerate(blocks):
        if block.element.parent in last_child:
            yield last_child[block.element.parent], i, round(_SCALE * smoothness / 2)
        last_child[block.element.parent] = i


def minimum_cut(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut; ties go to the source.

    Positive `terminals` are capacities from the source; negative ones are capacities to the sink.
    Shortest augmenting paths are found by breadth-first search backwards from the sink. Nodes that
    can receive no more flow are permanently assigned to the sink side and are not searched again.
    """
    supply = list(terminals)
    on_source_side = [True] * len(terminals)
    residual_in = [Counter() for _ in terminals]
    for a, b, capacity in edges:
        residual_in[a][b] += capacity
        residual_in[b][a] += capacity
    for sink in range(len(supply)):
        while supply[sink] < 0 and on_source_side[sink]:
            next_hop, queue = {sink: None}, deque([sink])
            while queue and supply[queue[0]] <= 0:
                node = queue.popleft()
                for predecessor, residual in residual_in[node].items():
                    if (
                        residual
                        and on_source_side[predecessor]
                        and predecessor not in next_hop
                    ):
                        next_hop[predecessor] = node
                        queue.append(predecessor)
            if not queue:
                for node in next_hop:
                    on_source_side[node] = False
                break
            path = [queue[0]]
            while path[-1] != sink:
                path.append(next_hop[path[-1]])
            path_residuals = [residual_in[b][a] for a, b in pairwise(path)]
            flow = min(supply[path[0]], -supply[sink], *path_residuals)
            supply[path[0]] -= flow
            supply[sink] += flow
            for a, b in pairwise(path):
                residual_in[b][a] -= flow
                residual_in[a][b] += flow
    return on_source_side


def extract_page(
    html: str, weights: Mapping[str, float] = BLOCK_WEIGHTS, smoothness: float = 1.0
) -> str:
    """Return a page's content blocks in document order, separated by blank lines."""
    elements, blocks = parse_blocks(html, _BOILERPLATE_NAMES)
    features = list(extract_block_features(elements, blocks))
    terminals = [
        round(
            _SCALE
            * sum(weights[name] * value for name, value in block_features.items())
        )
        for block_features in features
    ]
    # Label changes are expected at boilerplate boundaries in the markup, so do not penalize them.
    edges = (
        (a, b, capacity)
        for a, b, capacity in _smoothness_edges(blocks, smoothness)
        if features[a]["in_chrome"] == features[b]["in_chrome"]
    )
    labels = minimum_cut(terminals, edges)
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def extract_main_text(
    html_col: str, weights: Mapping[str, float] = BLOCK_WEIGHTS, smoothness: float = 1.0
) -> Column:
    """Extract the main text from the full HTML pages in `html_col`, removing boilerplate.

    Returns an empty string for pages that are null, empty or have no content. `smoothness` is the
    penalty, in log-odds, for labelling two adjacent blocks differently.
    """

    @arrow_udf("STRING")
    def extract(pages: pa.Array) -> pa.Array:
        texts = [extract_page(page.as_py(), weights, smoothness) for page in pages]
        return pa.array(texts, pa.string())

    return extract(sanitize_text(html_col))


def fit_block_weights(pages: DataFrame, sample_pages: int = 20_000) -> dict[str, float]:
    """Fit the classifier weights by logistic regression on `html` and its ground-truth `text`.

    Samples up to `sample_pages` distinct pages, taking those with the smallest hashes. A block is
    labelled as content if it matches a block of `text`. Returns the default weights if the sample
    has no blocks.
    """

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in (
            page.as_py() for batch in batches for page in batch.to_struct_array()
        ):
            elements, blocks = parse_blocks(page["html"], _BOILERPLATE_NAMES)
            content = set(page["text"].split("\n\n"))
            features = extract_block_features(elements, blocks)
            if blocks:
                inputs = [
                    [float(row[name]) for name in BLOCK_WEIGHTS] for row in features
                ]
                labels = [float(block.text in content) for block in blocks]
                yield pa.record_batch({"inputs": inputs, "label": labels})

    labelled_pages = pages.filter("text IS NOT NULL").select(
        *(sanitize_text(name).alias(name) for name in ("html", "text")),
        xxhash64("html").alias("draw"),
    )
    sample_hashes = (
        labelled_pages.select("draw").distinct().orderBy("draw").limit(sample_pages)
    )
    sample = labelled_pages.filter(
        col("draw") <= lit(sample_hashes.agg(F.max("draw")).first()[0])
    )
    train_df = stored(
        sample.distinct().mapInArrow(
            generate_examples, "inputs ARRAY<DOUBLE>, label DOUBLE"
        )
    )
    if train_df.isEmpty():
        return dict(BLOCK_WEIGHTS)
    estimator = LogisticRegression(
        regParam=1e-3, fitIntercept=False, standardization=False
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("inputs")))
    return dict(zip(BLOCK_WEIGHTS, model.coefficients.toArray().tolist()))
