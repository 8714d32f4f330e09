"""Extract the main text of web pages by consensus across pages from the same host.

Scoring a page in isolation is unreliable, as a long comment can outscore a short article. However, a site usually keeps
its articles at the same DOM path. Each page therefore votes for the generalised tag-and-class path of its best
container, votes are aggregated per host, and a second pass extracts the text at the winning path. The same aggregation
detects boilerplate containers whose text never changes, such as notices that can't be identified by class name.

The number of winning and template paths per host is unbounded, so each page is joined only to those it contains. Pages
with the same set of paths have the same layout signature (``shape``) and share one lookup row.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.documents import annotate, sanitize_text
from feedworks.llm.outlines import Block, Outline
from feedworks.operators.lookup import enrich
from feedworks.scratch import pin


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_template_pages: int = 5
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``host``, selected ``path`` and ``by_consensus`` flag.

    ``pages`` must have ``page_id``, ``url`` and ``html``. Character references are decoded, and blocks are joined by a
    single space. Null HTML yields empty text. Pages without a host are scored in isolation. Duplicate rows each vote
    and each produce an output row. Ties are broken by path name, and by document order for containers.
    """
    pages = pages.select(
        "page_id",
        "url",
        sanitize_text("html").alias("text"),
        extract_host(F.col("url")).alias("host"),
    )
    path_stats = pin(_aggregate_votes(pages))
    layouts = pin(
        _layouts_by_signature(
            path_stats,
            pin(infer_host_layouts(path_stats, min_votes, min_template_pages)),
        )
    )

    def compute_signatures(texts: pa.Array) -> dict:
        return {
            "shape": [_layout_signature(Outline(page)) for page in texts.to_pylist()]
        }

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(
                map(
                    _extract_page_text,
                    *(
                        batch[name].to_pylist()
                        for name in ("text", "winners", "templates")
                    ),
                )
            )
            result = batch.select(["page_id", "url", "host"])
            for i, (name, dtype) in enumerate(
                [("text", "string"), ("path", "string"), ("by_consensus", "bool")]
            ):
                result = result.append_column(
                    name, pa.array([row[i] for row in rows], dtype)
                )
            yield result

    schema = (
        pages.select("page_id", "url", "host").schema.toDDL()
        + ", text string, path string, by_consensus boolean"
    )
    extracted = enrich(
        annotate(pages, compute_signatures, "shape string"), layouts, ["host", "shape"]
    ).mapInArrow(extract, schema)
    return extracted.select("page_id", "url", "text", "host", "path", "by_consensus")


def extract_host(url: Column) -> Column:
    """Return the lower-case host without ``www.``, or null if the URL has no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)",
        1,
    )
    return F.nullif(host, F.lit(""))


def infer_host_layouts(
    path_stats: DataFrame, min_votes: int, min_template_pages: int
) -> DataFrame:
    """Return one row per ``host`` and template or winning ``path``, with ``is_template`` and ``precedence``.

    A winning path needs at least ``min_votes`` votes, from at least a third of the pages that contain it. Paths with
    at least two thirds rank first, because one layout's article container may be just a wrapper in another.
    """
    paths = path_stats.filter(F.col("pages") > 0).groupBy("host", "path")
    paths = paths.agg(
        F.sum("votes").alias("votes"),
        F.sum("pages").alias("pages"),
        (F.min("least_digest") != F.max("greatest_digest")).alias("varies"),
        F.bool_and("may_be_template").alias("may_be_template"),
    )
    is_template = (
        ~F.col("varies")
        & F.col("may_be_template")
        & (F.col("pages") >= min_template_pages)
    )
    is_winner = (F.col("votes") >= min_votes) & (3 * F.col("votes") >= F.col("pages"))
    paths = pin(paths.filter(is_template | is_winner | (F.col("path") == "body")))
    # If all of a host's pages are duplicates, nothing varies and the article would be misclassified as a template.
    hosts = pin(paths.groupBy("host").agg(F.bool_or("varies").alias("host_varies")))
    selected = enrich(paths, hosts, ["host"]).filter(
        F.when(is_template, F.col("host_varies")).otherwise(is_winner)
    )
    is_low_consensus = 3 * F.col("votes") < 2 * F.col("pages")
    precedence = F.struct(is_low_consensus, -F.col("votes"), -F.col("pages"))
    return selected.select(
        "host", "path", is_template.alias("is_template"), precedence.alias("precedence")
    )


def _aggregate_votes(pages: DataFrame) -> DataFrame:
    """Aggregate votes by ``host``, ``shape`` and ``path``. Each task shuffles only one row per group."""

    def compute_votes(texts: pa.Array) -> dict:
        rows = [
            (_layout_signature(outline), _page_votes(outline))
            for outline in map(Outline, texts.to_pylist())
        ]
        return dict(zip(("shape", "ballots"), zip(*rows)))

    vote_schema = (
        "struct<path: string, vote: boolean, digest: long, may_be_template: boolean>"
    )
    annotated = annotate(
        pages.dropna(subset="host"),
        compute_votes,
        f"shape string, ballots array<{vote_schema}>",
    )
    votes = annotated.select("host", "shape", F.inline_outer("ballots"))
    return votes.groupBy("host", "shape", "path").agg(
        F.count_if("vote").alias("votes"),
        F.count("vote").alias("pages"),
        F.min("digest").alias("least_digest"),
        F.max("digest").alias("greatest_digest"),
        F.bool_and("may_be_template").alias("may_be_template"),
    )


def _layouts_by_signature(path_stats: DataFrame, layouts: DataFrame) -> DataFrame:
    """Collect the winning paths (``winners``, best first) and ``templates`` for each ``host`` and ``shape``."""
    matched_paths = enrich(
        path_stats.select("host", "shape", "path"), layouts, ["host", "path"], "inner"
    )
    winners = F.array_sort(
        F.collect_list(F.when(~F.col("is_template"), F.struct("precedence", "path")))
    )["path"]
    templates = F.collect_list(F.when(F.col("is_template"), F.col("path")))
    return matched_paths.groupBy("host", "shape").agg(
        winners.alias("winners"), templates.alias("templates")
    )


def _best_container(containers: list[Block]) -> Block:
    return max(containers, key=lambda block: block.score)


def _group_by_path(outline: Outline) -> dict[str, list[Block]]:
    blocks_by_path = {}
    for block in outline.containers + outline.named_paragraphs:
        blocks_by_path.setdefault(block.path, []).append(block)
    return blocks_by_path


def _layout_signature(outline: Outline) -> str:
    return xxhash.xxh3_128_hexdigest(" ".join(sorted(_group_by_path(outline))).encode())


def _page_votes(outline: Outline) -> list[tuple]:
    best = _best_container(outline.containers)
    if not best.chars:
        # A page without text doesn't vote, but its paths are still needed for the lookup by layout signature.
        return [(path, None, None, None) for path in _group_by_path(outline)]
    return [
        (
            path,
            best in blocks,
            sum(block.digest for block in blocks),
            all(
                block.names
                and block.chars
                and not block.heading_chars
                and block.tag != "article"
                for block in blocks
            ),
        )
        for path, blocks in _group_by_path(outline).items()
    ]


def _extract_page_text(
    page: str, winners: list[str] | None, templates: list[str] | None
) -> tuple[str, str, bool]:
    outline = Outline(page, set(templates or ()))
    blocks_by_path = _group_by_path(outline)
    consensus_path = next(
        (path for path in winners or () if path in blocks_by_path), None
    )
    best = _best_container(
        blocks_by_path[consensus_path] if consensus_path else outline.containers
    )
    # An article split by adverts continues in containers with identical names.
    parts = [
        block
        for block in blocks_by_path[best.path]
        if block is best or (best.names and block.names == best.names)
    ]
    texts = [block.text() for block in parts if block.depth == best.depth]
    return " ".join(filter(None, texts)), best.path, consensus_path is not None
