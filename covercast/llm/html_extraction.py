"""Extract the main text of web pages using per-host consensus on the content's DOM path.

Single-page heuristics can fail, for example when the comments are longer than the article.
However, pages on a host share a few templates. Each page therefore votes for the path of its best
container, votes are aggregated by host, and each page is parsed again to extract the text at the
consensus path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.llm.bloom import bloom_left_join
from covercast.llm.page_layout import PageLayout, text_hash
from covercast.llm.tasks import apply_in_slices, store, to_utf8
from covercast.operators.joins import fits_in_broadcast, join_dimension
from covercast.sources.scratch import release_materialized

MIN_VOTES = 2
# Suspected boilerplate is removed only if it appears with at least this many distinct articles.
_MIN_ARTICLES = 3

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_PAGE_VOTE_SCHEMA = (
    "struct<paths: array<struct<path: string, detailed: boolean, chosen: boolean>>,"
    " choice: string, article: long, parts: array<long>>"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def find_consensus_paths(
    pages: DataFrame, url: str = "url", html: str = "html", min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the ``host``, ``path``, ``detailed`` flag and ``votes`` of each consensus path.

    Each page votes for both the detailed and the outline path of its best container. A consensus
    path needs at least ``min_votes`` votes, from more than half of the pages that contain it. A
    host can have any number of consensus paths, one for each of its templates, however rare.
    """
    keyed_pages = _add_host_and_page_keys(
        pages.select(url, to_utf8(html)).toDF("url", "html")
    )
    return _select_consensus_paths(_build_page_votes(keyed_pages), min_votes)


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    host_paths: DataFrame | None = None,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return the id, URL, main ``text``, ``path`` and ``by_consensus`` for each input row.

    The text contains the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed. Menus, page headers and footers, sidebars, notices, ads,
    forms, scripts and comments are removed, as is suspected boilerplate repeated verbatim on most
    of the host's pages. Pass ``host_paths`` to reuse the output of :func:`find_consensus_paths`
    from an earlier crawl.

    If a page contains several consensus paths, detailed paths take priority, then the highest vote
    count, then the last in lexicographic order. HTML is shuffled only for pages that the consensus
    overrides, and only if there are too many to broadcast.

    A page with no host or no consensus path falls back to its own best container. Null or empty
    HTML produces empty text, and pages are never truncated. Duplicate rows each vote and are each
    returned. Other columns are ignored. Empty input produces an empty result.
    """
    keyed_pages = _add_host_and_page_keys(
        pages.select(id_column, url, to_utf8(html)).toDF("id", "url", "html")
    )
    page_votes = store(_build_page_votes(keyed_pages), "ballots")
    consensus_paths = (
        store(_select_consensus_paths(page_votes, min_votes), "paths")
        if host_paths is None
        else host_paths
    )
    overrides = _find_overridden_pages(page_votes, consensus_paths).join(
        _find_repeated_boilerplate(page_votes), "page", "full"
    )
    overrides = store(overrides, "rulings")
    release_materialized(page_votes)

    columns = map(F.col, ("html", "agreed", "repeated"))
    extracted = apply_in_slices(
        _extract_text_batch, "struct<text: string, path: string>", *columns
    ).alias("found")
    texts = bloom_left_join(keyed_pages, overrides, "page").select(
        "id", "url", "host", extracted
    )
    texts = texts.select("id", "url", "host", "found.*")
    path_votes = consensus_paths.select("host", "path", "votes")
    # A salted join reads its input twice, so materialize it to avoid parsing the HTML twice.
    texts = texts if fits_in_broadcast(path_votes) else store(texts, "texts")
    return (
        join_dimension(texts, path_votes, ["host", "path"], "left")
        .select("id", "url", "text", "path", F.isnotnull("votes"))
        .toDF(id_column, url, "text", "path", "by_consensus")
    )


def _add_host_and_page_keys(df: DataFrame) -> DataFrame:
    """Add ``host`` and a ``page`` hash key shared by identical pages on that host."""
    return df.withColumn("host", extract_host("url")).withColumn(
        "page", F.xxhash64("host", "html")
    )


def _build_page_votes(keyed_pages: DataFrame) -> DataFrame:
    vote = apply_in_slices(_compute_vote_batch, _PAGE_VOTE_SCHEMA, F.col("html")).alias(
        "ballot"
    )
    page_votes = keyed_pages.where("host IS NOT NULL").select("host", "page", vote)
    return page_votes.select("host", "page", "ballot.*")


def _select_consensus_paths(page_votes: DataFrame, min_votes: int) -> DataFrame:
    votes = F.col("votes")
    return (
        page_votes.select("host", F.inline("paths"))
        .groupBy("host", "path")
        .agg(F.bool_or("detailed"), F.count_if("chosen"), F.count("*"))
        .toDF("host", "path", "detailed", "votes", "pages")
        .where((votes >= min_votes) & (2 * votes > F.col("pages")))
        .drop("pages")
    )


def _find_overridden_pages(
    page_votes: DataFrame, consensus_paths: DataFrame
) -> DataFrame:
    """Return each ``page`` whose consensus path (``agreed``) differs from its own best path."""
    page_paths = page_votes.select(
        "host", "page", "choice", F.explode("paths.path").alias("path")
    )
    page_paths = page_paths.withColumn("is_own", F.col("path") == F.col("choice")).drop(
        "choice"
    )
    top_path = F.max(F.struct("detailed", "votes", "path", "is_own")).alias("first")
    ranked = (
        join_dimension(page_paths, consensus_paths, ["host", "path"])
        .groupBy("page")
        .agg(top_path)
    )
    return ranked.where("NOT first.is_own").select(
        "page", F.col("first.path").alias("agreed")
    )


def _find_repeated_boilerplate(page_votes: DataFrame) -> DataFrame:
    """Return, per ``page``, the suspected boilerplate found on over half of its host's pages."""
    parts = page_votes.select(
        "host", "page", "article", F.explode("parts").alias("part")
    )
    part_counts = parts.groupBy("host", "part").agg(
        F.count("*").alias("pages"), F.count_distinct("article").alias("articles")
    )
    frequent_parts = store(
        part_counts.where(F.col("articles") >= _MIN_ARTICLES), "parts"
    )
    host_vote_counts = page_votes.groupBy("host").agg(
        F.count("choice").alias("turnout")
    )
    repeated = join_dimension(frequent_parts, host_vote_counts, "host").where(
        "2 * pages > turnout"
    )
    repeated = store(repeated.select("host", "part"), "parts")
    matched_parts = join_dimension(parts, repeated, ["host", "part"])
    return matched_parts.groupBy("page").agg(F.collect_set("part").alias("repeated"))


def _compute_vote_batch(pages: list[bytes]) -> list[tuple | None]:
    """Return each page's paths, best path, article hash and suspected boilerplate hashes.

    Pages without prose produce None.
    """
    page_votes = []
    for html in pages:
        layout = PageLayout(html.decode(errors="replace"))
        best_paths, is_detailed = layout.best_paths(), {}
        for container in layout.containers:
            is_detailed.update(zip(container.paths, (True, False)))
        paths = [
            (path, detailed, path in best_paths)
            for path, detailed in is_detailed.items()
        ]
        parts = list({part for part, _ in layout.doubtful_parts()})
        article_hash = text_hash(layout.text_at(best_paths[0])) if parts else None
        page_votes.append(
            (paths, best_paths[0], article_hash, parts) if all(best_paths) else None
        )
    return page_votes


def _extract_text_batch(
    pages: list[bytes], agreed: list[str | None], repeated: list[list[int] | None]
) -> list[tuple[str, str | None]]:
    results = []
    for html, path, parts in zip(pages, agreed, repeated):
        layout = PageLayout(html.decode(errors="replace"))
        if path is None or not any(
            path in container.paths for container in layout.containers
        ):
            path = layout.best_paths()[0]
        results.append((layout.text_at(path, set(parts or ())), path))
    return results
