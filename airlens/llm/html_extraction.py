"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a single page is unreliable because a long sidebar can outscore a short article, whereas a
site's template is consistent. Each page votes for the generalised tag-and-class path of its
highest-scoring container. Votes are aggregated per host, and a second pass extracts each page's
text using its host's consensus paths.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from airlens.cluster.scratch import materialize
from airlens.llm.frames import (
    Columns,
    add_columns,
    flat_map,
    sanitise_utf8,
    unnest_columns,
    workspace,
    nest_columns,
)
from airlens.llm.html_layout import Container, Layout
from airlens.llm.texts import blocks
from airlens.operators.joins import join_lookup_table


def extract_host(url_col: str) -> Column:
    """Return the lowercase host of an absolute URL, or null if there is none."""
    host = regexp_extract(
        url_col, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1
    )
    return nullif(lower(host), lit(""))


def _select_container(layout: Layout, paths: Sequence[str] = ()) -> Container | None:
    """Return the top-scoring container at the first matching path, or else in the whole page."""

    def sort_key(container: Container) -> tuple[int, float]:
        path = container.path() if paths else None
        return -paths.index(path) if path in paths else -len(paths), container.score

    return max(layout.containers, key=sort_key, default=None)


def _emit_path_votes(hosts: pa.Array, pages: pa.Array) -> Iterator[Columns]:
    containers = (_select_container(Layout.of(html.as_py())) for html in pages)
    yield {
        "host": hosts,
        "path": [container and container.path() for container in containers],
    }


def _lacks_article(layout: Layout, container: Container, paths: Sequence[str]) -> bool:
    """Return whether the page matches its host's template but has an empty article container.

    Empty unnamed ``<div>`` elements are ignored because they are too common to be a useful signal.
    """
    if container.is_article or not paths or container.path() in paths:
        return False
    return any(
        element.step != "div" and element.path() in paths for element in layout.vacant
    )


def extract_page_text(html: str, paths: Sequence[str] = ()) -> str:
    """Extract the main text of one page using its host's consensus paths."""
    layout = Layout.of(html)
    container = _select_container(layout, paths)
    return (
        ""
        if container is None or _lacks_article(layout, container, paths)
        else layout.text_of(container)
    )


def _extract_text_batch(pages: pa.Array, paths: pa.Array) -> Iterator[Columns]:
    for rows, texts in blocks(pages):
        indexed_paths = enumerate(paths[rows].to_pylist())
        yield {
            "text": [
                extract_page_text(texts.text(i).decode(), host_paths or ())
                for i, host_paths in indexed_paths
            ]
        }


def find_consensus_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return each ``host`` with the ``paths`` that received at least ``min_share`` of its votes.

    A path also needs at least ``min_votes`` votes. A host may have several templates, but at most
    ``1 / min_share`` consensus paths. They are sorted by descending vote count, with ties broken
    alphabetically. Pages without a host or without text do not vote.
    """
    pages_df = pages.select(
        extract_host("url").alias("host"), sanitise_utf8("html")
    ).dropna(subset="host")
    with workspace(pages.sparkSession) as scratch:
        votes_df = flat_map(
            pages_df, _emit_path_votes, "host string, path string"
        ).dropna()
        counts_df = scratch.materialize(
            votes_df.groupBy("host", "path").agg(count("*").alias("n"))
        )
        totals_df = scratch.materialize(
            counts_df.groupBy("host").agg(F.sum("n").alias("total"))
        )
        candidates_df = counts_df.filter(col("n") >= min_votes).join(totals_df, "host")
        ranked_paths = array_sort(collect_list(struct(-col("n"), "path")))
        return materialize(
            candidates_df.filter(col("n") >= min_share * col("total"))
            .groupBy("host")
            .agg(ranked_paths["path"].alias("paths"))
        )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add the article's ``text`` and its ``n_chars`` to rows that have ``url`` and ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace is collapsed, and blocks are joined
    with a space. An article split across sibling containers of the same class is extracted in full.
    ``paths`` is the output of ``find_consensus_paths``, computed from ``pages`` by default.

    A page with no host, or that matches none of its host's paths, falls back to its highest-scoring
    container, with ties going to the innermost and then the first. Null or empty HTML produces
    empty text, as does a page whose container at a consensus path is empty. Duplicate rows each
    vote and are all returned, and empty input produces an empty result.
    """
    nested_df = nest_columns(pages).withColumns(
        {"host": extract_host("row.url"), "spread": F.hash("row.url")}
    )
    extracted_df = add_columns(
        join_lookup_table(
            nested_df,
            find_consensus_paths(pages) if paths is None else paths,
            "host",
            "spread",
            "left",
        ),
        _extract_text_batch,
        "text string",
        sanitise_utf8("row.html"),
        "paths",
    )
    return unnest_columns(
        extracted_df.withColumn("n_chars", length("text").cast("long")),
        "text",
        "n_chars",
    )
