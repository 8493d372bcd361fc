"""Extract article text from web pages using wrappers (templates) inferred from each host's pages.

Inference runs as an aggregation. Each task aligns its pages into one partial wrapper per host, and
the partial wrappers are merged in two further stages, the first of which is salted. This shuffles
only wrappers, and no single task receives all the pages or wrappers of a large host.

Names that vary between pages would make a wrapper grow with the host's page count. To avoid this,
labels are counted first, and rare ones are generalised on high-cardinality hosts; see `labels`.
The counts cover all pages, so the extracted text is independent of row order and partitioning.

See `wrappers` for the inference, and `main_text` for how article slots are selected.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm import labels
from tarnhouse.llm.batches import Columns, map_batches, with_computed_columns
from tarnhouse.llm.columns import private_name, sanitize_text
from tarnhouse.llm.html_tokens import parse
from tarnhouse.llm.main_text import extract_article_text
from tarnhouse.llm.wrappers import Term
from tarnhouse.plans.joins import broadcast_if_small
from tarnhouse.plans.scratch import ScratchSpace, materialize

_WRAPPER_SCHEMA = "host STRING, n_pages BIGINT, wrapper STRING"
_SALT_BUCKETS = 64
_HOSTS_PER_TASK = 2000
_PAGES_PER_BATCH = 256
_COUNTS_PER_BATCH = 100_000
# On hosts with more labels than this, a label is generalised if it occurs on only one page or on
# less than _MIN_LABEL_SHARE of pages. It retains names found on at least _MIN_NAME_SHARE of pages.
_LABEL_CARDINALITY_THRESHOLD = 250
_MIN_LABEL_SHARE = 0.01
_MIN_NAME_SHARE = 0.5


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host from `url` and `html`.

    Returns host, n_pages and wrapper (see `Term.from_json`). Pages with no host in their URL, or
    with no text or blocks, are ignored.
    """
    host_pages = pages.select(
        _host().alias("host"), sanitize_text("html").alias("html")
    ).dropna()
    with ScratchSpace(pages.sparkSession) as scratch:
        frequent_labels = _as_lookup(
            scratch.keep(_select_frequent_labels(host_pages, scratch))
        )
        wrappers = map_batches(
            host_pages.join(frequent_labels, "host", "left"),
            _WRAPPER_SCHEMA,
            _align_pages,
        )
        for keys in (
            ["host", F.pmod(F.xxhash64("wrapper"), F.lit(_SALT_BUCKETS))],
            ["host"],
        ):
            repartitioned = wrappers.repartition(*keys)
            ordered = repartitioned.sortWithinPartitions(
                "host", F.desc("n_pages"), "wrapper"
            )
            wrappers = map_batches(ordered, _WRAPPER_SCHEMA, _align_wrappers)
        return materialize(wrappers)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add `text`, the article from the full `html`, and `n_chars`, its length in code points.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed.
    `wrappers` are inferred from `pages` if not provided. A page with an unknown host is used as its
    own wrapper. Null pages, empty pages and pages with no article produce an empty string. All rows
    are preserved, including duplicates; input columns with the same name as an output are replaced.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    host_col = private_name("host")
    wrapper_col = private_name("wrapper")
    lookup = _as_lookup(wrappers.select("host", "wrapper")).toDF(host_col, wrapper_col)
    joined = pages.join(lookup, _host() == F.col(host_col), "left")
    source = F.struct(
        sanitize_text("html").alias("html"), F.col(wrapper_col).alias("wrapper")
    )
    extracted = with_computed_columns(
        joined, source, "text STRING, n_chars BIGINT", _extract_batch
    )
    return extracted.drop(host_col, wrapper_col)


def _host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _as_lookup(df: DataFrame) -> DataFrame:
    size_bytes = (
        df.agg(F.sum(F.octet_length(F.concat_ws("", *df.columns)) + 64)).first()[0] or 0
    )
    return broadcast_if_small(df, size_bytes)


def _select_frequent_labels(host_pages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each high-cardinality host's frequent labels and names, space-separated in `kept`."""
    partial_counts = map_batches(
        host_pages, "host STRING, label STRING, n BIGINT", _count_labels
    )
    counts = scratch.keep(
        partial_counts.groupBy("host", "label").agg(F.sum("n").alias("n"))
    )
    is_name = F.col("label").startswith(".")
    hosts = (
        counts.groupBy("host")
        .agg(F.max("n").alias("n_pages"), (F.count_if(~is_name) - 1).alias("n_labels"))
        .filter(F.col("n_labels") > _LABEL_CARDINALITY_THRESHOLD)
    )
    min_share = F.when(is_name, _MIN_NAME_SHARE).otherwise(_MIN_LABEL_SHARE)
    is_frequent = (F.col("n") > 1) & (F.col("n") >= min_share * F.col("n_pages"))
    frequent_labels = F.array_join(
        F.collect_list(F.when(is_frequent, F.col("label"))), " "
    )
    return (
        counts.join(_as_lookup(hosts), "host")
        .groupBy("host")
        .agg(frequent_labels.alias("kept"))
    )


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the pages per host that contain each label or name. The empty label counts them all."""
    counts: Counter[tuple[str, str]] = Counter()
    for host, html in _iter_rows(batches, "host", "html"):
        page = parse(html)
        if page.children:
            counts.update(
                (host, label) for label in {"", *labels.iter_labels_and_names(page)}
            )
        if len(counts) >= _COUNTS_PER_BATCH:
            yield *zip(*counts), list(counts.values())
            counts.clear()
    if counts:
        yield *zip(*counts), list(counts.values())


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    wrappers: dict[str, Term] = {}
    parse_labels = lru_cache(maxsize=_PAGES_PER_BATCH)(
        lambda value: frozenset(value.split())
    )
    for host, html, frequent_labels in _iter_rows(batches, "host", "html", "kept"):
        page = parse(html)
        if frequent_labels is not None:
            labels.generalise_rare_labels(page, parse_labels(frequent_labels))
        if page.children:
            _merge_wrapper(wrappers, host, Term.of_page(page))
        if len(wrappers) >= _HOSTS_PER_TASK:
            yield _flush_wrappers(wrappers)
    yield _flush_wrappers(wrappers)


def _align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge partial wrappers. Rows arrive sorted by host, so a flush never splits a host."""
    wrappers: dict[str, Term] = {}
    for host, wrapper_json in _iter_rows(batches, "host", "wrapper"):
        if host not in wrappers and len(wrappers) >= _HOSTS_PER_TASK:
            yield _flush_wrappers(wrappers)
        _merge_wrapper(wrappers, host, Term.from_json(wrapper_json))
    yield _flush_wrappers(wrappers)


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[list[str]]:
    for batch in batches:
        for row in zip(*(batch[name] for name in columns)):
            yield [value.as_py() for value in row]


def _merge_wrapper(wrappers: dict[str, Term], host: str, term: Term) -> None:
    if host not in wrappers:
        wrappers[host] = term
    else:
        wrappers[host].generalise(term)


def _flush_wrappers(wrappers: dict[str, Term]) -> Columns:
    terms = wrappers.values()
    columns = (
        list(wrappers),
        [term.occurrences for term in terms],
        [t.to_json() for t in terms],
    )
    wrappers.clear()
    return columns


def _extract_batch(batch: pa.StructArray) -> Iterator[Columns]:
    @lru_cache(maxsize=_PAGES_PER_BATCH)
    def load_wrapper(wrapper_json: str) -> tuple[Term, set[str] | None]:
        wrapper = Term.from_json(wrapper_json)
        return wrapper, labels.get_retained_labels(wrapper)

    for start in range(0, len(batch), _PAGES_PER_BATCH):
        texts = []
        for row in batch[start : start + _PAGES_PER_BATCH].to_pylist():
            page, wrapper_json = parse(row["html"]), row["wrapper"]
            wrapper, retained_labels = (
                load_wrapper(wrapper_json)
                if wrapper_json
                else (Term.of_page(page), None)
            )
            if retained_labels is not None:
                labels.generalise_rare_labels(page, retained_labels)
            texts.append(extract_article_text(page, wrapper))
        yield texts, list(map(len, texts))
