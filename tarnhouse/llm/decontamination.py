"""Finding benchmark items inside documents, with built-in functions only.

1. Each item gets a window width by its size, and all its windows of that width are fingerprinted.
2. Windows of those widths slide over every document. Their SimHash blocks are looked up in a
   multi-index of the items' fingerprints, which finds every one within a Hamming radius.
3. A hit tells where the item would begin. The window of exactly the item's size is cut out there,
   and its similarity is the share of the item's shingle weight that it holds. A shingle weighs by
   its inverse frequency among the items, so a prompt that many items share counts for little.
4. An edited copy may lie outside the radius, so every shingle of a document is also looked up among
   the items' anchors: their rarest shingles, so many that no window reaches `threshold` without
   one. The best window around each anchor is verified in the same way.

So every item of which some window holds `threshold` is found, with its highest similarity. The
corpus is only scanned; what is shuffled are the confirmed matches.

Words are runs of letters and digits in lower case. Null texts and texts without words neither match
nor are matched. An item shorter than a shingle must occur whole. Documents with a null or repeated
id are judged each by its own text, and a repeated item counts once.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm import simhash
from tarnhouse.llm.columns import private_name, row_key
from tarnhouse.plans.joins import BROADCAST_BYTES, broadcast_if_small, lookup_join
from tarnhouse.plans.scratch import ScratchSpace, materialize

# Item sizes are rounded down to these window widths, which are odd so that votes can't tie.
# A longer item is covered by overlapping windows of the last width.
WIDTHS = (1, 3, 5, 7, 9, 13, 19, 27, 39)
_LONGEST_STRIDE = 4
# Shares of an item's weight that are closer than this count as equal.
_TOLERANCE = 1e-9

# Upper estimates of a row's size in a broadcast.
_ENTRY_BYTES = 64
_KEY_BYTES = 96


@dataclass(frozen=True)
class MatchConfig:
    """When a window counts as a copy of an item."""

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7


def find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per document and item in it: doc_id, item_id, similarity and first_word (from 0).

    Of equally similar windows, the first is reported.
    """
    matches = _compute_matches(docs, benchmark, matching)
    return matches.select("row.doc_id", "item_id", "similarity", "first_word")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per input row: doc_id, contaminated, n_items and the highest similarity, or 0."""
    per_document = (
        _compute_matches(docs, benchmark, matching)
        .groupBy("row")
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    return lookup_join(
        docs.select(row_key().alias("row")), per_document, ["row"]
    ).select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows that hold no item, with all their columns."""
    key = private_name("row")
    found = materialize(
        _compute_matches(docs, benchmark, matching).select("row").distinct().toDF(key)
    )
    found = broadcast_if_small(found, found.count() * _KEY_BYTES)
    return docs.join(found, row_key() == F.col(key), "left_anti")


def _compute_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """A benchmark whose index is too large to broadcast is cut into parts, with scans for each."""
    corpus = _with_words(docs.select(row_key().alias("row"), "text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        items = scratch.keep(_weighted_items(benchmark, matching))
        shortest_run = items.agg(F.min("run")).first()[0] or 1
        stride = min(max(shortest_run // 4, 1), _LONGEST_STRIDE)
        items = _with_window_width(items, stride, matching)
        sizes = dict(items.groupBy("width").agg(F.sum("index_bytes")).collect())
        # Parts are dealt by hash, so they are planned half full.
        parts = max(1, -(-2 * sum(sizes.values()) // BROADCAST_BYTES))
        found = []
        for part in range(parts):
            own = items.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part)
            windows = _find_candidate_windows(
                corpus, own, sorted(sizes) or [1], stride, matching
            )
            found.append(materialize(_select_best_windows(windows)))
    return reduce(DataFrame.unionByName, found)


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    split = texts.withColumn("words", words).drop("text")
    return split.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )


def _shingles(words: str, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, size), " ")
    )


def _weighted_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Each item with its shingles' `weights`, and the shortest `run` of words to be found."""
    key = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    items = _with_words(benchmark.select(key.alias("item"), "text").distinct())
    items = items.withColumn("size", F.size("words")).filter(F.col("size") > 0)
    shingles = items.select(
        "item",
        F.explode(F.array_distinct(_shingles("words", matching.shingle_words))).alias(
            "shingle"
        ),
    )
    rarity = shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    entries = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    weights = (
        lookup_join(shingles, rarity, ["shingle"])
        .groupBy("item")
        .agg(F.map_from_entries(entries).alias("weights"))
    )
    n_shingles = F.greatest(F.col("size") - matching.shingle_words + 1, F.lit(1))
    run = (
        F.col("size") - n_shingles + F.ceil(F.round(n_shingles * matching.threshold, 6))
    )
    derived = {"run": run, "total_weight": _total_weight(F.map_keys("weights"))}
    return items.join(weights, "item").drop("words").withColumns(derived)


def _with_window_width(
    items: DataFrame, stride: int, matching: MatchConfig
) -> DataFrame:
    """The widest window of which, at this stride, one always lies inside the item's `run`."""
    fitting = F.filter(
        F.lit(list(WIDTHS)), lambda width: width + stride - 1 <= F.col("run")
    )
    entries_per_window = simhash.BLOCKS * len(simhash.block_flip_masks(matching.radius))
    windows = (F.col("size") - F.col("width") + 1).cast("bigint")
    shingle_bytes = F.octet_length(F.array_join(F.map_keys("weights"), " "))
    return items.withColumn("width", F.array_max(fitting)).withColumn(
        "index_bytes",
        (windows * entries_per_window + F.col("size")) * _ENTRY_BYTES + shingle_bytes,
    )


def _build_index(items: DataFrame, widths: list[int], radius: int) -> DataFrame:
    """Every window of every item under each of its block keys, in one table per width."""
    starts = F.sequence(F.lit(0), F.col("size") - F.col("width"))
    table = (F.array_position(F.lit(widths), F.col("width")) - 1).cast("int")
    windows = items.select(
        F.xxhash64("item").alias("item_no"),
        "size",
        "hashes",
        table.alias("own_table"),
        F.explode(starts).alias("start"),
    )
    return (
        simhash.fingerprints(windows, widths)
        .filter(F.col("table") == F.col("own_table"))
        .withColumn(
            "key", F.explode(simhash.block_keys(F.col("fingerprint"), F.col("table")))
        )
        .withColumn("flip", F.explode(F.lit(simhash.block_flip_masks(radius))))
        .select(
            F.col("key").bitwiseXOR(F.col("flip")).alias("key"),
            F.col("start").alias("offset"),
            F.col("fingerprint").alias("item_fingerprint"),
            "item_no",
            "size",
        )
    )


def _find_candidate_windows(
    corpus: DataFrame,
    items: DataFrame,
    widths: list[int],
    stride: int,
    matching: MatchConfig,
) -> DataFrame:
    index_bytes = items.agg(F.sum("index_bytes")).first()[0] or 0
    index = broadcast_if_small(
        _build_index(items, widths, matching.radius), index_bytes
    )
    weights = items.select(
        F.xxhash64("item").alias("item_no"), "item", "weights", "total_weight"
    )
    weights = broadcast_if_small(weights, index_bytes)
    anchors = broadcast_if_small(_select_anchors(items, matching), index_bytes)

    last_start = F.greatest(F.size("hashes") - widths[0], F.lit(0))
    starts = F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    hits = (
        simhash.fingerprints(corpus.withColumn("start", starts), widths)
        .withColumn(
            "key", F.explode(simhash.block_keys(F.col("fingerprint"), F.col("table")))
        )
        .join(index, "key")
        .filter(distance <= matching.radius)
    )

    aligned = F.col("start") - F.col("offset")
    first_word = F.greatest(aligned, F.lit(0))
    passage = F.slice("words", first_word + 1, aligned + F.col("size") - first_word)
    candidates = hits.select(
        "row", "item_no", first_word.alias("first_word"), passage.alias("passage")
    )
    # A window holds no more of an item than the passage around it, so most passages end here.
    passages = _verify_passages(
        _extract_anchor_passages(anchors, corpus, matching).join(weights, "item_no"),
        matching,
    )
    windows = candidates.join(weights, "item_no"), _select_max_weight_windows(
        passages, matching
    )
    near, anchored = (
        _verify_passages(rows, matching).select(
            "row", "item.item_id", "first_word", "similarity"
        )
        for rows in windows
    )
    return near.unionByName(anchored)


def _select_anchors(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Each item's rarest shingles, until the rest weigh less than the threshold.

    An item shorter than a shingle needs none, as its fingerprints find every whole copy.
    """
    shingles = items.filter(F.col("size") >= matching.shingle_words).select(
        F.xxhash64("item").alias("item_no"),
        "size",
        "total_weight",
        F.explode("weights").alias("shingle", "weight"),
    )
    # Of shingles that are equally rare among the items, long ones tend to be rarer in a corpus.
    order = F.desc("weight"), F.length("shingle").desc(), "shingle"
    earlier = F.sum("weight").over(
        Window.partitionBy("item_no").orderBy(*order)
    ) - F.col("weight")
    key = _shingle_key(F.split("shingle", " "), F.lit(0), matching)
    return (
        shingles.withColumn("rest", 1 - earlier / F.col("total_weight"))
        .filter(F.col("rest") >= matching.threshold - _TOLERANCE)
        .select(key.alias("key"), "item_no", "size")
    )


def _shingle_key(words: Column, start: Column, matching: MatchConfig) -> Column:
    return F.xxhash64(
        *(F.get(words, start + place) for place in range(matching.shingle_words))
    )


def _extract_anchor_passages(
    anchors: DataFrame, corpus: DataFrame, matching: MatchConfig
) -> DataFrame:
    """For each anchor in a document, the passage that spans all item-sized windows holding it."""
    last_start = F.greatest(F.size("words") - matching.shingle_words, F.lit(0))
    first_word = F.greatest(
        F.col("start") + matching.shingle_words - F.col("size"), F.lit(0)
    )
    passage = F.slice(
        "words", first_word + 1, F.col("start") + F.col("size") - first_word
    )
    return (
        corpus.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("key", _shingle_key(F.col("words"), F.col("start"), matching))
        .join(anchors, "key")
        .select(
            "row",
            "item_no",
            "size",
            first_word.alias("first_word"),
            passage.alias("passage"),
        )
    )


def _select_max_weight_windows(passages: DataFrame, matching: MatchConfig) -> DataFrame:
    """Cut each passage down to the first item-sized window that holds the most of the item.

    As a window slides along, a shingle's share is added where it enters and taken off where it
    leaves. A repeated shingle enters only once its previous occurrence has left.
    """

    def steps(one: Column, no: Column) -> Column:
        previous = F.get("held", no - 1)
        enters = F.greatest(
            one["place"] + matching.shingle_words - F.col("size"),
            F.when(previous["shingle"] == one["shingle"], previous["place"] + 1),
            F.lit(0),
        )
        return F.array(
            F.struct(enters.alias("start"), one["share"].alias("change")),
            F.struct(
                (one["place"] + 1).alias("start"), (-one["share"]).alias("change")
            ),
        )

    def state(share: Column, best: Column, start: Column) -> Column:
        return F.struct(share.alias("share"), best.alias("best"), start.alias("start"))

    def slide(before: Column, step: Column) -> Column:
        share = before["share"] + step["change"]
        better = F.when(
            share > before["best"] + _TOLERANCE, state(share, share, step["start"])
        )
        return better.otherwise(state(share, before["best"], before["start"]))

    def placed(shingle: Column, place: Column) -> Column:
        share = F.try_element_at("weights", shingle) / F.col("total_weight")
        return F.struct(
            shingle.alias("shingle"), place.alias("place"), share.alias("share")
        )

    shingles = F.transform(_shingles("passage", matching.shingle_words), placed)
    held = F.sort_array(F.filter(shingles, lambda one: one["share"].isNotNull()))
    ordered = F.sort_array(F.flatten(F.transform("held", steps)))
    start = F.aggregate(ordered, state(F.lit(0.0), F.lit(0.0), F.lit(0)), slide)[
        "start"
    ]
    window = {
        "first_word": F.col("first_word") + F.col("start"),
        "passage": F.slice("passage", F.col("start") + 1, F.col("size")),
    }
    return (
        passages.withColumn("held", held).withColumn("start", start).withColumns(window)
    )


def _verify_passages(passages: DataFrame, matching: MatchConfig) -> DataFrame:
    """The passages that hold the threshold of their item's weight, with their `similarity`."""
    shared = F.array_intersect(
        F.map_keys("weights"), _shingles("passage", matching.shingle_words)
    )
    similarity = F.round(_total_weight(shared) / F.col("total_weight"), 9)
    # A plain filter would be pushed into the join, where its lambdas rule out generated code.
    passing = F.filter(F.array(similarity), lambda value: value >= matching.threshold)
    return passages.withColumn("similarity", F.explode(passing))


def _total_weight(shingles: Column) -> Column:
    return F.aggregate(
        shingles, F.lit(0.0), lambda total, one: total + F.col("weights")[one]
    )


def _select_best_windows(windows: DataFrame) -> DataFrame:
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("earliness")))
    return (
        windows.groupBy("row", "item_id")
        .agg(best.alias("best"))
        .select(
            "row",
            "item_id",
            "best.similarity",
            (-F.col("best.earliness")).alias("first_word"),
        )
    )
