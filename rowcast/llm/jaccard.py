"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

1. Deduplicate identical shingle sets.
2. Prune sets with too many exclusive shingles to match any other set. This removes most of a corpus.
3. Sort each remaining set's shingles by ascending frequency, and partition the sets into cells of bounded size so
   that similar sets usually share a cell.
4. Use ``SetSimilarityJoin`` to join each cell with itself and with every cell that shares a prefix shingle with it.
   Each cell pair returns a spanning forest and link counts, never the matching pairs themselves.
5. Merge the forests into connected components.

Cell assignment only affects shuffle volume. Every linked pair is evaluated in exactly one cell pair, regardless of
how the sets are partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.llm.batches import from_lists
from rowcast.llm.components import connected_components
from rowcast.llm.frames import (
    broadcast_if_small,
    ceil_div,
    select_id_and_text,
    join_skewed,
    settle,
)
from rowcast.llm.set_join import SetSimilarityJoin
from rowcast.llm.shingles import count_exclusive_shingles, set_digests, shingle_sets

MAX_SHINGLES_PER_CELL = 1_000_000
# Fixed cost per set, added to its shingle count when sizing cells. It limits a cell to about 2,000 sets.
SET_OVERHEAD = 500


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    count_links: bool = False,
    cell_shingles: int = MAX_SHINGLES_PER_CELL,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``n_copies`` and ``n_rows``.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. ``component_id`` is the smallest id in the connected component, and ``n_copies`` counts the
    documents with an identical set. ``count_links`` adds ``n_links``, the number of documents linked to this one.
    This requires comparing all pairs in a near-duplicate group, whereas computing only the components skips pairs
    that are already connected.

    Texts that are null or have no words are never linked. Rows with the same id are treated as one document, using
    one deterministically chosen text, and are counted in ``n_rows``. Rows with a null id are dropped. Other columns
    are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    texts = select_id_and_text(docs).dropna()
    by_id = set_digests(texts, words).groupBy("doc_id")
    documents = by_id.agg(
        F.min(F.struct("digest", "size")).alias("set"), F.count("*").alias("n_rows")
    )
    documents = settle(documents.select("doc_id", "set.*", "n_rows"))
    by_set = documents.filter("size > 0").groupBy("digest", "size")
    sets = settle(
        by_set.agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
            F.max("n_rows").alias("most_rows"),
        )
    )

    ordered_sets = settle(
        _order_shingles(
            texts, _filter_candidate_sets(texts, sets, words, percent), words, percent
        )
    )
    clusters = (
        None
        if count_links
        else _cluster_oversized_buckets(ordered_sets, percent, cell_shingles)
    )
    forests = settle(
        _join_cell_pairs(
            _replicate_to_cell_pairs(
                _assign_cells(ordered_sets, clusters, cell_shingles), percent
            ),
            percent,
        )
    )
    edges = forests.select("set_id", "root")
    roots = connected_components(
        edges if clusters is None else edges.union(clusters)
    ).toDF("set_id", "root")

    set_results = sets.select("digest", "set_id", "copies").join(
        roots, "set_id", "left"
    )
    copies = F.coalesce("copies", F.lit(1))
    component_id = F.coalesce("root", "set_id", "doc_id")
    columns = [
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        copies.alias("n_copies"),
        "n_rows",
    ]
    if count_links:
        set_results = set_results.join(
            forests.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        columns.append((copies - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    doc_results = join_skewed(
        documents.filter("size > 0"), settle(set_results), "digest", "copies"
    )
    return doc_results.unionByName(
        documents.filter("size = 0"), allowMissingColumns=True
    ).select("doc_id", *columns)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest ``doc_id`` per connected component.

    All columns are preserved, and rows with a null id are kept.
    """
    components = jaccard_join(docs, words, percent)
    is_representative = F.col("doc_id") == F.col("component_id")
    affected_ids = settle(
        components.filter(~is_representative | (F.col("n_rows") > 1)).select(
            "doc_id", is_representative.alias("stays")
        )
    )
    unaffected_docs = _join_on_doc_id(docs, affected_ids, "anti")
    repeated_ids = affected_ids.filter("stays")
    return (
        unaffected_docs
        if repeated_ids.count() == 0
        else unaffected_docs.union(
            _join_on_doc_id(docs, repeated_ids, "semi").dropDuplicates(["doc_id"])
        )
    )


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_ids = broadcast_if_small(ids.select("doc_id")).alias("listed")
    return docs.alias("docs").join(
        lookup_ids, F.col("docs.doc_id") == F.col("listed.doc_id"), how
    )


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a set must share with another set to match it."""
    return ceil_div(percent * F.col("size"), 100)


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, words: int, percent: int
) -> DataFrame:
    """Drop sets that have too many exclusive shingles to match any other set.

    The check compares about 1.5 times the minimum number of shingles needed to rule out a set.
    """
    total_shingles = sets.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    exclusive_counts = count_exclusive_shingles(
        texts, words, min(1.5 * (100 - percent) / 100 + 0.01, 1), total_shingles
    )
    sets_with_counts = sets.join(
        exclusive_counts.withColumnRenamed("doc_id", "set_id"), "set_id", "left"
    )
    # The count for a duplicate id may span several texts, so it cannot be used for pruning.
    reliable_count = F.when(F.col("most_rows") == 1, F.col("private"))
    candidates = sets_with_counts.filter(
        F.col("size") - F.coalesce(reliable_count, F.lit(0)) >= _min_overlap(percent)
    )
    return settle(candidates.select("set_id", "digest", "size", "copies"))


def _order_shingles(
    texts: DataFrame, sets: DataFrame, words: int, percent: int
) -> DataFrame:
    """Return each set's shared ``shingles``, rarest first, and two bucket keys in ``homes``.

    The bucket keys are the minimum and maximum hash among the set's shingles of near-median frequency, so its near
    duplicates are likely to have the same keys. This excludes rare shingles, which come from document-specific
    edits, and frequent ones, which are boilerplate.
    """
    set_lookup = broadcast_if_small(sets)
    shingled = shingle_sets(
        texts.join(set_lookup, F.col("doc_id") == F.col("set_id"), "semi"), words
    )
    candidates = shingled.withColumnRenamed("doc_id", "set_id").join(
        set_lookup, ["set_id", "digest"], "semi"
    )
    postings = settle(candidates.select("set_id", "shingles")).select(
        "set_id", F.explode("shingles").alias("shingle")
    )
    shared_postings = join_skewed(
        postings,
        settle(postings.groupBy("shingle").count().filter("count > 1")),
        "shingle",
    )
    entries = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    set_entries = (
        shared_postings.groupBy("set_id")
        .agg(entries.alias("entries"))
        .join(set_lookup, "set_id")
    )

    median_count = F.get("entries", (F.size("entries") / 2).cast("int"))["count"]
    typical_shingles = F.filter(
        "entries",
        lambda entry: entry["count"].between(median_count / 2, median_count * 2),
    )["shingle"]
    shingles = F.array_distinct("entries.shingle")
    ordered_sets = set_entries.select(
        "set_id",
        "size",
        "copies",
        shingles.alias("shingles"),
        typical_shingles.alias("typical"),
    )
    bucketed = ordered_sets.withColumn(
        "homes", F.array(F.array_min("typical"), F.array_max("typical"))
    ).drop("typical")
    return bucketed.filter(F.size("shingles") >= _min_overlap(percent))


def _find_oversized_groups(sets: DataFrame, key: str, cell_shingles: int) -> DataFrame:
    """Return the values of ``key`` whose sets exceed one cell, with the number of cells needed in ``parts``."""
    num_cells = ceil_div(F.sum(F.size("shingles") + SET_OVERHEAD), cell_shingles)
    return settle(sets.groupBy(key).agg(num_cells.alias("parts")).filter("parts > 1"))


def _salted_cell_id() -> Column:
    return F.xxhash64(
        "home", F.pmod(F.xxhash64("set_id", "home"), F.coalesce("parts", F.lit(1)))
    )


def _cluster_oversized_buckets(
    ordered_sets: DataFrame, percent: int, cell_shingles: int
) -> DataFrame | None:
    """Return ``set_id`` and ``cluster`` for sets in buckets that span multiple cells, or None if no bucket does.

    Each of those cells is only self-joined. A set is assigned to a cell in each of its two buckets, so the verified
    links connect nearly all of a large near-duplicate group at a cost linear in its size.
    """
    bucketed = ordered_sets.withColumn("home", F.explode("homes"))
    oversized_buckets = _find_oversized_groups(bucketed, "home", cell_shingles)
    if oversized_buckets.count() == 0:
        return None
    cells = bucketed.join(broadcast_if_small(oversized_buckets), "home").withColumns(
        {"cell": _salted_cell_id(), "other": _salted_cell_id()}
    )
    roots = connected_components(
        _join_cell_pairs(cells, percent).select("set_id", "root")
    )
    return settle(
        roots.union(roots.select("root", "root").distinct()).toDF("set_id", "cluster")
    )


def _assign_cells(
    ordered_sets: DataFrame, clusters: DataFrame | None, cell_shingles: int
) -> DataFrame:
    """Assign each set a ``cell``. Clusters that span multiple cells get dedicated cells, tagged with ``cluster``."""
    assigned = ordered_sets.withColumn("cluster", F.lit(None).cast("bigint"))
    if clusters is not None:
        oversized_clusters = _find_oversized_groups(
            ordered_sets.join(broadcast_if_small(clusters), "set_id"),
            "cluster",
            cell_shingles,
        )
        members = settle(
            clusters.join(broadcast_if_small(oversized_clusters), "cluster", "semi")
        )
        assigned = ordered_sets.join(broadcast_if_small(members), "set_id", "left")
    bucket_key = F.when(F.col("cluster").isNull(), F.col("homes")[0]).otherwise(
        F.xxhash64("cluster")
    )
    assigned = assigned.withColumn("home", bucket_key)
    with_cell_counts = assigned.join(
        broadcast_if_small(_find_oversized_groups(assigned, "home", cell_shingles)),
        "home",
        "left",
    )
    return with_cell_counts.select(
        "set_id",
        "size",
        "copies",
        "shingles",
        "cluster",
        _salted_cell_id().alias("cell"),
    )


def _replicate_to_cell_pairs(cells: DataFrame, percent: int) -> DataFrame:
    """Replicate each set for every ``other`` cell, including its own, that may contain a match outside its cluster.

    This uses prefix filtering: the first shingle shared by two matching sets is in the probe prefix of both and in
    the index prefix of at least one.
    """
    num_shingles = F.size("shingles")
    probe_prefix = F.slice(
        "shingles", 1, (num_shingles - _min_overlap(percent) + 1).cast("int")
    )
    last_indexed = num_shingles - ceil_div(2 * percent * F.col("size"), 100 + percent)
    unit = (
        F.when(F.col("cluster").isNull(), F.col("cell"))
        .otherwise(F.xxhash64("cluster"))
        .alias("unit")
    )
    prefixes = cells.select(
        "set_id",
        "cell",
        unit,
        last_indexed.alias("last_indexed"),
        probe_prefix.alias("probed"),
    )
    entries = prefixes.select("*", F.posexplode("probed").alias("position", "shingle"))
    postings = entries.groupBy("shingle", "unit", "cell").agg(
        F.collect_list("set_id").alias("probing"),
        F.collect_list(
            F.when(F.col("position") <= F.col("last_indexed"), F.col("set_id"))
        ).alias("indexed"),
    )

    # Join on units first, then expand to cells. A cluster is one unit, so its cells are never paired with each other.
    postings = settle(postings)
    other_cells = postings.select("shingle", "unit", "cell", F.size("indexed") > 0)
    other_cells = other_cells.toDF("shingle", "other_unit", "other", "other_indexed")
    other_units = other_cells.select("shingle", "other_unit").distinct()
    pairs = (
        postings.join(other_units, "shingle")
        .filter("unit <> other_unit")
        .join(other_cells, ["shingle", "other_unit"])
    )
    replica_ids = F.when(F.col("other_indexed"), F.col("probing")).otherwise(
        F.col("indexed")
    )
    replicas = pairs.groupBy("cell", "other").agg(
        F.array_distinct(F.flatten(F.collect_set(replica_ids))).alias("visitors")
    )
    replicas = settle(replicas.select(F.explode("visitors").alias("set_id"), "other"))

    self_join_rows = cells.filter(F.col("cluster").isNull()).withColumn(
        "other", F.col("cell")
    )
    return self_join_rows.unionByName(
        cells.join(broadcast_if_small(replicas), "set_id")
    )


def _join_cell_pairs(cell_pairs: DataFrame, percent: int) -> DataFrame:
    """Run the similarity join within each cell pair, returning one row per cell pair and linked set.

    Each row has the ``set_id``, the smallest reachable id (``root``) and the number of linked documents (``links``).
    """

    def join_cell_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("set_id", "ascending")])
        ids, sizes, copies, sides = (
            table[name].to_numpy() for name in ("set_id", "size", "copies", "side")
        )
        roots = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for set_index, neighbors in SetSimilarityJoin(
            sizes, *from_lists(table["shingles"]), percent
        ).links():
            # When joining two different cells, skip same-cell pairs; that cell's self-join handles them.
            neighbors = neighbors[sides[neighbors] == -sides[set_index]]
            link_counts[set_index] += copies[neighbors].sum()
            link_counts[neighbors] += copies[set_index]
            roots_to_merge = np.append(roots[neighbors], roots[set_index])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"set_id": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    cell, other_cell = F.col("cell"), F.col("other")
    side = F.when(cell < other_cell, -1).when(cell > other_cell, 1).otherwise(0)
    pair_keys = [
        F.least(cell, other_cell).alias("low"),
        F.greatest(cell, other_cell).alias("high"),
    ]
    keyed = cell_pairs.select(
        *pair_keys, side.alias("side"), "set_id", "size", "copies", "shingles"
    )
    return keyed.groupBy("low", "high").applyInArrow(
        join_cell_pair, "set_id long, root long, links long"
    )
