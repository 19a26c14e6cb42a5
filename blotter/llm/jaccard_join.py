"""Exact Jaccard similarity self-join on word shingle sets, using set-relation skipping.

1. Order shingles rarest first and index each set by its prefix (prefix filtering).
2. Deduplicate identical sets and group likely similar sets into bounded-size cells. A cell has one
   entry per posting list, so large groups of near-duplicates do not produce long lists.
3. If a group spans many cells that are all close to one pivot set, every pair of members is
   guaranteed to match. Such a clique is indexed as a unit and never compared with itself.
4. Probe each posting list with block skipping. Cells that co-occur in enough lists are candidates.
5. Compare candidate cells through their pivots and derive the results for all members. Links are
   counted and reduced to a spanning forest locally, so matching pairs are never materialized.

Shingle order and cell assignment affect only performance, not results. Shingles are compared by
58-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import named_exprs
from blotter.llm import ragged
from blotter.llm.frames import (
    quoted_col,
    select_id_and_text,
    materialize_for_join,
    slice_text_batches,
    temp_column_name,
    rebatch_by_key,
    exclude_ids,
)
from blotter.llm.set_relations import Cell, JaccardThreshold, probe_posting_lists
from blotter.llm.shingle_sets import (
    LAST_RARE_TOKEN,
    compute_set_signatures,
    build_shingle_sets,
)
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup_join
from blotter.storage.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS, SIMILARITY = 5, 0.8
CELL_SETS, CELL_SHINGLES = 768, 1 << 20
_SAME_SET = ["digest", "digest_2"]
_CONTENT = ", ".join(f"{field} array<bigint>" for field in Cell._fields)


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    doc_id: str = "doc_id",
    text: str = "text",
    cell_sets: int = CELL_SETS,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, n_shingles, component_id, n_links` for each row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least `similarity`. `n_links` is a document's
    number of links, and `component_id` is the lowest id in its connected component.

    A text shorter than `shingle_words` words has one shingle; null, empty and blank texts have none
    and never match. Long texts are not truncated. Duplicate rows count as copies of each other, and
    different texts with the same id share their links. Rows with a null id are dropped. Other
    columns are ignored, and empty input returns no rows.
    """
    threshold = JaccardThreshold(similarity)
    texts = select_id_and_text(documents, doc_id, text).withColumn(
        "text_hash", F.xxhash64("text")
    )
    pack_cells = partial(_pack_cells, texts, words=shingle_words, threshold=threshold)
    sets = compute_set_signatures(texts, shingle_words, threshold)
    distinct_sets = materialize(
        sets.filter("size > 0")
        .groupBy(*_SAME_SET, "size", "family")
        .agg(*named_exprs(first="min(struct(id, text_hash))", copies="count(*)"))
        .select(*_SAME_SET, "size", "family", "first.*", "copies")
    )
    skewed_families = _find_skewed_families(distinct_sets, cell_sets)
    members = _assign_cells(distinct_sets, skewed_families)
    skewed_cells = pack_cells(members.filter("cells > 1"))
    cliques = materialize_for_join(
        skewed_cells.filter("clique IS NOT NULL").select("cell", "clique")
    )

    pairs = materialize(
        _find_candidate_pairs(
            _assign_cells(sets, skewed_families), members, cliques, threshold
        )
    )
    candidate_cells = pairs.selectExpr("explode(array(a, b)) AS cell").distinct()
    unskewed_cells = pack_cells(
        members.filter("cells IS NULL").join(candidate_cells, "cell", "left_semi")
    )
    links = _compare_cells(pairs, skewed_cells.union(unskewed_cells), threshold).union(
        _find_clique_links(skewed_cells)
    )
    return sets.join(
        _assign_components(materialize(links), distinct_sets), _SAME_SET, "left"
    ).selectExpr(
        "id AS doc_id",
        "bigint(size) AS n_shingles",
        "coalesce(component_id, id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", **options
) -> DataFrame:
    """Keep the lowest-id document in each `jaccard_join` component, preserving all columns.

    If several rows share that id, only one is kept. Rows with a null id are always kept.
    """
    duplicates, metrics = materialize_with_metrics(
        jaccard_join(documents, doc_id=doc_id, **options)
        .groupBy("doc_id")
        .agg(*named_exprs(stays="min(component_id) = doc_id", repeated="count(*) > 1"))
        .filter("repeated OR NOT stays"),
        repeated="count_if(stays)",
    )
    unique_df = exclude_ids(documents, doc_id, duplicates.select("doc_id"))
    if not metrics["repeated"]:
        return unique_df
    join_key = temp_column_name()
    repeated_ids = materialize_for_join(
        duplicates.filter("stays").select("doc_id").toDF(join_key)
    )
    deduplicated_df = documents.join(
        repeated_ids, quoted_col(doc_id) == F.col(join_key)
    ).dropDuplicates([join_key])
    return unique_df.union(deduplicated_df.drop(join_key))


def _find_skewed_families(distinct_sets: DataFrame, cell_sets: int) -> DataFrame:
    """Return each `family` too large for one cell, with the number of `cells` it needs."""
    num_cells_expr = (
        f"ceil(greatest(count(*) / {cell_sets}, sum(size) / {CELL_SHINGLES}))"
    )
    return materialize_for_join(
        distinct_sets.groupBy("family")
        .agg(*named_exprs(cells=num_cells_expr))
        .filter("cells > 1")
    )


def _assign_cells(sets: DataFrame, skewed_families: DataFrame) -> DataFrame:
    cell = F.expr("xxhash64(family, pmod(digest, coalesce(cells, 1)))")
    return sets.join(skewed_families, "family", "left").withColumn("cell", cell)


def _find_candidate_pairs(
    sets: DataFrame, members: DataFrame, cliques: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return candidate cell pairs `a, b`, including self-pairs but not pairs within a clique."""
    postings = sets.join(cliques, "cell", "left").selectExpr(
        "coalesce(clique, cell) AS cell",
        "size",
        "inline(arrays_zip(prefix, reaches)) AS (token, reach)",
    )
    # Only frequent tokens have enough postings to be worth pre-aggregating before the shuffle.
    frequent_postings = postings.filter(f"token > {LAST_RARE_TOKEN}").groupBy(
        "token", "cell"
    )
    cooccurrences = (
        postings.filter(f"token <= {LAST_RARE_TOKEN}")
        .unionByName(
            frequent_postings.agg(*named_exprs(size="min(size)", reach="max(reach)"))
        )
        .repartition("token")
        .sortWithinPartitions("token")
        .mapInArrow(
            partial(_count_cooccurrences, threshold=threshold),
            "a long, b long, met long, needed long",
        )
    )
    self_pairs = members.join(cliques, "cell", "left_anti").selectExpr(
        "cell", "cell", "1", "2"
    )
    pairs = (
        cooccurrences.union(self_pairs)
        .groupBy("a", "b")
        .agg(*named_exprs(enough="sum(met) >= min(needed)"))
    )
    pairs = pairs.filter("enough")
    for side in "ab":
        pairs = pairs.join(cliques.toDF("own_cell", side), side, "left")
        pairs = pairs.withColumn(side, F.coalesce("own_cell", side)).select("a", "b")
    return pairs


def _count_cooccurrences(
    batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch cell co-occurrence counts (`met`) and the minimum for a link (`needed`)."""
    sort_keys = [
        ("token", "ascending"),
        ("size_min", "ascending"),
        ("reach_max", "descending"),
    ]
    for batch in rebatch_by_key(batches, "token"):
        lengths = np.diff(ragged.run_offsets(batch["token"].to_numpy()))
        if lengths.max() == 1:
            continue
        postings = (
            pa.table(batch.filter(np.repeat(lengths > 1, lengths)))
            .group_by(["token", "cell"], use_threads=False)
            .aggregate([("size", "min"), ("reach", "max")])
            .sort_by(sort_keys)
        )
        tokens, cells, sizes, reaches = (
            np.asarray(column, np.int64) for column in postings.columns
        )
        for larger, smaller in probe_posting_lists(tokens, sizes, reaches):
            a, b = np.sort([cells[larger], cells[smaller]], axis=0)
            cooccurrences = pa.table(
                {"a": a, "b": b, "needed": threshold.least_shared(sizes[smaller])}
            )
            cooccurrences = cooccurrences.group_by(["a", "b"], use_threads=False)
            cooccurrences = cooccurrences.aggregate(
                [([], "count_all"), ("needed", "min")]
            )
            yield from cooccurrences.rename_columns(
                ["a", "b", "met", "needed"]
            ).to_batches()


def _pack_cells(
    texts: DataFrame, sets: DataFrame, words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Pack `sets` into one `cell, clique, content` row per cell, re-shingling only their texts."""
    sets = materialize_for_join(sets.select("id", "text_hash", "cell", "copies"))
    return materialize(
        texts.join(sets, ["id", "text_hash"])
        .repartition("cell")
        .dropDuplicates(["cell", "id", "text_hash"])
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_pack_cell_batches, words=words, threshold=threshold),
            f"cell bigint, clique bigint, content struct<{_CONTENT}>",
        )
    )


def _pack_cell_batches(
    batches: Iterator[pa.RecordBatch], words: int, threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(slice_text_batches(batches), "cell"):
        tokens, offsets = build_shingle_sets(batch["text"], words)
        keys, ids, copies = (
            batch[name].to_numpy() for name in ("cell", "id", "copies")
        )
        cell_offsets, cells = ragged.run_offsets(keys), []
        for start, stop in pairwise(cell_offsets):
            set_offsets = offsets[start : stop + 1]
            members = ids[start:stop], copies[start:stop]
            cells.append(
                Cell.of(
                    *members,
                    tokens[set_offsets[0] : set_offsets[-1]],
                    set_offsets - set_offsets[0],
                )
            )
        fields = [pa.array(field, pa.list_(pa.int64())) for field in zip(*cells)]
        yield pa.record_batch(
            {
                "cell": keys[cell_offsets[:-1]],
                "clique": pa.array(
                    [cell.clique(threshold) for cell in cells], pa.int64()
                ),
                "content": pa.StructArray.from_arrays(fields, Cell._fields),
            }
        )


def _find_clique_links(cells: DataFrame) -> DataFrame:
    """Return the links within each clique, in the same format as `_compare_cells`."""
    sets = cells.filter("clique IS NOT NULL").selectExpr(
        "clique", "inline(arrays_zip(content.ids, content.copies)) AS (id, copies)"
    )
    totals = sets.groupBy("clique").agg(
        *named_exprs(root="min(id)", documents="sum(copies)")
    )
    joined_df = sets.join(materialize_for_join(totals), "clique")
    return joined_df.selectExpr("id", "root", "documents - copies AS links")


def _compare_cells(
    pairs: DataFrame, cells: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the link count and lowest connected id for each linked set in each cell pair."""
    # The pairs are small but expensive to compare, so stop Spark from coalescing the partitions.
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        pairs.join(cells.selectExpr("cell AS a", "content AS ours"), "a")
        .repartition(num_partitions, "b")
        .join(cells.selectExpr("cell AS b", "content AS theirs"), "b")
        .selectExpr("a = b AS same", "ours", "theirs")
        .mapInArrow(
            partial(_find_links, threshold=threshold),
            "id bigint, root bigint, links bigint",
        )
    )


def _find_links(
    batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    def iter_links() -> Iterator[np.ndarray]:
        for batch in batches:
            cells = _unpack_cells(batch["ours"]), _unpack_cells(batch["theirs"])
            for is_self_pair, left, right in zip(batch["same"].to_pylist(), *cells):
                yield left.links(left if is_self_pair else right, threshold)

    for link_arrays in ragged.batch_arrays(filter(len, iter_links()), 1 << 16):
        yield pa.record_batch(
            list(np.concatenate(link_arrays).T), ["id", "root", "links"]
        )


def _unpack_cells(contents: pa.StructArray) -> Iterator[Cell]:
    fields = (ragged.from_lists(contents.field(name)) for name in Cell._fields)
    return map(Cell, *(np.split(values, offsets[1:-1]) for values, offsets in fields))


def _assign_components(links: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Compute `component_id` and `n_links` for sets that have duplicates or links."""
    nodes = materialize(connected_components(links.selectExpr("id AS a", "root AS b")))
    component_ids = nodes.groupBy("component").agg(
        *named_exprs(component_id="min(node)")
    )
    nodes = lookup_join(nodes, component_ids, ["component"]).selectExpr(
        "node AS id", "component_id"
    )
    return materialize_for_join(
        distinct_sets.join(
            links.groupBy("id").agg(*named_exprs(links="sum(links)")), "id", "left"
        )
        .filter("copies > 1 OR links > 0")
        .join(nodes, "id", "left")
        .selectExpr(
            *_SAME_SET,
            "coalesce(component_id, id) AS component_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
