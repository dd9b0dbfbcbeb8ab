"""Cluster near-duplicate documents by the similarity of their word shingle bags (multisets).

1. Compute a BagMinHash signature for every text. Deduplicate identical bags and give each an id.
2. Split the signatures into LSH bands. Bags that match in a band share a bucket.
3. Compare each bucket member with the bucket's centre. The connected components of the resulting
   links are the initial classes. This resolves even a huge cluster of near duplicates with about
   one comparison per document.
4. Compare members outside their centre's class with the rest of their bucket, in tiles (pairs of
   blocks) of bounded size. A tile returns only links that merge two classes, never all similar
   pairs. Buckets that are oversized only because their members share a passage are pruned first.

Every link is verified on the full bags, and bucket sizes are not capped. The result therefore
matches an all-pairs comparison, apart from LSH false negatives (see ``SimilarityConfig``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillbook.llm.bagminhash import (
    COMPONENT_TYPE,
    numbered,
    shingle_bags,
    signatures,
    weighted_jaccard,
)
from tillbook.llm.batches import chunk_texts
from tillbook.llm.columns import document_id, document_text
from tillbook.llm.components import connected_components
from tillbook.llm.id_sets import IdSet
from tillbook.operators.joins import join_lookup, join_stored_lookup
from tillbook.workspace import checkpoint, distribute_library, stored

_LINKS = pa.schema({"bag": pa.int64(), "other": pa.int64()})
_LINK_COLUMNS = "bag long, other long"
# The version is a hash of the text, which distinguishes rows that share a doc_id.
_ROW_KEY = ["doc_id", "version"]
# Per-row overhead added to the text size when sizing blocks. It bounds the pairs per tile.
_ROW_BYTES = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose weighted Jaccard similarity is at least ``threshold``.

    ``components`` is the signature length. The band size is the largest for which a pair exactly
    at the threshold is missed with probability at most ``max_miss``; more similar pairs are missed
    far less often. ``block_bytes`` bounds each side of a tile and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    components: int = 160
    max_miss: float = 5e-6
    block_bytes: int = 2 << 20

    @cached_property
    def band_size(self) -> int:
        """Number of signature components per LSH band."""
        for size in range(self.components, 0, -1):
            if (1 - self.threshold**size) ** (self.components // size) <= self.max_miss:
                return size
        raise ValueError(f"a threshold of {self.threshold} needs more components")

    @property
    def bands(self) -> int:
        """Number of LSH bands per signature."""
        return self.components // self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum matching components: five standard deviations below the mean at the threshold."""
        expected = self.components * self.threshold
        return expected - 5 * (expected * (1 - self.threshold)) ** 0.5


def duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per id: ``doc_id``, ``class_id`` (min id in its class), ``kept``, ``n_rows``.

    Words are compared verbatim and whitespace is ignored. Texts shorter than a shingle match only
    if their words are equal, and all null, empty and blank texts form one class. Rows that share
    an id count as one document, linked through any of its texts. Rows with a null id are not
    compared and share one result row, which has a null class and is kept.
    """
    distribute_library(documents.sparkSession)
    version = xxhash64(document_text()).alias("version")
    texts = documents.select(document_id(), version, document_text())
    schema = "doc_id long, version long, digest binary, signature binary"
    signatures_df = stored(
        texts.dropna().mapInArrow(partial(_compute_signatures, similarity), schema),
        "signatures",
    )
    bags = _deduplicate_bags(signatures_df)
    doc_bags = checkpoint(
        signatures_df.join(bags.select("digest", "bag"), "digest")
        .select("doc_id", "bag")
        .unionByName(
            texts.select("doc_id").filter("doc_id IS NULL"), allowMissingColumns=True
        )
    )
    ids = doc_bags.groupBy("doc_id").agg(
        F.min("bag").alias("class_id"), count("*").alias("n_rows")
    )
    id_links = join_lookup(doc_bags, ids.filter("n_rows > 1"), ["doc_id"]).select(
        "bag", "class_id"
    )

    members = _get_bucket_members(bags, similarity)
    candidates = _get_candidate_texts(texts, bags, members)
    star_components = connected_components(
        id_links.union(_star_links(members, candidates, similarity))
    )
    labelled_candidates = _relabel_by_component(
        candidates.withColumn("class_id", col("bag")), star_components
    )
    members_to_compare = _select_members_to_compare(
        members, labelled_candidates, similarity
    )
    tile_components = connected_components(
        _tile_links(members_to_compare, candidates, similarity)
    )

    classes = _relabel_by_min_doc_id(
        checkpoint(
            _relabel_by_component(
                _relabel_by_component(ids, star_components), tile_components
            )
        )
    )
    return classes.selectExpr(
        "doc_id", "class_id", "doc_id <=> class_id AS kept", "n_rows"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each duplicate class, with all its columns.

    If several rows share that id, keep one whose text sorts first. Rows with a null id are all kept.
    """
    classes = duplicate_classes(documents, similarity)
    affected = checkpoint(
        classes.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    result = IdSet(affected).others(documents)
    duplicate_ids = IdSet(affected.filter("kept"))
    if not duplicate_ids:
        return result
    versions = duplicate_ids.members(documents)
    deduplicated = versions.groupBy("doc_id").agg(
        min_by(struct("*"), document_text()).alias("row")
    )
    return result.union(deduplicated.select("row.*"))


def _deduplicate_bags(signatures_df: DataFrame) -> DataFrame:
    """Return each distinct bag with a unique id, ``bag``, and the key of a representative row."""
    bags = signatures_df.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("doc_id"), min_by("version", "doc_id").alias("version")
    )
    return stored(bags.withColumn("bag", monotonically_increasing_id()), "bags")


def _relabel_by_min_doc_id(classes: DataFrame) -> DataFrame:
    """Replace each ``class_id``, currently a bag id, with the smallest ``doc_id`` in its class."""
    multi_doc_classes = (
        classes.groupBy("class_id")
        .agg(F.min("doc_id").alias("least"), count("*").alias("n_ids"))
        .filter("n_ids > 1")
    )
    joined = join_lookup(classes, multi_doc_classes.drop("n_ids"), ["class_id"], "left")
    return joined.withColumn("class_id", coalesce("least", "doc_id")).drop("least")


def _relabel_by_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``class_id`` that is linked to a lower one with its connected component id."""
    joined = rows.join(components.toDF("class_id", "component"), "class_id", "left")
    return joined.withColumn("class_id", coalesce("component", "class_id")).drop(
        "component"
    )


def _get_bucket_members(bags: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``band``, ``bag`` and ``centre`` for LSH buckets with multiple members.

    A bucket's centre is the member with the most collisions across all its buckets. Among edited
    copies, this is the one closest to the original, which most of the others match.
    """
    band_bytes = similarity.band_size * COMPONENT_TYPE.itemsize
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    banded = bags.select("bag", posexplode(array(*bucket_keys)).alias("band", "bucket"))
    collision_counts = (
        banded.groupBy("bucket").agg((count("*") - 1).alias("met")).filter("met > 0")
    )
    members = checkpoint(
        join_lookup(banded, collision_counts, ["bucket"]).withColumn(
            "met", F.sum("met").over(Window.partitionBy("bag"))
        )
    )
    centres = members.groupBy("bucket").agg(
        F.max(struct("met", "bag"))["bag"].alias("centre")
    )
    return checkpoint(join_lookup(members.drop("met"), centres, ["bucket"]))


def _get_candidate_texts(
    texts: DataFrame, bags: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``bag``, one ``text``, ``signature`` and ``n_bytes`` for bags that share a bucket."""
    candidate_bags = checkpoint(
        bags.drop("digest").join(members.select("bag").distinct(), "bag")
    )
    n_bytes = octet_length("text").cast("long") + _ROW_BYTES
    candidates = (
        IdSet(candidate_bags)
        .members(texts)
        .dropDuplicates(_ROW_KEY)
        .join(candidate_bags, _ROW_KEY)
    )
    return stored(
        candidates.select("bag", "text", "signature", n_bytes.alias("n_bytes")),
        "candidates",
    )


def _star_links(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links from bucket members (``bag``) to their centres (``other``)."""
    pairs = (
        members.filter("bag != centre").selectExpr("bag", "centre AS other").distinct()
    )
    texts = candidates.select("bag", "text")
    return (
        pairs.join(texts, "bag")
        .join(texts.toDF("other", "other_text"), "other")
        .mapInArrow(partial(_verify_pairs, similarity), _LINK_COLUMNS)
    )


def _select_members_to_compare(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select members to compare in tiles, flagging those in their centre's class as ``settled``."""
    classes = checkpoint(candidates.select("bag", "class_id", "n_bytes"))
    non_centres = checkpoint(
        members.filter("bag != centre")
        .join(classes.selectExpr("bag AS centre", "class_id AS centre_class"), "centre")
        .join(classes, "bag")
        .withColumn("settled", col("class_id") == col("centre_class"))
        .drop("centre", "centre_class")
    )
    is_oversized = col("count") * _ROW_BYTES > similarity.block_bytes
    large_buckets = checkpoint(
        non_centres.filter("NOT settled").groupBy("bucket").count().filter(is_oversized)
    )
    if large_buckets.isEmpty():
        return non_centres
    large_bucket_members = join_stored_lookup(
        non_centres, large_buckets, ["bucket"], "left_semi"
    )
    signatures_df = candidates.join(
        large_bucket_members.select("bag").distinct(), "bag"
    )
    pruned_members = large_bucket_members.join(
        _find_unmatchable_ids(signatures_df, similarity), "bag", "left_anti"
    )
    small_bucket_members = join_stored_lookup(
        non_centres, large_buckets, ["bucket"], "left_anti"
    )
    return checkpoint(small_bucket_members.unionByName(pruned_members))


def _find_unmatchable_ids(
    signatures_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the bag ids that cannot match any other input bag, without pairwise comparisons.

    Signatures are split into chunks of two components. Each chunk unique to a signature implies at
    least one mismatch with every other signature, so a signature with more unique chunks than the
    allowed number of mismatches has no match.
    """
    chunk_bytes = 2 * COMPONENT_TYPE.itemsize
    n_chunks = similarity.components // 2
    chunk_keys = transform(
        sequence(lit(0), lit(n_chunks - 1)),
        lambda i: xxhash64(i, substring("signature", i * chunk_bytes + 1, chunk_bytes)),
    )
    return (
        signatures_df.select("bag", explode(chunk_keys).alias("couple"))
        .groupBy("couple")
        .agg(F.min("bag").alias("bag"), count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("bag")
        .count()
        .filter(col("count") > similarity.components - similarity.least_agreement)
    )


def _count_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count the blocks of unsettled and settled members in each bucket with multiple classes."""
    return (
        members.groupBy("bucket")
        .agg(
            (F.min("class_id") < F.max("class_id")).alias("mixed"),
            expr(
                f"ceil(sum(if(settled, 0, n_bytes)) / {similarity.block_bytes}) AS n_open"
            ),
            expr(
                f"ceil(sum(if(settled, n_bytes, 0)) / {similarity.block_bytes}) AS n_settled"
            ),
        )
        .filter("mixed")
    )


def _tile_links(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links between classes that share a bucket.

    Unsettled members are hashed into a bucket's first blocks and settled members into the rest.
    Each unsettled block forms a tile with itself and with each later block. Settled members are
    already connected, so they are not compared with each other.
    """
    block_expr = (
        "if(settled, n_open, 0) + pmod(xxhash64(bag), if(settled, n_settled, n_open))"
    )
    partner_expr = "explode(sequence(0, n_open + if(settled, 0, n_settled) - 1))"
    tile_keys = ["bucket", "band", "first_block", "second_block"]
    return (
        join_lookup(members, _count_blocks(members, similarity), ["bucket"])
        .selectExpr("*", f"{block_expr} AS block", f"{partner_expr} AS partner")
        .select(
            *("bucket", "band", "bag", "class_id", "block"),
            least("block", "partner").alias("first_block"),
            greatest("block", "partner").alias("second_block"),
        )
        .join(candidates.drop("n_bytes"), "bag")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "block")
        .mapInArrow(
            partial(_link_tiles, similarity, itemgetter(*tile_keys)), _LINK_COLUMNS
        )
    )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, signature_bytes = [], []
        for texts in chunk_texts(batch["text"], 1 << 19):
            bags = shingle_bags(texts, similarity.shingle_words)
            digests += map(xxhash.xxh3_128_digest, bags)
            signature_bytes += map(
                np.ndarray.tobytes, signatures(bags, similarity.components)
            )
        keys = {name: batch[name] for name in _ROW_KEY}
        yield pa.record_batch({**keys, "digest": digests, "signature": signature_bytes})


def _iter_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    for chunk in chunk_texts(texts):
        yield from map(numbered, shingle_bags(chunk, similarity.shingle_words))


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            _iter_shingle_sets(batch["text"], similarity),
            _iter_shingle_sets(batch["other_text"], similarity),
        )
        scores = np.array([weighted_jaccard(left, [right])[0] for left, right in pairs])
        yield batch.select(_LINKS.names).filter(scores >= similarity.threshold)


def _link_tiles(
    similarity: SimilarityConfig, tile_of: itemgetter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch.slice(start, 256).to_pylist()
    )
    tiles = (list(tile) for _, tile in groupby(rows, tile_of))
    links = (link for tile in tiles for link in _find_spanning_links(tile, similarity))
    for chunk in batched(links, 10_000):
        yield pa.record_batch([list(ids) for ids in zip(*chunk)], _LINKS)


def _find_spanning_links(
    tile: list[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield verified links that form a spanning forest of the tile's class similarity graph."""
    class_ids = np.array([row["class_id"] for row in tile])
    candidate_pairs = dict(_find_candidate_pairs(tile, class_ids, similarity))
    if not candidate_pairs:
        return
    row_indices = np.unique(
        np.concatenate([list(candidate_pairs), *candidate_pairs.values()])
    ).tolist()
    shingle_sets = dict(
        zip(
            row_indices,
            _iter_shingle_sets(
                pa.array([tile[i]["text"] for i in row_indices]), similarity
            ),
        )
    )
    for i, neighbours in candidate_pairs.items():
        neighbours = neighbours[class_ids[neighbours] != class_ids[i]]
        if not len(neighbours):
            continue
        scores = weighted_jaccard(
            shingle_sets[i], [shingle_sets[j] for j in neighbours.tolist()]
        )
        matched_classes = np.unique(
            class_ids[neighbours[scores >= similarity.threshold]]
        )
        class_ids[np.isin(class_ids, matched_classes)] = class_ids[i]
        yield from ((class_ids[i].item(), other) for other in matched_classes.tolist())


def _find_candidate_pairs(
    tile: list[dict], class_ids: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices from the first block, each with its candidate matches in the second.

    Candidates are later rows with a similar signature and a different class. Pairs that also match
    in an earlier band are skipped, because that band's bucket handles them.
    """
    signature_matrix = np.frombuffer(
        b"".join(row["signature"] for row in tile), COMPONENT_TYPE
    )
    signature_matrix = signature_matrix.reshape(len(tile), similarity.components)
    prior_bands_shape = (tile[0]["band"], similarity.band_size)
    second_block_start = sum(row["block"] < row["second_block"] for row in tile)
    for i in range(sum(row["block"] == row["first_block"] for row in tile)):
        start = max(i + 1, second_block_start)
        other_indices = start + np.flatnonzero(class_ids[start:] != class_ids[i])
        matches = signature_matrix[other_indices] == signature_matrix[i]
        similar = np.flatnonzero(matches.sum(axis=1) >= similarity.least_agreement)
        if len(similar):
            by_band = matches[
                similar, : prior_bands_shape[0] * prior_bands_shape[1]
            ].reshape(len(similar), *prior_bands_shape)
            if len(unseen := similar[~by_band.all(axis=2).any(axis=1)]):
                yield i, other_indices[unseen]
