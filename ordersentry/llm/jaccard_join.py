"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents are compared in tiles of similar set sizes. Within a tile, each set is hashed into a
bitmap. The Hamming distance between two bitmaps gives an upper bound on the overlap (Sandes,
Teodoro and Melo, 2020), and only pairs that could still reach the threshold are verified by
intersecting their sorted arrays.

Blocking on size bands alone would still compare all pairs in a band, so tiles are also blocked by
leader. With shingles ordered by ascending corpus frequency, two similar sets must share one of
their first few shingles, and the later the first shared shingle occurs, the smaller a matching set
has to be (the prefix and position filters). A shingle's leader is the smallest set with that
shingle in its prefix, and a document is assigned to the leaders within its size bound. Common
boilerplate sorts last and so generates no candidate pairs. No step introduces false negatives.

Shingles are stored as 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersentry.llm.batches import (
    run_start_mask,
    lengths_to_offsets,
    split_words,
    window_hashes,
)
from ordersentry.llm.census import Shards, HashOccurrences, lookup_frequencies
from ordersentry.llm.components import connected_components
from ordersentry.llm.frames import (
    skew_join_groups,
    one_row_per_key,
    row_key,
    stored,
    materialise_result,
)

# Cells that exceed either limit are split into chunks; a tile holds two chunks.
CHUNK_DOCUMENTS = 512
CHUNK_SHINGLES = 1 << 20

_BITS_PER_SHINGLE = 8
# A prefix token is a shingle hash whose lowest bits are replaced by a size band.
_BAND_MASK = 63
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shared binary, prefix array<long>, "
    "largest_partners array<long>"
)
_PAIR_SCHEMA = "node long, parent long, jaccard double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in ``words`` and minimum Jaccard similarity in ``percent`` for a match.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle width yields one shingle. A null text or one without words has none and never matches.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns one row per input row, with ``doc_id``, ``n_shingles`` and ``component_id`` (the
    smallest id in the component). Rows with the same id share a component. A row with a null id
    matches nothing and has a null component. Texts are never truncated, other columns are ignored,
    and empty input yields no rows.

    Pairs already known to be in the same component are skipped, so the cost of a large cluster is
    proportional to its size times the few members that match nothing in their own chunk.
    """

    def build_clusters() -> DataFrame:
        profiles = _build_shingle_profiles(docs, similarity)
        sets, duplicate_edges = _deduplicate_sets(profiles)
        roots = _find_components(sets, duplicate_edges, similarity.percent).toDF(
            "doc_id", "root"
        )
        labelled = profiles.select("doc_id", "n_shingles").join(roots, "doc_id", "left")
        return labelled.withColumn("component_id", F.coalesce("root", "doc_id")).drop(
            "root"
        )

    return materialise_result(docs.sparkSession, build_clusters)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs as ``doc_id``, the smaller ``other_id`` and their ``jaccard``.

    Documents with identical sets are paired with the one that has the smallest id, which represents
    them in all other pairs. Edge cases are handled as in ``cluster_near_duplicates``.
    """

    def build_pairs() -> DataFrame:
        sets, duplicate_edges = _deduplicate_sets(
            _build_shingle_profiles(docs, similarity)
        )
        members = _cell_members(sets).withColumn("settled", F.lit(False))
        matches = _compare_tiles(
            _grid_tiles(members), sets, similarity.percent, every_pair=True
        )
        edges = matches.union(duplicate_edges.withColumn("jaccard", F.lit(1.0)))
        return edges.distinct().toDF("doc_id", "other_id", "jaccard")

    return materialise_result(docs.sparkSession, build_pairs)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each cluster's lowest-id document with all its columns. Duplicate rows are kept once."""
    representatives = cluster_near_duplicates(docs, similarity).filter(
        "doc_id <=> component_id"
    )
    keys = docs.select(row_key("doc_id", "text").alias("key"))
    retained_keys = keys.join(
        representatives, F.expr("key.id <=> doc_id"), "left_semi"
    ).distinct()
    return one_row_per_key(docs, row_key("doc_id", "text"), retained_keys).select(
        "row.*"
    )


def _build_shingle_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's set size, plus its shingles unless too many are unique to allow a match."""
    shards = Shards.of(docs)
    frequencies = shards.census(
        lambda shard: HashOccurrences(
            np.concatenate(_shingle_sets(shard, similarity.words))
        )
    )
    profile_fn = partial(_profile_shard, similarity=similarity)
    return stored(shards.revisit(frequencies, profile_fn, _PROFILE_SCHEMA))


def _deduplicate_sets(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one profile per distinct set, with its smallest id, and edges from its duplicates."""
    candidates = profiles.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    first_aggs = [
        F.first(name).alias(name) for name in profiles.drop("doc_id", "digest").columns
    ]
    sets = stored(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"), *first_aggs
        )
    )
    duplicate_sets = sets.filter("holders > 1").selectExpr(
        "digest", "holders", "doc_id AS parent"
    )
    nodes = candidates.selectExpr("digest", "doc_id AS node")
    duplicate_edges = skew_join_groups(
        nodes, duplicate_sets, "digest", "holders", "node"
    ).filter("node <> parent")
    return sets, duplicate_edges.select("node", "parent")


def _find_components(
    sets: DataFrame, duplicate_edges: DataFrame, percent: int
) -> DataFrame:
    members = _cell_members(sets)
    edges = stored(_compare_tiles(_chunk_tiles(members), sets, percent)).drop("jaccard")
    roots = connected_components(edges.union(duplicate_edges))

    # In multi-chunk cells, cross-chunk pairs still need comparing unless both documents
    # are already in the cell's largest component.
    multi_chunk = members.filter("chunks > 1")
    if multi_chunk.isEmpty():
        return roots
    multi_chunk = multi_chunk.join(roots.toDF("label", "root"), "label", "left")
    multi_chunk = stored(multi_chunk.withColumn("label", F.coalesce("root", "label")))
    component_sizes = multi_chunk.groupBy("cell", "label").count()
    largest_components = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "label"))["label"].alias("core"),
        F.sum("count").alias("total"),
    )
    with_largest = skew_join_groups(
        multi_chunk, stored(largest_components), "cell", "total", "digest"
    )
    tiles = _grid_tiles(with_largest.withColumn("settled", F.expr("label = core")))
    new_edges = stored(_compare_tiles(tiles, sets, percent)).drop("jaccard")
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _chunk_count(condition: Column) -> Column:
    """Build an aggregate for the number of chunks needed by the members matching ``condition``."""
    num_docs = F.count_if(condition)
    num_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    return F.ceil(F.greatest(num_docs / CHUNK_DOCUMENTS, num_shingles / CHUNK_SHINGLES))


def _cell_members(sets: DataFrame) -> DataFrame:
    """Assign sets to cells keyed by leader and size band. Every matching pair shares a cell."""
    prefix_expr = (
        "inline(arrays_zip(prefix, largest_partners)) AS (token, largest_partner)"
    )
    postings = sets.selectExpr("doc_id", "digest", "n_shingles", prefix_expr)
    leader = F.min(F.struct("n_shingles", "doc_id")).alias("leader")
    tokens = stored(
        postings.groupBy("token").agg(leader, F.count("*").alias("n")).filter("n > 1")
    )
    with_leader = skew_join_groups(postings, tokens, "token", "n", "digest")
    with_leader = with_leader.filter("leader.n_shingles <= largest_partner")
    cell = F.struct("leader", F.expr(f"token & {_BAND_MASK}").alias("band"))
    members = stored(
        with_leader.select(
            cell.alias("cell"), "digest", "n_shingles", F.expr("doc_id AS label")
        ).distinct()
    )
    cells = members.groupBy("cell").agg(
        F.count("*").alias("members"), _chunk_count(F.lit(True)).alias("chunks")
    )
    large_cells = stored(cells.filter("chunks > 1"))
    return skew_join_groups(
        members, large_cells, "cell", "members", "digest", "left"
    ).fillna({"chunks": 1})


def _chunk_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk, replicating some members to connect the chunks.

    The leader is replicated to every chunk, and one member in eight to a lower-numbered chunk.
    """
    member_hash = F.xxhash64("cell", "digest")
    chunk = F.pmod(member_hash, "chunks")
    chunk_ids = (
        F.when(F.expr("label = cell.leader.doc_id"), F.expr("sequence(0, chunks - 1)"))
        .when(
            F.pmod(F.shiftright(member_hash, 32), 8) == 0,
            F.array(chunk, F.shiftright(chunk, 1)),
        )
        .otherwise(F.array(chunk))
    )
    with_chunk = members.withColumn("chunk", F.explode(F.array_distinct(chunk_ids)))
    return with_chunk.selectExpr(
        "struct(cell, chunk) AS tile",
        "digest",
        "label",
        "true AS probe",
        "true AS target",
    )


def _grid_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member not marked ``settled`` with all others in its cell."""
    settled = F.col("settled")
    cells = members.groupBy("cell").agg(
        F.count("*").alias("cell_rows"),
        _chunk_count(~settled).alias("open_chunks"),
        _chunk_count(settled).alias("settled_chunks"),
    )
    pending_cells = stored(cells.filter("open_chunks > 0"))
    with_counts = skew_join_groups(
        members, pending_cells, "cell", "cell_rows", "digest"
    )
    member_hash = F.xxhash64("digest")
    open_chunks = F.col("open_chunks")
    chunk = F.when(settled, open_chunks + F.pmod(member_hash, "settled_chunks"))
    num_paired_chunks = F.when(settled, open_chunks).otherwise(
        open_chunks + F.col("settled_chunks")
    )
    return (
        with_counts.withColumn("own", chunk.otherwise(F.pmod(member_hash, open_chunks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_paired_chunks - 1)))
        .selectExpr(
            "struct(cell, least(own, partner) AS low, greatest(own, partner) AS high) AS tile",
            "digest",
            "label",
            "own <= partner AS probe",
            "own >= partner AS target",
        )
    )


def _compare_tiles(
    tiles: DataFrame, sets: DataFrame, percent: int, every_pair: bool = False
) -> DataFrame:
    with_shingles = tiles.join(
        sets.select("digest", "n_shingles", "shared"), "digest"
    ).drop("digest")
    return with_shingles.groupBy("tile").applyInArrow(
        lambda tile: _tile_links(tile, percent, every_pair), _PAIR_SCHEMA
    )


def _shingle_sets(shard: pa.Table, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(shard["text"].combine_chunks()))
    # Zero-pad each text so shingles never span two texts and a short text still fills one shingle.
    starts = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[np.arange(len(words.ids)) + (width - 1) * words.rows] = words.hashes()
    hashes = window_hashes(padded, width)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def _profile_shard(
    shard: pa.Table, frequencies: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    sets = _shingle_sets(shard, similarity.words)
    sizes = np.array([len(shingles) for shingles in sets])
    levels = np.split(
        lookup_frequencies(np.concatenate(sets), frequencies).levels,
        np.cumsum(sizes)[:-1],
    )
    digests, shared_bytes, prefixes, size_bounds = (
        [None] * len(sets) for _ in range(4)
    )
    for row, (shingles, level) in enumerate(zip(sets, levels)):
        min_overlap = max(-(-similarity.percent * len(shingles) // 100), 1)
        slack = np.count_nonzero(level) - min_overlap
        if slack < 0:
            continue
        shared = shingles[level > 0]
        prefix = shared[np.argsort(level[level > 0], kind="stable")[: slack + 1]].view(
            np.int64
        )
        # A set's band is the bit length of its size. Also emit the bands of smaller possible matches.
        bands = np.arange(min_overlap.bit_length(), len(shingles).bit_length() + 1)
        prefixes[row] = (prefix & ~_BAND_MASK | bands[:, None]).ravel()
        remaining = len(shared) - np.arange(len(prefix))
        max_sizes = remaining * (100 + similarity.percent) // similarity.percent - len(
            shingles
        )
        size_bounds[row] = np.tile(max_sizes, len(bands))
        digests[row] = xxhash.xxh3_128_digest(shingles)
        shared_bytes[row] = shared.tobytes()
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared_bytes, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "largest_partners": pa.array(size_bounds, pa.list_(pa.int64())),
        }
    )


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    num_bits = 64 * (_BITS_PER_SHINGLE * max(map(len, sets)) // 64 + 1)
    bitmaps = np.zeros((len(sets), num_bits), bool)
    for bitmap, shingles in zip(bitmaps, sets):
        bitmap[shingles % np.uint64(num_bits)] = True
    return np.packbits(bitmaps, axis=1).view(np.uint64)


def _tile_links(tile: pa.Table, percent: int, every_pair: bool) -> pa.Table:
    """Return a tile's probe-target matches: all if ``every_pair``, otherwise a spanning forest."""
    sets = [np.frombuffer(raw, np.uint64) for raw in tile["shared"].to_pylist()]
    sizes = tile["n_shingles"].to_numpy()
    labels = tile["label"].to_numpy()
    shared_sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = _bitmaps(sets)
    components = labels.copy()
    is_pending = tile["target"].to_numpy().copy()
    edges = []
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        is_pending[probe] = False
        min_overlap = -(-percent * (sizes + sizes[probe]) // (100 + percent))
        is_candidate = (
            is_pending
            & (components != components[probe])
            & (np.minimum(shared_sizes, shared_sizes[probe]) >= min_overlap)
        )
        candidates = np.flatnonzero(is_candidate)
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=int
        )
        slack = (
            shared_sizes[candidates] + shared_sizes[probe] - hamming
        ) // 2 - min_overlap[candidates]
        for target in candidates[np.argsort(-slack)[: np.count_nonzero(slack >= 0)]]:
            if components[target] == components[probe]:
                continue
            nearest = sets[target].take(
                np.searchsorted(sets[target], sets[probe]), mode="clip"
            )
            overlap = np.count_nonzero(nearest == sets[probe])
            if overlap >= min_overlap[target]:
                low, high = sorted((labels[probe], labels[target]))
                edges.append(
                    (high, low, overlap / (sizes[probe] + sizes[target] - overlap))
                )
                if not every_pair:
                    components[components == components[target]] = components[probe]
    columns = np.array(
        edges, [("node", np.int64), ("parent", np.int64), ("jaccard", float)]
    )
    return pa.table({name: columns[name] for name in columns.dtype.names})
