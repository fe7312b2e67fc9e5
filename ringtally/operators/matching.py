"""Match related names by edit distance and group linked names into connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.operators.ranges import prepare_skew_join_lookup
from ringtally.sources.folders import materialize

# Long names are hashed in blocks of this many characters, so deleting a character requires
# rehashing only its block rather than the whole name.
BLOCK_SIZE = 256


def find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return all pairs of names at edit distance 1 (one insertion, deletion or substitution).

    ``names`` must have one row per ``name``. Each input column is returned twice, suffixed ``_a``
    for the name that sorts first and ``_b`` for the other.

    Every single-character deletion of each name is hashed. Equal hashes at the same position
    indicate a substitution, and a match with a full name's hash indicates a deletion. Barring hash
    collisions, the join yields only true matches, even when many names share a long prefix or
    suffix. The shuffled join keys have a fixed size regardless of name length.
    """
    names_with_id = materialize(names.withColumn("id", F.unhex(F.sha2("name", 256))))
    # Exploding copies of the context makes Spark hash it once per block, not once per character.
    deletion_hashes = (
        _split_into_blocks(names_with_id, BLOCK_SIZE)
        .select(
            "*",
            F.posexplode(F.array_repeat("context", F.length("block"))).alias(
                "at", "seed"
            ),
        )
        .select(
            "id",
            (F.col("start") + F.col("at")).alias("position"),
            F.xxhash64("seed", _remove_char_at("block", F.col("at"))).alias("hash"),
        )
    )
    full_name_hashes = _split_into_blocks(names_with_id, BLOCK_SIZE - 1).select(
        F.col("id").alias("other"), F.xxhash64("context", "block").alias("hash")
    )
    # Force a sort-merge join: Spark underestimates the per-character rows and would broadcast them.
    substitutions = deletion_hashes.hint("merge").join(
        deletion_hashes.withColumnRenamed("id", "other"), ["hash", "position"]
    )
    candidates = (
        substitutions.filter(F.col("id") < F.col("other"))
        .unionByName(deletion_hashes.join(full_name_hashes, "hash"))
        .groupBy("id", "other")
        .agg(F.min("position").alias("position"))
    )

    # Compare the actual strings to rule out hash collisions.
    position = F.col("position")
    is_single_edit = _remove_char_at("one.name", position).isin(
        F.col("two.name"), _remove_char_at("two.name", position)
    )
    name_struct = F.struct(
        "name", *[column for column in names.columns if column != "name"]
    )
    return (
        candidates.join(names_with_id.select("id", name_struct.alias("one")), "id")
        .join(
            names_with_id.select(F.col("id").alias("other"), name_struct.alias("two")),
            "other",
        )
        .filter(is_single_edit)
        .select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"))
        .selectExpr(
            *[f"{side}.`{c}` AS `{c}_{side}`" for c in names.columns for side in "ab"]
        )
    )


def _split_into_blocks(names: DataFrame, size: int) -> DataFrame:
    """Return ``size`` characters from each block's ``start`` and a hash of the surrounding text."""
    name, start = F.col("name"), F.col("start")
    block_starts = F.sequence(F.lit(0), F.length(name), F.lit(BLOCK_SIZE))
    return names.withColumn("start", F.explode(block_starts)).select(
        "id",
        start,
        F.substring(name, start + 1, size).alias("block"),
        F.xxhash64(F.left(name, start), F.substr(name, start + size + 1)).alias(
            "context"
        ),
    )


def _remove_char_at(text_col: str, index: Column) -> Column:
    """Remove the character at the zero-based ``index``."""
    return F.concat(F.left(text_col, index), F.substr(text_col, index + 2))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` with its connected ``component``.

    ``edges`` is a two-column undirected edge list. A null on one side declares an isolated node.

    Each iteration contracts every node into a nearby representative chosen by a new random order,
    which removes a constant fraction of the nodes for any graph topology. Even a long chain needs
    only a logarithmic number of iterations, each on a smaller graph. The edges of a high-degree
    node are only aggregated or joined, never collected. See Bögeholz, Brand and Todor,
    "In-database connected component analysis" (2020).
    """
    edges = materialize(_symmetrize_edges(edges.toDF("node", "neighbour")))
    remaining_edges = edges.filter(F.col("node") != F.col("neighbour"))
    mappings = []
    while not remaining_edges.isEmpty():
        mappings.append(_select_representatives(remaining_edges, seed=len(mappings)))
        remaining_edges = materialize(_contract_edges(remaining_edges, mappings[-1]))

    # Later mappings are smaller, so composing them in reverse order keeps the joins small.
    identity_mapping = (
        edges.select("node", F.col("node").alias("leader")).dropna().distinct()
    )
    *earlier_mappings, labels = [identity_mapping, *mappings]
    for mapping in reversed(earlier_mappings):
        labels = _compose_mappings(mapping, labels)
    return materialize(labels.toDF("node", "component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reversed_edge))
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose a representative for each node using a seeded random ordering.

    Each node maps to the minimum of its minimum neighbour's closed neighbourhood. The extra hop
    lets all leaves of a star graph choose the same representative in a single iteration.
    """
    node_rank, neighbour_rank = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("turn"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("node", "neighbour")
    )
    min_neighbours = edges.groupBy("node").agg(F.min(neighbour_rank).alias("first"))
    neighbourhood_minima = min_neighbours.select(
        "node", F.least(node_rank, "first")["leader"]
    )
    return materialize(
        _compose_mappings(
            min_neighbours.select("node", "first.leader"), neighbourhood_minima
        )
    )


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two ``node`` to ``leader`` mappings. Leaders absent from ``second`` are unchanged."""
    return first.join(
        prepare_skew_join_lookup(second.toDF("leader", "next_leader")), "leader", "left"
    ).select("node", F.coalesce("next_leader", "leader").alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives, "node")
        .join(representatives.toDF("neighbour", "other_leader"), "neighbour")
        .select(F.col("leader").alias("node"), F.col("other_leader").alias("neighbour"))
        .filter(F.col("node") != F.col("neighbour"))
        .distinct()
    )
