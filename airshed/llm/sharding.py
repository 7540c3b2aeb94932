"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards, in pure Spark SQL.

At each level, every child gets a straw score from a hash of the key and its own name, scaled by its weight, and the
highest score is selected; see Weil et al., "CRUSH" (2006). A score does not depend on the other children, so
changing one weight moves rows only between that subtree and its siblings.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    get,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from airshed.llm.tables import lasting_table

# For row numbering, shards are split into strata, and strata with a hot key into pieces, so that no task sorts a
# whole shard or skewed stratum. Only their row counts, at most 2 * MAX_STRATA values, are broadcast.
MAX_STRATA = 1 << 16
ROWS_PER_PIECE = 100_000

_STRATUM = ["shard", "stratum"]
_PIECE = [*_STRATUM, "piece"]


@dataclass(frozen=True)
class Node:
    """A node of the shard tree: a region or rack if it has children, otherwise a shard named by its number.

    A node receives its parent's rows in proportion to its weight among its siblings. Weight 0 drains it.
    """

    name: str | int
    weight: float = 1.0
    children: Sequence["Node"] = ()

    def shards(self) -> Iterator[int]:
        """Yield all shard numbers in this subtree."""
        if not self.children:
            yield int(self.name)
        for child in self.children:
            yield from child.shards()


def build_balanced_tree(
    n_shards: int, regions: int = 2, racks_per_region: int = 2
) -> Node:
    """Build a tree with shards 0 to ``n_shards - 1`` assigned round-robin to equally weighted racks.

    Weights are independent of the shard count. Once every rack has a shard, adding another therefore moves rows
    only within its rack and only into the new shard. Shards are evenly sized when their count is a multiple of the
    rack count.
    """
    n_racks = regions * racks_per_region
    if n_shards < n_racks:
        raise ValueError(f"{n_racks} racks need as many shards")
    racks = [
        Node(
            f"rack-{rack}",
            children=[Node(shard) for shard in range(rack, n_shards, n_racks)],
        )
        for rack in range(n_racks)
    ]
    return Node(
        "root",
        children=[
            Node(f"region-{i}", children=racks[i::regions]) for i in range(regions)
        ],
    )


def shard_for_key(key: Column, tree: Node) -> Column:
    """Return the shard for each key, computing only the scores along its path. Null is a valid key."""
    if not tree.children:
        return lit(int(tree.name))
    children = [child for child in tree.children if child.weight > 0]
    if not children or len({child.name for child in children}) < len(children):
        raise ValueError(
            f"the children of {tree.name} need distinct names and some weight"
        )
    scores = [
        struct(_straw_score(key, child).alias("straw"), lit(i).alias("at"))
        for i, child in enumerate(children)
    ]
    best_index = array_max(array(*scores))["at"]
    if not any(child.children for child in children):
        return get(
            array(*(shard_for_key(key, child) for child in children)), best_index
        )
    branches = [
        when(best_index == i, shard_for_key(key, child))
        for i, child in enumerate(children[:-1])
    ]
    return coalesce(*branches, shard_for_key(key, children[-1]))


def assign_shards(
    rows: DataFrame,
    key: str,
    tree: Node,
    order_by: Sequence[str] = (),
    rows_per_piece: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Add each row's ``shard`` and its gapless, zero-based ``slot`` in it, replacing any columns with these names.

    Slots are ordered by a hash of ``key`` and ``order_by``, which shuffles each shard reproducibly. A first pass
    over ``rows`` reads only these columns.

    Rows with the same key, including null, share a shard. Rows that tie on all the named columns get consecutive
    slots. If ties push a stratum above ``rows_per_piece``, it is numbered by multiple tasks: its rows get the same
    range of slots, but their order depends on the input order. Empty input returns no rows.
    """
    n_strata = max(MAX_STRATA // len(set(tree.shards())), 1)
    sort_key = struct(*dict.fromkeys([key, *order_by]))
    sharded = rows.select(
        struct(
            *(rows[f"`{name}`"] for name in rows.drop("shard", "slot").columns)
        ).alias("row"),
        sort_key.alias("identity"),
        shard_for_key(col(key), tree).alias("shard"),
        pmod(xxhash64(sort_key), n_strata).alias("stratum"),
    )
    pieces, counts = _split_strata(sharded, rows_per_piece)
    shard_window = Window.partitionBy("shard").orderBy("stratum", "piece")
    offsets = counts.select(
        *_PIECE, (F.sum("count").over(shard_window) - col("count")).alias("start")
    )
    piece_window = Window.partitionBy(*_PIECE).orderBy(xxhash64("identity"), "identity")
    ranked = pieces.withColumn("rank", row_number().over(piece_window)).join(
        broadcast(offsets), _PIECE
    )
    return ranked.select(
        "row.*", "shard", (col("start") + col("rank") - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write the result of :func:`assign_shards` as ``shard=S/part=P`` Parquet partitions of consecutive slots.

    Any existing ``part`` column is replaced.
    """
    parts = sharded.withColumn("part", floor(col("slot") / rows_per_file)).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(folder)


def _split_strata(
    sharded: DataFrame, rows_per_piece: int
) -> tuple[DataFrame, DataFrame]:
    """Split skewed strata, returning the rows with a ``piece`` column and the row ``count`` of each piece.

    No column distinguishes tied rows, so a skewed stratum is split by row position. Its rows are materialized
    because a retried task might read them in a different order.
    """
    counts = lasting_table(sharded.groupBy(*_STRATUM).count())
    total_rows, max_count = counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    limit = max(rows_per_piece, 2 * total_rows // MAX_STRATA)
    sharded, counts = (df.withColumn("piece", lit(0)) for df in (sharded, counts))
    if max_count <= limit:
        return sharded, counts

    is_skewed = col("count") > limit
    skewed_strata = broadcast(counts.filter(is_skewed).drop("piece"))
    piece = pmod(
        xxhash64(monotonically_increasing_id()), ceil(col("count") / limit)
    ).cast("int")
    salted = lasting_table(
        sharded.join(skewed_strata, _STRATUM).withColumn("piece", piece).drop("count")
    )
    return (
        sharded.join(skewed_strata, _STRATUM, "anti").unionByName(salted),
        counts.filter(~is_skewed).unionByName(salted.groupBy(*_PIECE).count()),
    )


def _straw_score(key: Column, node: Node) -> Column:
    """Return a negated exponential sample with rate ``node.weight``, so selection is proportional to weight."""
    uniform = (shiftrightunsigned(xxhash64(key, lit(str(node.name))), 11) + 1) / float(
        1 << 53
    )
    return ln(uniform) / node.weight
